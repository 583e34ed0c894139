"""Harmonisation: landed sources to rows of the long quarterly and annual panels.

Every harmoniser returns rows ``(quarter, country, industry, value, variable)``
(annual: ``(year, country, value, variable)``).  Lookups through code lists are
exact and case-sensitive; unmatched codes pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.periods import label_to_period, period_to_quarter
from quarry.functions.text import recode_with_table
from quarry.operators.reshape import complete_grid
from quarry.sources.sdmx import latest_vintage

PANEL_ORDER = ["quarter", "country", "industry", "value", "variable"]
ANNUAL_ORDER = ["year", "country", "value", "variable"]

# Dataflows, units and adjustment kept from the coded SDMX feeds.
GVA_FLOW = {"structure_id": "NAMQ_10_A10", "unit": "CLV_I20", "s_adj": "SCA"}
PRODUCTIVITY_FLOW = {"structure_id": "NAMQ_10_LP_ULC", "unit": "I20", "s_adj": "SCA"}
FIRST_QUARTER = 1997 * 4  # 1997 Q1


def _codes(code_lists: DataFrame, name: str) -> DataFrame:
    return code_lists.where(F.col("list_name") == name).select("code", "label")


def sdmx_period(col: str = "time_period") -> F.Column:
    """Period of an SDMX 'YYYY-Qn' label; any other label fails the job."""
    p = label_to_period(col, layouts=("year_dash",))
    return F.when(F.col(col).isNull() | p.isNull(), F.raise_error(F.concat(F.lit("invalid quarter label: "), F.coalesce(F.col(col), F.lit("NULL"))))).otherwise(p)


def _flow(obs: DataFrame, flow: dict, geos: Sequence[str] | None, first_period: int) -> DataFrame:
    cond = F.lit(True)
    for k, v in flow.items():
        cond = cond & (F.col(k) == v)
    if geos is not None:
        cond = cond & (F.col("geo").isin(*geos) if geos else F.lit(False))
    latest = latest_vintage(obs.where(cond))
    return latest.withColumn("_period", sdmx_period()).where(F.col("_period") >= first_period)


def harmonize_sdmx_gva(
    obs: DataFrame, code_lists: DataFrame, geos: Sequence[str] | None = None, first_period: int = FIRST_QUARTER
) -> DataFrame:
    """GVA by industry (chain-linked index 2020 = 100, seasonally adjusted) to panel rows.

    Country is the geography's name; industry is the NACE label shortened to
    the dashboard's label where one exists.  Values are kept as published.
    """
    rows = _flow(obs, GVA_FLOW, geos, first_period)
    rows = recode_with_table(rows, "geo", _codes(code_lists, "geo"), "country")
    rows = rows.withColumn("_nace", F.col("nace_r2"))
    rows = recode_with_table(rows, "_nace", _codes(code_lists, "nace"))
    named = F.col("_nace") != F.col("nace_r2")
    rows = recode_with_table(rows, "_nace", _codes(code_lists, "industry_short"), "_short")
    industry = F.when(named | F.col("_nace").isNull(), F.col("_short")).otherwise(F.col("nace_r2"))
    return rows.select(
        period_to_quarter("_period").alias("quarter"),
        "country",
        industry.alias("industry"),
        F.col("obs_value").alias("value"),
        F.lit("Gross Value Added").alias("variable"),
    )


def harmonize_sdmx_productivity(
    obs: DataFrame, code_lists: DataFrame, geos: Sequence[str] | None = None, first_period: int = FIRST_QUARTER
) -> DataFrame:
    """Productivity (index 2020 = 100, seasonally adjusted) to panel rows of industry Total.

    Output per hour and per worker get their full names; other items keep their code.
    """
    rows = _flow(obs, PRODUCTIVITY_FLOW, geos, first_period)
    rows = recode_with_table(rows, "geo", _codes(code_lists, "geo"), "country")
    rows = recode_with_table(rows, "na_item", _codes(code_lists, "na_item"), "variable")
    return rows.select(
        period_to_quarter("_period").alias("quarter"),
        "country",
        F.lit("Total").alias("industry"),
        F.col("obs_value").alias("value"),
        "variable",
    )


def build_annual_panel(labelled: DataFrame, code_lists: DataFrame, structure_id: str = "PDB_GR") -> DataFrame:
    """GDP per hour worked (index 2020 = 100) to a dense year x area panel.

    Areas are named by their published label; exact repeats count once and two
    different values for one year and label fail the job.  Missing cells of the
    observed years x observed labels grid are NULL.  Labels listed as aliases
    are renamed afterwards.
    """
    cells = labelled.where(F.col("structure_id") == structure_id).select(
        F.col("time_period").cast("int").alias("year"),
        F.col("reference_area").alias("country"),
        F.col("obs_value").alias("value"),
    )
    per_cell = cells.groupBy("year", "country").agg(
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.count("value").alias("_nn"),
        F.count(F.lit(1)).alias("_n"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | ((F.col("_nn") > 0) & (F.col("_nn") < F.col("_n")))
    observed = per_cell.select(
        "year",
        "country",
        F.when(
            conflict,
            F.raise_error(F.concat(F.lit("two values for one year and area: "), F.col("country"), F.lit(" "), F.col("year").cast("string"))),
        )
        .otherwise(F.col("_hi"))
        .alias("value"),
    )
    missing = complete_grid(observed.select("year", "country"), ["country"], "year", {"value": F.lit(None).cast("double")})
    dense = observed.unionByName(missing.select("year", "country", "value"))
    dense = recode_with_table(dense, "country", _codes(code_lists, "area_alias"))
    return dense.select("year", "country", "value", F.lit("GDP per hour worked").alias("variable"))


def display_labels(observations: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Long and short label of every industry code in the GVA feed.

    Names that the list of short names holds are shortened wherever they stand in
    a label, longer ones first; codes and labels without an entry stay as they are.
    """
    lists = {name: code_lists.where(F.col("list_name") == name).select("code", "label") for name in ("nace", "industry_short")}
    codes = observations.where("structure_id = 'NAMQ_10_A10' AND nace_r2 IS NOT NULL").select("nace_r2").distinct()
    labelled = recode_with_table(codes, "nace_r2", lists["nace"], "label")
    names = lists["industry_short"].groupBy("code").agg(F.min("label").alias("label"))
    pairs = names.agg(F.array_sort(F.collect_list(F.struct((-F.length("code")).alias("order"), "code", "label")))).scalar()
    short = F.aggregate("pairs", F.col("label"), lambda text, pair: F.replace(text, pair["code"], pair["label"]))
    return labelled.withColumn("pairs", pairs).select("nace_r2", "label", short.alias("short_label"))
