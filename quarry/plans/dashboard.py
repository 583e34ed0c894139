"""Dashboard queries over the stored quarterly and annual panels.

Each function returns a lazy DataFrame.  Series-key filters are applied before
rebasing (rebasing is per series, so this changes nothing but lets the
filters reach the parquet scan); period filters are applied after it, because
the base year may lie outside the requested range.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import clear_negative_zero
from quarry.functions.periods import period_of_quarter, period_to_label, period_to_quarter, quarter_to_label, year_of_quarter
from quarry.operators.clean import filter_dimensions, filter_period_range
from quarry.operators.growth import growth_in_range, growth_qoq, growth_yoy
from quarry.operators.rank import order_pinned_first, with_position
from quarry.operators.sets import members_missing
from quarry.operators.reshape import complete_grid, pivot_mean
from quarry.operators.rebase import (
    ANNUAL_KEYS,
    QUARTERLY_KEYS,
    base_year_stats,
    rebase_to_base_year,
    rebase_to_period,
)
from quarry.plans.selection import DEFAULT_EVENTS, PINNED_COUNTRIES, Selection, parse_label

SELECTION_COLUMNS = ["quarter_label", "quarter", "country", "industry", "variable", "value", "growth"]
PANEL_COLUMNS = ["quarter", "country", "industry", "variable", "value"]
ANNUAL_COLUMNS = ["year", "country", "value", "variable"]

# Variables of the quarterly panel and the short column names used for them.
VARIABLE_COLUMNS = (
    ("Gross Value Added", "gva"),
    ("Output Per Hour", "oph"),
    ("Output Per Worker", "opw"),
)


def query_quarterly(panel: DataFrame, sel: Selection) -> DataFrame:
    """The dashboard's quarterly query.

    Every selected series is rebased on its whole history, the range is
    widened by one quarter (qoq) or four (yoy) so the first requested quarter
    has a rate, growth is added, and rows before ``start``, rows with a NULL
    value and (for growth views) rows with NULL growth are dropped.
    """
    chosen = filter_dimensions(
        panel, country=list(sel.countries), variable=sel.variable, industry=list(sel.industries)
    )
    lo = None if sel.start_period is None else (sel.start_period - sel.lookback) / 4.0
    hi = None if sel.end_period is None else sel.end_period / 4.0
    ranged = filter_period_range(chosen, lo, hi, "quarter")
    rebased = rebase_to_base_year(ranged, sel.base_year, QUARTERLY_KEYS, stats_source=chosen)
    if sel.view == "level":
        keep = F.col("value").isNotNull()
        if sel.start_period is not None:
            keep = keep & (F.col("quarter") >= F.lit(sel.start_period / 4.0))
        rows = rebased.withColumn("growth", F.lit(None).cast("double")).where(keep)
    else:
        rows = growth_in_range(
            rebased, sel.start_period, sel.end_period, sel.view, sel.yoy_quarter, QUARTERLY_KEYS, sel.gaps, sel.fill
        )
    return rows.select(quarter_to_label("quarter").alias("quarter_label"), *SELECTION_COLUMNS[1:])


def dashboard_default_view(panel: DataFrame) -> DataFrame:
    """Opening view: output per hour, total industry, 2020 = 100, default countries, all quarters."""
    return query_quarterly(panel, Selection())


def rebase_quarterly_panel(panel: DataFrame, base_year: int = 2020) -> DataFrame:
    """Every quarterly series rebased to its base-year mean = 100, all rows kept."""
    return rebase_to_base_year(panel, base_year, QUARTERLY_KEYS).select(*PANEL_COLUMNS)


def base_year_means(panel: DataFrame, base_year: int = 2020) -> DataFrame:
    """The statistics behind a rebase: base-year rows, non-NULL values and their mean per series."""
    return base_year_stats(panel, base_year, QUARTERLY_KEYS)


def rebase_annual_panel(panel: DataFrame, base_year: int = 2020) -> DataFrame:
    """Every annual series rebased so that its base-year value is 100."""
    return rebase_to_base_year(panel, base_year, ANNUAL_KEYS, "year", "A").select(*ANNUAL_COLUMNS)


def query_annual(
    panel: DataFrame,
    countries: Sequence[str],
    start_year: int | None = None,
    end_year: int | None = None,
    base_year: int | None = 2020,
) -> DataFrame:
    """Annual query: rebase, then a year range and countries; NULL values stay."""
    chosen = filter_dimensions(panel, country=list(countries))
    ranged = filter_period_range(chosen, start_year, end_year, "year")
    rebased = rebase_to_base_year(ranged, base_year, ANNUAL_KEYS, "year", "A", stats_source=chosen)
    return rebased.select(*ANNUAL_COLUMNS)


class AnnualSelection(NamedTuple):
    """The parameters of ``query_annual``."""

    countries: Sequence[str]
    start_year: int | None = None
    end_year: int | None = None
    base_year: int | None = 2020


def compare_selections(panel: DataFrame, first: Selection, second: Selection) -> DataFrame:
    """Two selections in one table, tagged with their side and whether the country is on both."""
    sides = query_quarterly(panel, first).withColumn("side", F.lit("first")).unionByName(
        query_quarterly(panel, second).withColumn("side", F.lit("second"))
    )
    return tag_shared_countries(sides).select("side", *SELECTION_COLUMNS, "on_both")


def tag_shared_countries(sides: DataFrame) -> DataFrame:
    """``sides`` with ``on_both``: whether the row's country has rows of both values of ``side``.

    One row per country is worked out and joined back, so a country with very
    many rows is never brought to one task.
    """
    shared = sides.groupBy("country").agg((F.min("side") != F.max("side")).alias("on_both"))
    return sides.join(shared, sides["country"].eqNullSafe(shared["country"])).drop(shared["country"])


def compare_annual_selections(panel: DataFrame, first: AnnualSelection, second: AnnualSelection) -> DataFrame:
    """Two annual selections in one table, tagged with their side and whether the country is on both."""
    sides = query_annual(panel, *first).withColumn("side", F.lit("first")).unionByName(
        query_annual(panel, *second).withColumn("side", F.lit("second"))
    )
    return tag_shared_countries(sides).select("side", "year", "country", "variable", "value", "on_both")


def selection_members_missing(spark: SparkSession, panel: DataFrame, sel: Selection) -> DataFrame:
    """Requested countries with no row in the selection's result."""
    if not sel.countries:
        return spark.createDataFrame([], "country STRING")
    requested = spark.createDataFrame([(c,) for c in dict.fromkeys(sel.countries)], "country STRING")
    return members_missing(query_quarterly(panel, sel), requested, "country")


def facet_by_industry(panel: DataFrame, sel: Selection) -> DataFrame:
    """GVA over several industries, one block of series per industry (``facet`` = list position)."""
    sel = Selection(**{**sel.__dict__, "variable": "Gross Value Added"})
    positions: dict[str, int] = {}
    for i, industry in enumerate(sel.industries, start=1):
        positions.setdefault(industry, i)
    facet_map = F.create_map(*[x for k, v in positions.items() for x in (F.lit(k), F.lit(v))])
    rows = query_quarterly(panel, sel)
    return rows.select(F.try_element_at(facet_map, F.col("industry")).cast("int").alias("facet"), *SELECTION_COLUMNS)


def align_measures(
    panel: DataFrame,
    countries: Sequence[str],
    start: str | None = None,
    end: str | None = None,
    base_year: int | None = 2020,
) -> DataFrame:
    """OPH, OPW and total-industry GVA side by side per quarter and country, after rebasing."""
    names = [v for v, _ in VARIABLE_COLUMNS]
    chosen = filter_dimensions(panel, country=list(countries), industry="Total", variable=names)
    lo = None if start is None else parse_label(start) / 4.0
    hi = None if end is None else parse_label(end) / 4.0
    ranged = filter_period_range(chosen, lo, hi, "quarter")
    rebased = rebase_to_base_year(ranged, base_year, QUARTERLY_KEYS, stats_source=chosen)
    wide = rebased.groupBy("quarter", "country").pivot("variable", names).agg(F.avg("value"))
    short = dict(VARIABLE_COLUMNS)
    return wide.select(
        quarter_to_label("quarter").alias("quarter_label"),
        "quarter",
        "country",
        F.col(f"`Output Per Hour`").alias("oph"),
        F.col(f"`Output Per Worker`").alias("opw"),
        F.col(f"`Gross Value Added`").alias(short["Gross Value Added"]),
    )


def mark_events(spark: SparkSession, panel: DataFrame, sel: Selection, events: Sequence[str] = DEFAULT_EVENTS) -> DataFrame:
    """Event quarters that fall on a quarter of the selection's rows."""
    periods = sorted({parse_label(e) for e in events})
    shown = query_quarterly(panel, sel).select(period_of_quarter("quarter").alias("period"))
    hit = shown.where(F.col("period").isin(*periods)).distinct()
    return hit.select(period_to_label("period").alias("event_label"), (F.col("period") / 4.0).alias("quarter"))


def selection_with_events(panel: DataFrame, sel: Selection, events: Sequence[str] = DEFAULT_EVENTS) -> DataFrame:
    """The selection's rows with the latest marked event up to each one's quarter.

    ``is_event`` marks rows of an event quarter and ``quarters_since`` counts from
    ``last_event``, which may lie before the selection's range.  Both are NULL
    before the first event.
    """
    marked = F.array(*[F.lit(p) for p in sorted({parse_label(e) for e in events})]).cast("array<int>")
    rows = query_quarterly(panel, sel)
    period = period_of_quarter("quarter")
    last = F.array_max(F.filter(marked, lambda e: e <= period))
    return rows.select(
        *SELECTION_COLUMNS, F.array_contains(marked, period).alias("is_event"), period_to_quarter(last).alias("last_event"), (period - last).alias("quarters_since")
    )


def comparison_members(panel: DataFrame, first: Selection, second: Selection) -> DataFrame:
    """Every country with a row in either selection, and which of the two have it: the legend of both charts."""
    sides = [query_quarterly(panel, sel).select("country", F.lit(own).alias("first")) for sel, own in ((first, True), (second, False))]
    return sides[0].unionByName(sides[1]).groupBy("country").agg(F.bool_or("first").alias("on_first"), F.bool_or(~F.col("first")).alias("on_second"))


def panel_dimension_values(panel: DataFrame) -> DataFrame:
    """Distinct non-NULL quarters (as labels), countries, industries and variables."""
    pairs = F.array(
        F.struct(F.lit("quarter").alias("dimension"), quarter_to_label("quarter").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
        F.struct(F.lit("industry").alias("dimension"), F.col("industry").alias("value")),
        F.struct(F.lit("variable").alias("dimension"), F.col("variable").alias("value")),
    )
    return panel.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


def panel_period_bounds(quarterly: DataFrame, annual: DataFrame) -> DataFrame:
    """Default query range of each panel; a one-year annual range is widened backwards."""
    q = quarterly.agg(F.min("quarter").alias("lo"), F.max("quarter").alias("hi")).select(
        F.lit("Q").alias("freq"), quarter_to_label("lo").alias("start"), quarter_to_label("hi").alias("end")
    )
    a = annual.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    one_year = F.col("lo") == F.col("hi")
    a = a.select(
        F.lit("A").alias("freq"),
        F.when(one_year, F.col("lo") - 1).otherwise(F.col("lo")).cast("string").alias("start"),
        F.col("hi").cast("string").alias("end"),
    )
    return q.unionByName(a)


def country_menu_order(panel: DataFrame, pinned: Sequence[str] = PINNED_COUNTRIES) -> DataFrame:
    """Distinct countries with the pinned ones first, code-point order within each tier."""
    return order_pinned_first(panel, "country", pinned).withColumn("position", F.col("position").cast("int"))


def rebase_panel_to_quarter(panel: DataFrame, anchor: str = "2007 Q1") -> DataFrame:
    """Every series indexed to one anchor quarter = 100."""
    return rebase_to_period(panel, parse_label(anchor), QUARTERLY_KEYS).select(*PANEL_COLUMNS)


def growth_qoq_panel(panel: DataFrame, gaps: str = "row", fill: str = "ffill") -> DataFrame:
    """Quarter-on-quarter growth of every row of every series."""
    return growth_qoq(panel, QUARTERLY_KEYS, gaps, fill).select(*PANEL_COLUMNS, "growth")


def growth_yoy_panel(panel: DataFrame, quarter_of_year: int = 4, fill: str = "ffill") -> DataFrame:
    """Year-on-year growth between consecutive kept rows of one quarter of the year."""
    return growth_yoy(panel, quarter_of_year, QUARTERLY_KEYS, fill).select(*PANEL_COLUMNS, "growth")


def densify_quarterly_panel(panel: DataFrame) -> DataFrame:
    """Panel rows plus a NULL-valued row for every (series, observed quarter) cell that is absent."""
    keyed = panel.withColumn("_period", period_of_quarter("quarter"))
    missing = complete_grid(keyed.select(*QUARTERLY_KEYS, "_period"), QUARTERLY_KEYS, "_period")
    missing = missing.select(
        (F.col("_period") / 4.0).alias("quarter"), *QUARTERLY_KEYS, F.lit(None).cast("double").alias("value")
    )
    return panel.select(*PANEL_COLUMNS).unionByName(missing.select(*PANEL_COLUMNS))


def pivot_variables_mean(panel: DataFrame) -> DataFrame:
    """One row per (quarter, country, industry); gva, oph and opw are means of non-NULL values."""
    names = [v for v, _ in VARIABLE_COLUMNS]
    wide = pivot_mean(panel, ["quarter", "country", "industry"], "variable", "value", names)
    return wide.select("quarter", "country", "industry", *[F.col(f"`{v}`").alias(c) for v, c in VARIABLE_COLUMNS])


def rank_countries_by_growth(
    panel: DataFrame, quarter: str, variable: str = "Output Per Hour", kind: str = "yoy"
) -> DataFrame:
    """League of one quarter's growth across countries (total industry), largest first."""
    p = parse_label(quarter)
    rows = panel.where(
        (F.col("variable") == variable) & (F.col("industry") == "Total") & (F.col("quarter") <= F.lit(p / 4.0))
    )
    if kind == "yoy":
        g = growth_yoy(rows, p % 4 + 1)
    elif kind == "qoq":
        g = growth_qoq(rows)
    else:
        raise ValueError("kind must be qoq or yoy")
    at = g.where((F.col("quarter") == F.lit(p / 4.0)) & F.col("growth").isNotNull())
    ranked = with_position(at, [F.col("growth").desc(), F.col("country").asc(), F.col("value").asc_nulls_last()])
    return ranked.select("country", "value", "growth", F.col("position").cast("int"))


def panel_key_conflicts(panel: DataFrame) -> DataFrame:
    """Keys (quarter, country, industry, variable) held by two or more rows.

    Copies are combined before rows move, and rows move once, by key.
    """
    key = ["quarter", "country", "industry", "variable"]
    # A key's set holds its restated values, however often each is repeated.
    held = panel.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.collect_set(clear_negative_zero("value")).alias("_values"))
    return held.where(F.col("rows") >= 2).select(
        *key,
        "rows",
        F.size("_values").cast("long").alias("distinct_values"),
        F.array_min("_values").alias("min_value"),
        F.array_max("_values").alias("max_value"),
    )


def annual_from_quarterly(panel: DataFrame) -> DataFrame:
    """Annual means of every quarterly series, for years whose four quarters all have a value.

    Repeated or restated rows of one quarter are averaged first (non-NULL
    values only); the year's value is the mean of its four quarter values.
    The four means are taken side by side, so rows are grouped once, by year.
    """
    valued = panel.where(F.col("value").isNotNull()).withColumn("year", year_of_quarter("quarter"))
    means = [F.avg(F.when(F.col("quarter") - F.col("year") == n / 4, F.col("value"))).alias(f"_q{n}") for n in range(4)]
    # The sum is NULL if a quarter has no value.
    value = (F.col("_q0") + F.col("_q1") + F.col("_q2") + F.col("_q3")) / 4
    return valued.groupBy("year", *QUARTERLY_KEYS).agg(*means).select("year", *QUARTERLY_KEYS, value.alias("value")).where("value is not null")


__all__ = [
    "query_quarterly",
    "dashboard_default_view",
    "rebase_quarterly_panel",
    "base_year_means",
    "rebase_annual_panel",
    "query_annual",
    "compare_selections",
    "selection_members_missing",
    "facet_by_industry",
    "align_measures",
    "mark_events",
    "selection_with_events",
    "comparison_members",
    "panel_dimension_values",
    "panel_period_bounds",
    "country_menu_order",
    "rebase_panel_to_quarter",
    "growth_qoq_panel",
    "growth_yoy_panel",
    "densify_quarterly_panel",
    "pivot_variables_mean",
    "rank_countries_by_growth",
    "panel_key_conflicts",
    "annual_from_quarterly",
]
