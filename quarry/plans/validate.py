"""Validation reports over landed sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.periods import label_to_period, period_to_quarter
from quarry.functions.periods import quarter_to_label as quarter_label_of


def parse_quarter_labels(coded: DataFrame, labelled: DataFrame, cells: DataFrame) -> DataFrame:
    """Every distinct quarter-like label per source, whether it is valid, and its period.

    Labels come from the coded SDMX time periods, the quarterly labelled SDMX
    time periods and every text cell of the workbooks.  Valid layouts, after
    trimming white space, are 'YYYY Qn', 'Qn YYYY' and 'YYYY-Qn' with n 1-4.
    """
    labels = (
        coded.select(F.lit("sdmx_coded_obs").alias("source"), F.col("time_period").alias("label"))
        .unionByName(
            labelled.where(F.col("freq") == "Q").select(
                F.lit("sdmx_labelled_obs").alias("source"), F.col("time_period").alias("label")
            )
        )
        .unionByName(cells.where(F.col("text").isNotNull()).select(F.lit("sheet_cells").alias("source"), F.col("text").alias("label")))
        .where(F.col("label").isNotNull())
        .distinct()
    )
    period = label_to_period("label")
    return labels.select(
        "source",
        "label",
        period.isNotNull().alias("valid"),
        period.alias("period"),
        period_to_quarter(period).alias("quarter"),
    )


def series_coverage(panel: DataFrame) -> DataFrame:
    """Per quarterly series: first and last quarter, quarters present, gaps inside the span and NULL values.

    ``quarters`` counts distinct quarters with at least one row; ``gaps`` the
    quarters between the first and last that have no row; ``null_values`` the
    rows whose value is NULL.  Rows are first combined per series and span of 32
    quarters, each of which is one bit of a number, then per series.
    """
    p = F.round(F.col("quarter") * 4).cast("int")
    series = ["country", "industry", "variable"]
    spans = panel.select(*series, "quarter", "value", p.alias("_p"), F.floor(p / 32).alias("_span")).groupBy(*series, "_span").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("_p", F.lit(32)))).alias("_present"),
        F.min("quarter").alias("_first"),
        F.max("quarter").alias("_last"),
        F.min("_p").alias("_from"),
        F.max("_p").alias("_to"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("_nulls"),
    )
    agg = spans.groupBy(*series).agg(
        F.min("_first").alias("first_quarter"),
        F.max("_last").alias("last_quarter"),
        F.sum(F.bit_count("_present")).alias("quarters"),
        F.sum("_rows").alias("rows"),
        F.sum("_nulls").alias("null_values"),
        (F.max("_to") - F.min("_from") + 1).alias("_span"),
    )
    return agg.select(
        "country",
        "industry",
        "variable",
        quarter_label_of("first_quarter").alias("first_quarter"),
        quarter_label_of("last_quarter").alias("last_quarter"),
        "quarters",
        (F.col("_span") - F.col("quarters")).alias("gaps"),
        "rows",
        "null_values",
    )


def sdmx_revisions(coded: DataFrame) -> DataFrame:
    """Per SDMX observation key: the first and the latest published value and the revision between them.

    Vintages are ordered by ``last_update``; exact repeats of one vintage
    count once.  ``revision`` is latest minus first, NULL when either is NULL.
    """
    key = ["structure_id", "freq", "unit", "s_adj", "na_item", "nace_r2", "geo", "time_period"]
    # Rows of an observation are as few as the extracts that hold it, so they meet in one partition.
    # Structs are aggregated over sorted rows: a task holds each row once, in one sort for both groupings.
    vintages = coded.repartition(*key).groupBy(*key, "last_update").agg(F.max(F.struct("obs_value")).alias("own"))
    vintage = F.when(F.col("last_update").isNotNull(), F.struct("last_update", "own.obs_value"))
    agg = vintages.groupBy(*key).agg(F.min(vintage).alias("first"), F.max(vintage).alias("latest"), F.count(F.lit(1)).alias("vintages")).select(
        *key,
        F.col("first.obs_value").alias("first_value"),
        F.col("latest.obs_value").alias("latest_value"),
        "vintages",
        F.col("first.last_update").alias("first_update"),
        F.col("latest.last_update").alias("latest_update"),
    )
    return agg.withColumn("revision", F.col("latest_value") - F.col("first_value"))


def recode_gaps(coded: DataFrame, labelled: DataFrame, codes: DataFrame) -> DataFrame:
    """Feed values that no code list covers (``unmapped``), and codes that no feed row holds (``unused``).

    Values and codes match only if equal character for character.  ``rows``
    counts the feed rows with the value.  Area names that already are names of
    the panel, that is labels of the ``geo`` list, need no alias.
    """
    entry = lambda name, value: F.struct(F.lit(name).alias("list_name"), value.alias("value"))
    item = F.when(F.col("structure_id") == "NAMQ_10_LP_ULC", F.col("na_item"))
    entries = F.array(entry("geo", F.col("geo")), entry("nace", F.col("nace_r2")), entry("na_item", item))
    areas = labelled.where(F.col("structure_id") == "PDB_GR").select(entry("area_alias", F.col("reference_area")).alias("e"))
    feed = coded.select(F.explode(entries).alias("e")).unionByName(areas).where("e.value is not null")
    held = feed.groupBy("e.list_name", "e.value").agg(F.count("*").alias("rows"))

    listed = codes.where(F.col("list_name").isin("geo", "nace", "na_item", "area_alias"))
    names = codes.where("list_name = 'geo'").select(F.lit("area_alias").alias("list_name"), F.col("label").alias("value"), F.lit(False).alias("is_code"))
    known = listed.select("list_name", F.col("code").alias("value"), F.lit(True).alias("is_code")).unionByName(names)
    known = known.groupBy("list_name", "value").agg(F.max("is_code").alias("is_code"))
    return (
        held.join(known, ["list_name", "value"], "full")
        .where("is_code is null or (rows is null and is_code)")
        .select(
            "list_name",
            "value",
            F.when(F.col("rows").isNull(), "unused").otherwise("unmapped").alias("status"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
    )
