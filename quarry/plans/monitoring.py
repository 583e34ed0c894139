"""Checks before a release: unusual values, and sources that are late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.periods import label_to_period, period_to_quarter
from quarry.plans.figures import SERIES, quarter_values
from quarry.sources.bulletins import read_bulletin_records


def unusual_jumps(panel: DataFrame, limit: float = 6.0) -> DataFrame:
    """Quarters whose growth neither the series' own past nor the other countries explain.

    ``excess`` is growth above the median of all countries in the quarter,
    industry and variable; ``spread`` is the series' median size of excess.  A
    quarter is unusual if its excess is over ``limit`` times the spread.
    ``reverts`` marks a jump that the next quarter's unusual jump takes back,
    as a single misread value does.
    """
    series = Window.partitionBy(*SERIES).orderBy("period")
    before = F.first("v").over(series.rangeBetween(-1, -1))
    growth = quarter_values(panel).withColumn("growth", (F.try_divide(F.col("v"), before) - 1) * 100).where("growth is not null")
    common = growth.groupBy("period", "industry", "variable").agg(F.median("growth").alias("common"))
    # The medians grow with quarters and industries, not with countries; broadcast, they leave every series in its partition.
    excess = growth.join(F.broadcast(common), ["period", "industry", "variable"]).withColumn("excess", F.col("growth") - F.col("common"))
    spread = F.median(F.abs("excess")).over(Window.partitionBy(*SERIES))
    jumps = excess.withColumn("spread", spread).where((F.col("spread") > 0) & (F.abs("excess") > limit * F.col("spread")))
    after = F.first("excess").over(series.rangeBetween(1, 1))
    return jumps.select(
        *SERIES,
        period_to_quarter("period").alias("quarter"),
        F.col("v").alias("value"),
        "growth",
        "excess",
        "spread",
        F.coalesce(F.signum("excess") * F.signum(after) < 0, F.lit(False)).alias("reverts"),
    )


def landing_log(coded: DataFrame, bulletin_files: DataFrame, cells: DataFrame, workbooks: DataFrame) -> DataFrame:
    """What has landed from each source for each area, when, and up to which quarter.

    ``behind`` counts the quarters that an area lacks against the furthest area
    of the same dataset.  A workbook without a landing time counts no landing.
    """
    columns = ("source", "dataset", "area", "landed_at", "period")

    def rows(source: str, df: DataFrame, dataset: str, area: str, landed_at, period) -> DataFrame:
        return df.select(F.lit(source), dataset, area, landed_at, period.cast("int")).toDF(*columns)

    none = F.lit(None)
    observed = F.when(F.col("obs_value").isNotNull(), label_to_period("time_period", layouts=("year_dash",)))
    sheets = cells.groupBy("workbook_id", "sheet", "area").agg(F.max(label_to_period("text", layouts=("year_first",))).alias("period"))
    landed = (
        rows("sdmx", coded, "structure_id", "geo", F.col("last_update"), observed)
        .unionByName(rows("bulletin", bulletin_files, "figure", "area", F.col("landed_at"), none))
        .unionByName(rows("bulletin", read_bulletin_records(bulletin_files), "figure", "area", none.cast("timestamp"), F.col("quarter") * 4))
        .unionByName(rows("workbook", sheets.join(workbooks, "workbook_id", "left"), "sheet", "area", F.col("landed_at"), F.col("period")))
    )
    # Landing times repeat over many rows, so they are grouped before they are counted.
    times = landed.groupBy("source", "dataset", "area", "landed_at").agg(F.max("period").alias("period"))
    areas = times.groupBy("source", "dataset", "area").agg(
        F.count("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max("period").alias("period"),
    )
    # One row per area of a dataset.
    furthest = F.max("period").over(Window.partitionBy("source", "dataset"))
    return areas.withColumn("behind", (furthest - F.col("period")).cast("int")).select(
        "source", "dataset", "area", "landings", "first_landed", "last_landed", period_to_quarter("period").alias("last_quarter"), "behind"
    )
