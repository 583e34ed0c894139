"""Estimates of the newest quarter for series that have not published it yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.periods import period_of_quarter, period_to_quarter
from quarry.plans.figures import SERIES, quarter_values

# Quarters of a series' own growth that its average covers, and quarters that the method is tested on.
OWN_QUARTERS = 12
TEST_QUARTERS = 8
# Larger quarterly growth, up or down, counts as this much: misread values must not spread to other countries.
MOST_GROWTH = 0.05


def nowcast_latest_quarter(panel: DataFrame) -> DataFrame:
    """Expected value of the newest quarter for every series that stops one quarter before it.

    The expected growth is the mean of two rates: the average growth of the same
    industry and variable in the countries that have published the quarter, and
    the series' own average growth over the last three years.  Where only one
    exists it stands alone, and without any the value stays as it was.

    ``error`` is the mean error in percent of the same estimate made for each
    of the eight quarters before, from what the estimate may know at that time;
    ``naive_error`` is that of repeating the quarter before.
    """
    newest = panel.where("value is not null").select(F.max(period_of_quarter("quarter"))).scalar()
    recent = panel.where(period_of_quarter("quarter") >= newest - (TEST_QUARTERS + OWN_QUARTERS + 1))
    # A series has one row per quarter, so its windows hold a few rows.
    series = Window.partitionBy(*SERIES).orderBy("period")
    at = lambda column, first, last: F.avg(column).over(series.rangeBetween(first, last))
    growth = F.try_divide(F.col("v"), at("v", -1, -1)) - 1
    rates = quarter_values(recent).withColumn("growth", F.greatest(F.lit(-MOST_GROWTH), F.least(F.lit(MOST_GROWTH), growth)))
    rates = rates.withColumn("growth", F.when(growth.isNotNull(), F.col("growth")))
    published = rates.groupBy("industry", "variable", F.col("period").alias("target")).agg(F.sum("growth").alias("all_growth"), F.count("growth").alias("countries"))
    # Each quarter is the base of an estimate for the next one, its target.
    bases = rates.select(
        *SERIES,
        (F.col("period") + 1).alias("target"),
        F.col("v").alias("previous"),
        at("growth", 1 - OWN_QUARTERS, 0).alias("own"),
        at("v", 1, 1).alias("actual"),
        at("growth", 1, 1).alias("actual_growth"),
    )
    others = F.try_divide(F.col("all_growth") - F.coalesce("actual_growth", F.lit(0.0)), F.col("countries") - F.col("actual_growth").isNotNull().cast("int"))
    expected = F.coalesce((F.col("others") + F.col("own")) / 2, "others", "own", F.lit(0.0))
    estimates = (
        bases.join(published, ["industry", "variable", "target"], "left")
        .withColumn("others", others)
        .withColumn("estimate", F.col("previous") * (1 + expected))
        .withColumn("newest", newest)
    )
    tested = F.col("target").between(F.col("newest") - TEST_QUARTERS, F.col("newest") - 1)
    error = lambda guess: F.avg(F.when(tested, F.try_divide(100 * F.abs(F.col(guess) - F.col("actual")), F.abs("actual"))))
    now = lambda column: F.max(F.when(F.col("target") == F.col("newest"), F.col(column)))
    return (
        estimates.groupBy(*SERIES)
        .agg(
            period_to_quarter(F.max("newest")).alias("quarter"),
            now("previous").alias("previous"),
            now("estimate").alias("estimate"),
            error("estimate").alias("error"),
            error("previous").alias("naive_error"),
            F.max(F.col("target") > F.col("newest")).alias("has_newest"),
        )
        .where("previous is not null and not has_newest")
        .drop("has_newest")
    )
