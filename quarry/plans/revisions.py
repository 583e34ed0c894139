"""How published figures change: between two panels, and from first to latest vintage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_even
from quarry.functions.periods import label_to_period, period_of_quarter, period_to_quarter
from quarry.operators.spans import quarter_means
from quarry.plans.figures import SERIES

# Index series of the coded feed: volume indexes and other indexes.
INDEX_UNITS = ("CLV_I20", "I20")


def panel_release_diff(old: DataFrame, new: DataFrame, min_change: float = 0.1) -> DataFrame:
    """What a new build would add, drop and revise in each series of the stored panel.

    A quarter's value is the mean of its non-NULL values.  ``added`` and
    ``lost`` count quarters with a value on one side only; ``revised`` those
    whose value changes by more than ``min_change`` percent.  A quarter whose
    old value is 0 has no revision.  Neither panel is written.
    """
    # Both panels meet in one grouping, so neither is joined to the other.
    rows = old.select(*SERIES, "quarter", F.col("value").alias("old"), F.lit(0).alias("side")).unionByName(
        new.select(*SERIES, "quarter", F.col("value").alias("new"), F.lit(1).alias("side")), allowMissingColumns=True
    )
    means = {"old": F.col("old"), "new": F.col("new")}
    sides = {"first": F.min("side"), "last": F.max("side")}
    quarters = quarter_means(rows, SERIES, period_of_quarter("quarter"), means, sides)
    revision = F.abs(F.try_divide("new", "old") - 1) * 100
    last = lambda side: period_to_quarter(F.max(F.when(F.col(side).isNotNull(), F.col("period"))))
    return (
        quarters.withColumn("revision", revision)
        .groupBy(*SERIES)
        .agg(
            F.when(F.min("first") == 1, "new").when(F.max("last") == 0, "dropped").otherwise("kept").alias("status"),
            F.count_if(F.col("old").isNull() & F.col("new").isNotNull()).alias("added"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNull()).alias("lost"),
            F.count_if(F.col("revision") > min_change).alias("revised"),
            round_half_even(F.max("revision"), 2).alias("max_revision"),
            last("old").alias("old_last"),
            last("new").alias("new_last"),
        )
    )


def growth_reliability(coded: DataFrame) -> DataFrame:
    """How far the first published quarterly growth of each index series was revised later.

    First growth compares a quarter with the one before as both were known when
    the quarter first appeared; latest growth compares their latest values.
    Only quarters published at two or more times, with both rates, count.
    """
    series = ["structure_id", "unit", "na_item", "nace_r2", "geo"]
    kept = coded.where((F.col("freq") == "Q") & (F.col("s_adj") == "SCA") & F.col("unit").isin(*INDEX_UNITS))
    # Copies of a vintage go first, so a quarter's list is as long as its number of releases.
    vintages = kept.groupBy(*series, label_to_period("time_period").alias("period"), "last_update").agg(F.max("obs_value").alias("v"))
    quarters = vintages.where("period is not null").groupBy(*series, "period").agg(F.array_sort(F.collect_list(F.struct("last_update", "v"))).alias("own"))
    before = Window.partitionBy(*series).orderBy("period").rangeBetween(-1, -1)
    known = F.filter("before", lambda x: x["last_update"] <= F.col("own")[0]["last_update"])
    rates = (
        quarters.withColumn("before", F.first("own").over(before))
        .where("size(own) > 1 and before is not null")
        .select(*series, _growth(F.col("own")[0]["v"], _last(known)).alias("first"), _growth(_last(F.col("own")), _last(F.col("before"))).alias("latest"))
        .where("first is not null and latest is not null")
    )
    revision = F.col("latest") - F.col("first")
    return rates.groupBy(*series).agg(
        F.count("*").alias("quarters"),
        F.avg(revision).alias("mean_revision"),
        F.avg(F.abs(revision)).alias("mean_abs_revision"),
        F.count_if(F.signum("first") * F.signum("latest") < 0).alias("sign_changes"),
    )


def _last(vintages: Column) -> Column:
    return F.try_element_at(vintages, F.lit(-1))["v"]


def _growth(new: Column, old: Column) -> Column:
    return (F.try_divide(new, old) - 1) * 100
