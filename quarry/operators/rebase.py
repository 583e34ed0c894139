"""Index rebasing of long panels.

Every rebase is written as an aggregate of the few base rows per series joined
back to the panel.  The aggregate is partially combined on the map side, so a
series that holds a large share of the rows costs no more than any other, and
the per-series statistics are one row per series: adaptive execution turns the
join into a broadcast when their measured size is below the broadcast
threshold and keeps a sort-merge join (with skew splitting) above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTERLY_KEYS = ("country", "industry", "variable")
ANNUAL_KEYS = ("country", "variable")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary key value; keeps left's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def base_year_filter(base_year: int, time_col: str = "quarter", freq: str = "Q") -> Column:
    """Rows of ``base_year``, written as a range so that parquet can skip row groups.

    ``freq`` says what ``time_col`` holds: ``Q`` a quarter number, ``P`` an
    integer period, ``A`` a year.
    """
    t = F.col(time_col)
    if freq == "Q":
        return (t >= F.lit(float(base_year))) & (t < F.lit(float(base_year + 1)))
    if freq == "P":
        return (t >= F.lit(base_year * 4)) & (t < F.lit((base_year + 1) * 4))
    return t == F.lit(base_year)


def base_year_stats(
    df: DataFrame,
    base_year: int,
    keys: Sequence[str] = QUARTERLY_KEYS,
    time_col: str = "quarter",
    freq: str = "Q",
    value_col: str = "value",
) -> DataFrame:
    """Per series: base-year row count (copies and NULLs included), non-NULL count and mean.

    Only series with at least one base-year row appear.
    """
    base = df.where(base_year_filter(base_year, time_col, freq))
    return base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("base_rows"),
        F.count(value_col).alias("base_values"),
        F.avg(value_col).alias("base_mean"),
    )


def guarded_rebase(value: Column, rows: Column, mean: Column) -> Column:
    """value * 100 / mean with the three guards.

    No base rows or a zero mean leaves the value; base rows that are all NULL
    make the value NULL.
    """
    return (
        F.when(rows.isNull() | (rows == 0) | (mean == 0), value)
        .when(mean.isNull(), F.lit(None).cast("double"))
        .otherwise(F.try_divide(value * F.lit(100.0), mean))
    )


def rebase_to_base_year(
    df: DataFrame,
    base_year: int | None,
    keys: Sequence[str] = QUARTERLY_KEYS,
    time_col: str = "quarter",
    freq: str = "Q",
    value_col: str = "value",
    stats_source: DataFrame | None = None,
) -> DataFrame:
    """Rescale every series so that its base-year mean is 100 (see :func:`guarded_rebase`).

    ``stats_source`` lets a caller compute the statistics from a differently
    filtered copy of the same panel (for instance the base year of a range that
    excludes it); it defaults to ``df``.  ``base_year=None`` returns ``df``.
    """
    if base_year is None:
        return df
    stats = base_year_stats(stats_source if stats_source is not None else df, base_year, keys, time_col, freq, value_col)
    joined = _null_safe_join(df, stats.drop("base_values"), keys)
    return joined.withColumn(
        value_col, guarded_rebase(F.col(value_col), F.col("base_rows"), F.col("base_mean"))
    ).drop("base_rows", "base_mean")


def rebase_to_period(
    df: DataFrame,
    anchor_period: int,
    keys: Sequence[str] = QUARTERLY_KEYS,
    value_col: str = "value",
    time_col: str = "quarter",
) -> DataFrame:
    """Index every series to one anchor quarter = 100.

    The anchor value is the mean of the series' non-NULL values at the anchor;
    without an anchor row, or with a NULL or zero anchor, the whole series is NULL.
    """
    anchor_quarter = anchor_period / 4.0
    anchor = (
        df.where(F.col(time_col) == F.lit(anchor_quarter))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("_anchor"))
    )
    joined = _null_safe_join(df, anchor, keys)
    a = F.col("_anchor")
    return joined.withColumn(
        value_col,
        F.when(a.isNull() | (a == 0), F.lit(None).cast("double")).otherwise(
            F.try_divide(F.col(value_col) * F.lit(100.0), a)
        ),
    ).drop("_anchor")
