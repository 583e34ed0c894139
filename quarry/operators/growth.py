"""Growth rates of series: quarter on quarter, year on year, and inside eras.

The order inside a series is (period, value with NULLs last).  Growth is
``round_half_even((v / previous - 1) * 100, 2)``, NULL without a previous value
or when the previous value is 0.  Two options follow common dashboard use:

* ``fill="ffill"`` (default) replaces a NULL value, for the computation only,
  by the last earlier non-NULL value of the series; ``fill="none"`` lets it
  propagate as NULL.
* ``gaps="row"`` (default) compares with the preceding row whatever its
  quarter; ``gaps="calendar"`` compares with the last row of the quarter
  exactly one quarter earlier, and gives NULL across a gap.

Rows are first compacted to ``(series, period, value, copies)``: copies of one
row are indistinguishable, so the first copy is compared with the preceding
distinct row and every later copy with an identical value.  The window then
runs over at most one row per distinct value and quarter of a series and
stretch of the input (one task's share), rather than one per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_even
from quarry.functions.periods import period_of_quarter
from quarry.operators.copies import compact, expand_copies
from quarry.operators.rebase import QUARTERLY_KEYS


def growth_percent(v: Column, prev: Column) -> Column:
    """(v / prev - 1) * 100 rounded half-even to 2 decimals; NULL for a NULL or zero prev."""
    ratio = F.try_divide(v, prev)
    return F.when(prev.isNull() | (prev == 0) | v.isNull(), F.lit(None).cast("double")).otherwise(
        round_half_even((ratio - F.lit(1.0)) * F.lit(100.0), 2)
    )


def compact_growth(
    cdf: DataFrame,
    keys: Sequence[str],
    gaps: str = "row",
    fill: str = "ffill",
    period_col: str = "period",
    value_col: str = "value",
) -> DataFrame:
    """Add ``growth_first`` and ``growth_rest`` to a compact series table.

    ``growth_first`` is the growth of the first copy of a row, ``growth_rest``
    that of each further copy.
    """
    if gaps not in ("row", "calendar"):
        raise ValueError(f"gaps must be 'row' or 'calendar', not {gaps!r}")
    if fill not in ("ffill", "none"):
        raise ValueError(f"fill must be 'ffill' or 'none', not {fill!r}")
    v = F.col(value_col)
    ordered = Window.partitionBy(*keys).orderBy(F.col(period_col).asc(), v.asc_nulls_last())
    out = cdf
    if fill == "ffill":
        out = out.withColumn(
            "_own", F.last(v, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        )
    else:
        out = out.withColumn("_own", v)
    own = F.col("_own")
    if gaps == "row":
        out = out.withColumn("_prev", F.lag(own, 1).over(ordered))
        out = out.withColumn("growth_first", growth_percent(own, F.col("_prev")))
        out = out.withColumn("growth_rest", growth_percent(own, own))
    else:
        out = out.withColumn("_rn", F.row_number().over(ordered))
        previous_quarter = Window.partitionBy(*keys).orderBy(F.col(period_col)).rangeBetween(-1, -1)
        out = out.withColumn("_prev", F.max_by(own, F.col("_rn")).over(previous_quarter))
        out = out.withColumn("growth_first", growth_percent(own, F.col("_prev")))
        out = out.withColumn("growth_rest", F.col("growth_first")).drop("_rn")
    return out.drop("_own", "_prev")


def expand_growth(
    gdf: DataFrame, count_col: str = "copies", growth_col: str = "growth", spread_by: Sequence[str] | None = None
) -> DataFrame:
    """Back to one row per copy: the first copy takes ``growth_first``, the others ``growth_rest``."""
    parts = F.array(
        F.struct(F.lit(1).cast("bigint").alias("_n"), F.col("growth_first").alias("_g")),
        F.struct((F.col(count_col) - 1).alias("_n"), F.col("growth_rest").alias("_g")),
    )
    rest = [c for c in gdf.columns if c not in (count_col, "growth_first", "growth_rest")]
    split = gdf.select(*rest, F.inline(parts)).where(F.col("_n") >= 1)
    return expand_copies(split.withColumnRenamed("_g", growth_col), "_n", spread_by=list(spread_by or []))


def series_growth(
    df: DataFrame,
    keys: Sequence[str] = QUARTERLY_KEYS,
    gaps: str = "row",
    fill: str = "ffill",
    quarter_col: str = "quarter",
    value_col: str = "value",
) -> DataFrame:
    """Growth of every row of every series; one output row per input row.

    Output columns are the keys, the quarter, the value and ``growth``.
    """
    row = [*keys, quarter_col, value_col]
    # Rows of a series that are read together move together, and compress well.
    # Copies are combined per stretch of the input, so many tasks share a hot group.
    # Those of several stretches follow each other in the window, like single copies.
    stretches = df.select(*row, F.spark_partition_id().alias("_stretch")).repartition(*keys, "_stretch")
    c = compact(stretches, [*row, "_stretch"]).drop("_stretch").repartition(*keys)
    c = c.withColumn("_period", period_of_quarter(quarter_col))
    g = compact_growth(c, keys, gaps, fill, "_period", value_col)
    return expand_growth(g.drop("_period"), spread_by=keys)


def quarter_of_year_filter(quarter_of_year: int, quarter_col: str = "quarter") -> Column:
    """Rows of one quarter (1-4) of every year."""
    if quarter_of_year not in (1, 2, 3, 4):
        raise ValueError("quarter_of_year must be 1, 2, 3 or 4")
    return F.pmod(period_of_quarter(quarter_col), F.lit(4)) == F.lit(quarter_of_year - 1)


def growth_qoq(df: DataFrame, keys=QUARTERLY_KEYS, gaps: str = "row", fill: str = "ffill") -> DataFrame:
    """Quarter-on-quarter growth of every row."""
    return series_growth(df, keys, gaps, fill)


def growth_yoy(df: DataFrame, quarter_of_year: int = 4, keys=QUARTERLY_KEYS, fill: str = "ffill") -> DataFrame:
    """Keep one quarter of each year, then growth between consecutive kept rows."""
    return series_growth(df.where(quarter_of_year_filter(quarter_of_year)), keys, "row", fill)


def growth_in_range(
    df: DataFrame,
    start: int | None,
    end: int | None,
    kind: str = "qoq",
    quarter_of_year: int = 4,
    keys=QUARTERLY_KEYS,
    gaps: str = "row",
    fill: str = "ffill",
) -> DataFrame:
    """Growth for the periods ``start``..``end`` (inclusive, integer periods; None is open).

    One quarter (qoq) or four (yoy) before ``start`` are read as look-back so
    that the first requested period has a rate, then removed; rows with a NULL
    value or NULL growth are dropped.
    """
    lookback = {"qoq": 1, "yoy": 4}[kind]
    lo = None if start is None else (start - lookback) / 4.0
    ranged = df
    if lo is not None:
        ranged = ranged.where(F.col("quarter") >= F.lit(lo))
    if end is not None:
        ranged = ranged.where(F.col("quarter") <= F.lit(end / 4.0))
    if kind == "yoy":
        ranged = ranged.where(quarter_of_year_filter(quarter_of_year))
    g = series_growth(ranged, keys, gaps, fill)
    keep = F.col("value").isNotNull() & F.col("growth").isNotNull()
    if start is not None:
        keep = keep & (F.col("quarter") >= F.lit(start / 4.0))
    return g.where(keep)


def growth_by_era(
    df: DataFrame,
    eras: Sequence[tuple[str, int, int]],
    keys=QUARTERLY_KEYS,
    fill: str = "ffill",
) -> DataFrame:
    """Quarter-on-quarter growth inside named, inclusive period ranges ``(name, start, end)``.

    Eras may overlap: a row is copied into every era that holds it (a narrow
    explode against the literal era list, no join).  Each era starts afresh, so
    its first row has no growth.  Rows with a NULL value or NULL growth are
    dropped.
    """
    era_list = F.array(
        *[F.struct(F.lit(n).alias("era"), F.lit(s).alias("lo"), F.lit(e).alias("hi")) for n, s, e in eras]
    )
    p = period_of_quarter("quarter")
    lo = min(s for _, s, _ in eras)
    hi = max(e for _, _, e in eras)
    ranged = df.where((F.col("quarter") >= F.lit(lo / 4.0)) & (F.col("quarter") <= F.lit(hi / 4.0)))
    tagged = ranged.select(
        "*", F.explode(F.filter(era_list, lambda x: (p >= x["lo"]) & (p <= x["hi"]))).alias("_era")
    ).withColumn("era", F.col("_era.era")).drop("_era")
    g = series_growth(tagged, ["era", *keys], "row", fill)
    return g.where(F.col("value").isNotNull() & F.col("growth").isNotNull())
