"""Projections, filters and small cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the source columns named in ``mapping`` under their canonical names."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def tag_constants(df: DataFrame, **tags) -> DataFrame:
    """Stamp constant columns (country, variable, industry...)."""
    return df.withColumns({k: F.lit(v) for k, v in tags.items()})


def filter_period_range(df: DataFrame, start, end, col: str = "quarter") -> DataFrame:
    """Inclusive range on a period-like column; a None bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def filter_dimensions(df: DataFrame, **values) -> DataFrame:
    """AND of equality (a scalar) and membership (a list) tests; an empty list keeps nothing."""
    cond = F.lit(True)
    for col, v in values.items():
        if isinstance(v, (list, tuple, set, frozenset)):
            cond = cond & (F.col(col).isin(*list(v)) if v else F.lit(False))
        else:
            cond = cond & (F.col(col) == F.lit(v))
    return df.where(cond)


def filter_quarter_of_year(df: DataFrame, quarter_of_year: int, col: str = "quarter") -> DataFrame:
    """Keep one quarter (1-4) of every year of a quarter-number column."""
    from quarry.operators.growth import quarter_of_year_filter

    return df.where(quarter_of_year_filter(quarter_of_year, col))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any NULL among ``cols`` (default all)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def drop_leading_rows(df: DataFrame, n: int, order: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Drop the first ``n`` rows of each ``by`` group in ``order``.

    For groups of bounded size, such as the rows of one sheet: each is ordered
    in one task.  ``order`` must be unique inside a group.
    """
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") > n).drop("_place")


def fill_default(df: DataFrame, **defaults) -> DataFrame:
    """Replace a missing value with a default, column by column."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items()})


def select_columns_like(df: DataFrame, pattern: str, fallback: str | None = None) -> list[str]:
    """Column names containing ``pattern`` (case-sensitive), else those containing ``fallback``."""
    hits = [c for c in df.columns if pattern in c]
    if not hits and fallback is not None:
        hits = [c for c in df.columns if fallback in c]
    return hits
