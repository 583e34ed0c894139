"""Flags and relative sizes added to report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _group_max(df: DataFrame, expr: Column, by: Sequence[str], name: str) -> DataFrame:
    """Attach the maximum of the table, or of each group; groups are of bounded size, such as the rows of one sheet."""
    top = F.max(expr).over(Window.partitionBy(*by)) if by else df.select(F.max(expr)).scalar()
    return df.withColumn(name, top)


def share_of_max(df: DataFrame, col: str, by: Sequence[str] = (), scale: float = 0.9, name: str = "relative_size") -> DataFrame:
    """``col`` over the largest ``col`` of its group, times ``scale``."""
    with_max = _group_max(df, F.col(col), by, "_max")
    return with_max.withColumn(name, F.try_divide(F.col(col), F.col("_max")) * F.lit(scale)).drop("_max")


def flag_dominant(df: DataFrame, col: str, by: Sequence[str] = (), frac: float = 0.5, name: str = "dominant") -> DataFrame:
    """True where ``abs(col)`` is at least ``frac`` of the group's largest absolute value; NULL is False."""
    with_max = _group_max(df, F.abs(F.col(col)), by, "_max")
    flag = F.coalesce(F.abs(F.col(col)) >= F.lit(frac) * F.col("_max"), F.lit(False))
    return with_max.withColumn(name, flag).drop("_max")


def mark_provisional(df: DataFrame, col: str, members: Sequence[str], mark: str = "*") -> DataFrame:
    """Append ``mark`` to the labels that exactly equal a provisional member."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isin(*members), F.concat(c, F.lit(mark))).otherwise(c))
