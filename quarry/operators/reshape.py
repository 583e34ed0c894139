"""Reshaping: wide to long, long to wide, and completing a grid of periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str], var_name: str, value_name: str) -> DataFrame:
    """Wide to long, keeping NULL cells; ``columns`` are cast to double first."""
    typed = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    return typed.unpivot(list(ids), list(columns), var_name, value_name)


def to_wide(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence[str]) -> DataFrame:
    """Long to wide without aggregation: a cell held by two rows fails the query."""
    cells = [
        F.when(
            F.count(F.when(F.col(column) == v, F.lit(1))) > 1,
            F.raise_error(F.lit(f"duplicate cell for {column} = {v}")),
        ).otherwise(F.max(F.when(F.col(column) == v, F.col(value))))
        .alias(v)
        for v in values
    ]
    return df.groupBy(*index).agg(*cells)


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence[str]) -> DataFrame:
    """Long to wide averaging duplicates over non-NULL values; all-NULL rows are dropped."""
    # A pivot would group, and move, the rows twice.
    cells = [F.avg(F.when(F.col(column) == v, F.col(value))).alias(v) for v in values]
    wide = df.where(F.col(column).isin(*values)).groupBy(*index).agg(*cells)
    keep = F.lit(False)
    for v in values:
        keep = keep | F.col(f"`{v}`").isNotNull()
    return wide.where(keep)


def complete_grid(df: DataFrame, keys: Sequence[str], period: str, fill: dict[str, Column] | None = None) -> DataFrame:
    """Rows for every (observed key, observed period) cell that ``df`` lacks.

    The observed periods form one sorted array, a scalar subquery bounded by
    the calendar (four quarters or one year per year of data).  Each key's
    present periods are gathered with a partially combined ``collect_set``,
    which is bounded the same way however many rows the key holds.  The
    missing periods of a key are the difference of the two arrays, exploded.
    There is no grid join.  ``period`` must be an integer column; ``fill``
    gives the other columns of the new rows.
    """
    observed = df.select(F.sort_array(F.collect_set(period))).scalar()
    present = df.groupBy(*keys).agg(F.collect_set(period).alias("_have"))
    missing = present.select(*keys, F.explode(F.array_except(observed, F.col("_have"))).alias(period))
    return missing.withColumns(fill or {})
