"""Compacting repeated rows and expanding them back.

A panel may hold many exact copies of one row.  Operators that need an order
inside a series work on the compact form ``(columns..., copies)`` produced by a
partially aggregated ``groupBy``, so a hot group of copies never lands whole in
one window partition.  :func:`expand_copies` turns the compact form back into
one row per copy; groups larger than ``chunk`` are first split into chunk
descriptors and spread over the cluster, so no single task emits a huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def compact(df: DataFrame, columns: list[str], name: str = "copies") -> DataFrame:
    """One row per distinct combination of ``columns`` with its number of copies."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK, spread_by: list[str] | None = None, number: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count <= 0 vanish); drops the count.

    Each row is first cut into descriptors of at most ``chunk`` copies.  With
    ``spread_by``, the descriptors are hash-partitioned on those columns plus
    the chunk number, so the chunks of one huge group are expanded by many
    tasks; the exchange moves descriptors, not the expanded rows.  ``number``
    names a column that numbers the copies of a row from 1.
    """
    n = F.col(count_col)
    chunks = df.where(n >= 1).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / F.lit(chunk)).cast("bigint")))
    )
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * F.lit(chunk)))
    if spread_by:
        sized = sized.repartition(*[F.col(c) for c in spread_by], F.col("_chunk"))
    expanded = sized.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))))
    if number:
        expanded = expanded.withColumn(number, F.col("_chunk") * F.lit(chunk) + F.col("_copy"))
    return expanded.drop("_chunk", "_size", "_copy", count_col)
