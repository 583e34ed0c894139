"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.storage import fresh_dir
from quarry.sources.tables import table_path

# The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_CLASS = r"[\x20\x09-\x0D]"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored corpus table, with whatever columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint location and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what stands before them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_modulus(key: str, modulus: int) -> Column:
    """CRC-32 of the key written as text, modulo ``modulus``: the fold of a row in hold-out tests."""
    return F.crc32(F.col(key).cast("string")) % modulus


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str, buckets: int = 512) -> DataFrame:
    """Number the rows of every group from 0 in ``out`` without bringing a group to one task.

    Rows of a group are dealt to ``buckets`` by a hash of ``order`` and sorted
    inside each; bucket totals give each bucket its first number.  The order is
    therefore a fixed shuffle of the group.  Rows equal in ``order`` are
    numbered in any order.  Group columns must not hold nulls.
    """
    bucket, first = f"_{out}_bucket", f"_{out}_first"
    keys = [*group, bucket]
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*keys).agg(F.count("*").alias("_n")).select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(first))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    placed = dealt.withColumn(out, inside).join(totals, keys)
    return placed.withColumn(out, F.col(out) - 1 + F.col(first)).drop(bucket, first)


def text_slices(batch: pa.RecordBatch, text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``most_bytes`` of text each; a longer text stands alone.

    Arrow's spare memory is given back after each slice, as a worker may idle for long afterwards.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    block = (np.cumsum(sizes) - 1) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)
            pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, a line feed after each text, and where each text starts.

    The starts have one more entry than there are texts; a null text is empty.
    """
    column = pc.fill_null(column, "")
    sizes = np.asarray(pc.binary_length(column), dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    joined = "\n".join(column.to_pylist()) + "\n" if len(column) else ""
    return np.frombuffer(joined.encode("utf-8"), dtype=np.uint8), starts
