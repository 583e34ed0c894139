"""Orderings that are part of a result: ranked cross-sections and pinned menus.

A ``position`` column carries the order, so results stay correct whatever the
physical row order.  Positions inside ``by`` groups (a workbook's sheet) use a
window per group.  Positions over a whole table use :func:`global_position`,
which sorts with range partitioning and numbers the rows partition by
partition, so no single task receives the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.copies import compact, expand_copies


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in ``order`` over the whole DataFrame.

    Equal rows are first counted, so that the copies of one row never stand in
    one task.  The distinct rows are range-partitioned on ``order``, sorted
    inside each partition and materialised once with a reliable checkpoint
    (under ``spark.checkpoint.dir``), so partition contents and order are fixed
    for the two reads that follow.  A row's first position follows from the
    copies before it in its partition and in earlier partitions; its copies
    take the positions from there on.  The table of per-partition counts has
    one row per partition.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    distinct = compact(df, df.columns, "_copies")
    ranged = distinct.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright(F.col("_rid"), 33)
    )
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy("_pid").agg(F.sum("_copies").alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier(Window.orderBy("_pid"))), F.lit(0)).alias("_off"))
    inside = F.coalesce(F.sum("_copies").over(earlier(Window.partitionBy("_pid").orderBy("_rid"))), F.lit(0))
    placed = tagged.withColumn("_inside", inside).join(offsets, "_pid")
    rows = expand_copies(placed, "_copies", spread_by=["_rid"], number="_number")
    position = (F.col("_off") + F.col("_inside") + F.col("_number")).cast("int")
    return rows.select(*df.columns, position.alias(name))


def with_position(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """1-based position in ``order`` inside each ``by`` group, or over the whole table; ``order`` must break all ties."""
    if not by:
        return global_position(df, order, name)
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def order_pinned_first(df: DataFrame, col: str, pinned: Sequence[str], name: str = "position") -> DataFrame:
    """Distinct non-NULL members, pinned members first, code-point order inside each tier."""
    members = df.select(col).where(F.col(col).isNotNull()).distinct()
    tier = F.when(F.col(col).isin(*pinned), F.lit(0)).otherwise(F.lit(1))
    return with_position(members, [tier.asc(), F.col(col).asc()], (), name).select(col, name)


def rank_by_value(
    df: DataFrame, col: str, by: Sequence[str] = (), ascending: bool = True, tiebreak: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Order a cross-section by a measure either way, NULLs last, then by the tie-break columns."""
    first = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    return with_position(df, [first, *[F.col(t).asc() for t in tiebreak]], by, name)
