"""Exact deduplication against a persistent index of text digests.

Two texts are equal when they are identical after all white space is removed.
The index is a table of digests, bucketed and sorted by digest.  A new batch
is reduced to one row per digest, a sort-merge anti join with the index finds
the digests not seen before, and only those are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import WHITESPACE, saved

# Digests of one bucket, and the fewest buckets of an index.
BUCKET_ROWS, LEAST_BUCKETS = 1_500_000, 64


def text_digest(text: str) -> Column:
    """SHA-256 in lower-case hex of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITESPACE, "").cast("binary"), 256)


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", rows: int = 0) -> str:
    """Name of the digest index stored at ``path``, created empty if there is none.

    A new index gets a bucket for every 1.5 million of the ``rows`` that it is
    meant for (about 128 MB), and at least 64.  The number is kept beside the
    index and holds for good, whoever opens it.
    """
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {_stored_buckets(spark, path, rows)} BUCKETS LOCATION '{path}'"
    )
    return name


def _stored_buckets(spark: SparkSession, path: str, rows: int) -> int:
    """The bucket count kept beside the index at ``path``; a new index gets one for so many ``rows``."""
    settings = f"{path.rstrip('/')}_settings"
    try:
        return spark.read.schema("buckets int").parquet(settings).first()["buckets"]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    buckets = max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(settings)
    return buckets


def deduplicate(batch: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark which rows of ``batch`` stay, and add their digests to ``index``.

    Of equal texts the row with the most characters in the original text stays,
    then the one with the smallest id.  A text that an earlier batch brought is
    dropped in favour of that batch's row.

    Returns ``id, keep_id, group_size, kept, text_sha256`` for every row:
    ``keep_id`` is the id of the row that stays and ``group_size`` the number of
    rows in this batch with the text.  A null text counts as empty, so nulls,
    empty texts and texts of white space are equal.  Of rows repeated with the
    same id one stays.  Running a batch again gives the same result.
    """
    spark = batch.sparkSession
    # The texts are read once; the number tells repeated rows apart.
    rows = saved(
        batch.select(
            F.col(id_col).alias("_id"),
            text_digest(text_col).alias("text_sha256"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("_chars"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "text_digests",
    )
    best = F.min(F.struct((-F.col("_chars")).alias("_less"), "_id", "_row")).alias("_best")
    groups = rows.groupBy("text_sha256").agg(F.count("*").alias("group_size"), best)

    stored = spark.table(index)
    unseen = groups.hint("merge").join(stored.hint("merge"), "text_sha256", "left_anti")
    buckets = _bucket_count(spark, index)
    # One task per bucket, so that an append adds one file to each bucket.
    unseen.select("text_sha256", F.col("_best._id").alias("keep_id")).repartition(buckets, "text_sha256").write.insertInto(index)

    verdicts = groups.join(spark.table(index), "text_sha256").select(
        "text_sha256",
        "keep_id",
        "group_size",
        F.when(F.col("_best._id").eqNullSafe(F.col("keep_id")), F.col("_best._row")).alias("_kept_row"),
    )
    # Both sides are plain tables here, so that a text with very many copies is split among tasks.
    return rows.join(saved(verdicts, "text_verdicts"), "text_sha256").select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("_row") == F.col("_kept_row"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``deduplicate`` keeps, with all their columns."""
    kept = deduplicate(docs, index, id_col, text_col).where("kept")
    kept = kept.select(F.xxhash64(id_col, "text_sha256").alias("_pair"), F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha256"))
    # Joined on id and digest together, so that the copies of one text are spread over the tasks.
    # The document travels as one value, whatever its columns are called.
    rows = docs.select(F.struct(*docs.columns).alias("_document"), text_digest(text_col).alias("_digest"), F.col(id_col).alias("_own"))
    rows = rows.withColumn("_pair", F.xxhash64("_own", "_digest"))
    same = (F.col("_digest") == F.col("_sha256")) & F.col("_own").eqNullSafe(F.col("_id"))
    once = F.row_number().over(Window.partitionBy("_pair").orderBy("_pair"))
    return rows.join(kept, "_pair").where(same).withColumn("_copy", once).where("_copy = 1").select("_document.*")


def _bucket_count(spark: SparkSession, index: str) -> int:
    rows = spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0]["data_type"])
