"""Latest vintage of SDMX observations, maintained by a streaming query.

Landed extracts are read as a file stream in any order and batch size.  Each
micro-batch is reduced to its latest row per observation key and appended to a
log-structured table; the table's current content is the latest row per key
over everything appended, so a late row with an older stamp never wins.  The
checkpoint remembers which files were read, and the stream holds no other
state.  A batch replayed after a failure appends identical rows, which the
read collapses, so a restart neither loses nor doubles observations.

:func:`compact_latest_table` folds the appended updates into a snapshot and
records the last batch it covers; reads then combine the newest snapshot with
the updates of later batches only, so the table does not grow with every batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.sdmx import latest_vintage
from quarry.sources.tables import SCHEMAS


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed parquet extracts at ``source`` as a stream of observations; a NaN value is NULL."""
    reader = spark.readStream.schema(SCHEMAS["sdmx_coded_obs"])
    folder, name = source.rstrip("/").rsplit("/", 1)
    if name.endswith(".parquet") and not any(ch in name for ch in "*?[{"):
        # A single landed file: watch its folder through a glob that matches only
        # this name (a plain file path cannot serve as a stream's base folder).
        reader = reader.option("basePath", folder)
        source = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).withColumn("obs_value", F.when(F.isnan("obs_value"), None).otherwise(F.col("obs_value")))


def start_latest_vintage_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from landed parquet extracts at ``source`` into ``table``."""
    stream = observation_stream(spark, source, max_files_per_trigger)

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        latest_vintage(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{table}/updates")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_updates)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COMPACTION_SCHEMA = "snapshot STRING, through_batch BIGINT"
UPDATE_SCHEMA = SCHEMAS["sdmx_coded_obs"] + ", batch_id BIGINT"


def _latest_compaction(spark: SparkSession, table: str):
    """The newest compaction record (snapshot folder and last batch), or None."""
    try:
        log = spark.read.schema(COMPACTION_SCHEMA).parquet(f"{table}/compactions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    rows = log.orderBy(F.col("through_batch").desc()).limit(1).collect()
    return rows[0] if rows else None


def _current_rows(spark: SparkSession, table: str, through: int | None = None) -> DataFrame:
    """Snapshot rows plus the updates after it (and up to ``through`` when given), not yet collapsed."""
    updates = spark.read.schema(UPDATE_SCHEMA).parquet(f"{table}/updates")
    compaction = _latest_compaction(spark, table)
    if through is not None:
        updates = updates.where(F.col("batch_id") <= through)
    if compaction is None:
        return updates.drop("batch_id")
    later = updates.where(F.col("batch_id") > compaction["through_batch"]).drop("batch_id")
    snapshot = spark.read.schema(SCHEMAS["sdmx_coded_obs"]).parquet(compaction["snapshot"])
    return snapshot.unionByName(later)


def read_latest_table(spark: SparkSession, table: str) -> DataFrame:
    """Current content of the stored table: one row per observation key, its latest vintage."""
    return latest_vintage(_current_rows(spark, table))


def compact_latest_table(spark: SparkSession, table: str, after: int = 1) -> str | None:
    """Fold all updates appended so far into a new snapshot; returns its folder.

    Nothing happens before ``after`` batches have come since the last snapshot.
    The last batch is fixed first, so updates appended while compacting are
    left for later reads and compactions.  The snapshot is written before its
    record, so a compaction stopped part way changes nothing.
    """
    through = spark.read.schema(UPDATE_SCHEMA).parquet(f"{table}/updates").select(F.max("batch_id")).collect()[0][0]
    last = _latest_compaction(spark, table)
    if through is None or through - (last["through_batch"] if last else -1) < after:
        return None
    snapshot = f"{table}/snapshots/{uuid.uuid4().hex}"
    latest_vintage(_current_rows(spark, table, through)).write.mode("errorifexists").parquet(snapshot)
    record = spark.createDataFrame([(snapshot, through)], COMPACTION_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{table}/compactions")
    return snapshot
