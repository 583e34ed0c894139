"""Every value ever published for each SDMX observation, with its period of validity.

Landed extracts are read as a stream and their distinct rows appended to
``vintages``.  :func:`publish_history` turns all vintages into spells of equal
values and writes them as a new version of the stored history, followed by a
record in ``versions``; readers see the newest recorded version.  A late row may
join or split spells around it, which only the vintages can tell, so they are
kept.  A batch replayed after a failure appends equal rows, which fall into one
spell, and a publication that stops part way leaves the last version in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.sdmx import CODED_KEY
from quarry.sources.tables import SCHEMAS
from quarry.streaming.sdmx_latest import observation_stream

VERSION_SCHEMA = "folder STRING, through_batch BIGINT"
VINTAGE_SCHEMA = SCHEMAS["sdmx_coded_obs"] + ", batch_id BIGINT"


def value_spells(vintages: DataFrame) -> DataFrame:
    """One row per observation and longest run of vintages with equal value and flag.

    ``valid_to`` is the start of the observation's next spell, NULL for its last.
    NULL equals NULL in keys, values and flags, and repeated rows count once.
    """
    releases = Window.partitionBy(*CODED_KEY).orderBy("last_update")
    state = F.struct("obs_value", "obs_flag")
    starts = vintages.withColumn("_before", F.lag(state).over(releases)).where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    return starts.select(*CODED_KEY, F.col("last_update").alias("valid_from"), F.lead("last_update").over(releases).alias("valid_to"), "obs_value", "obs_flag")


def start_vintage_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every landed extract that the checkpoint does not know yet to the table's vintages, then stop."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{table}/vintages")

    stream = observation_stream(spark, source, max_files_per_trigger)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()


def _newest_version(spark: SparkSession, table: str):
    """Folder and last batch of the newest published version, or None."""
    try:
        log = spark.read.schema(VERSION_SCHEMA).parquet(f"{table}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.select(F.max_by(F.struct("folder", "through_batch"), "through_batch").alias("v")).collect()[0]["v"]


def publish_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored history, brought up to date if vintages have arrived since its last version."""
    vintages = spark.read.schema(VINTAGE_SCHEMA).parquet(f"{table}/vintages")
    through = vintages.select(F.max("batch_id")).collect()[0][0]
    version = _newest_version(spark, table)
    folder = version["folder"] if version else None
    if folder is None or (through is not None and through > version["through_batch"]):
        folder = f"{table}/history/{uuid.uuid4().hex}"
        through = -1 if through is None else through
        value_spells(vintages.where(F.col("batch_id") <= through)).write.mode("errorifexists").parquet(folder)
        spark.createDataFrame([(folder, through)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return spark.read.schema(value_spells(vintages).schema).parquet(folder)
