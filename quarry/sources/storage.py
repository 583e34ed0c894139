"""Where jobs write: folders under the cluster's shared checkpoint location.

Jobs that write tables or files place them under ``spark.checkpoint.dir``, a
folder every executor can reach.  Each run that produces a one-off output
gets a fresh sub-folder, so a job never overwrites or removes files it did not
make in that run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/quarry/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, table: str) -> str:
    """The stable folder of a stored table that jobs update run after run."""
    return f"{shared_root(spark)}/quarry/tables/{table}"
