import math
import os
from collections import Counter
from datetime import timezone
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

# Workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")])


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the stored tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("quarry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canon(rows, digits=6):
    """Multiset of rows with floats rounded, for order-free comparison."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits=6):
    a, e = canon(actual, digits), canon(expected, digits)
    if a != e:
        only_a = list((a - e).elements())[:8]
        only_e = list((e - a).elements())[:8]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected\nonly in result: {only_a}\nonly expected: {only_e}"
        )
