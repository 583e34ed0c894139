"""SDMX observation feeds: latest vintage, landed SDMX-CSV extracts.

An observation is identified by its dimensions; every landed extract carries
``last_update``, the time it was published.  Revisions are resolved by keeping,
per observation, the row of the latest extract.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import nan_to_null
from quarry.functions.periods import label_to_period

CODED_KEY = ("structure_id", "freq", "unit", "s_adj", "na_item", "nace_r2", "geo", "time_period")
CODED_COLUMNS = (*CODED_KEY, "obs_value", "obs_flag", "last_update")
LABELLED_COLUMNS = (
    "structure_id",
    "freq",
    "ref_area",
    "reference_area",
    "measure",
    "unit_measure",
    "transformation",
    "time_period",
    "obs_value",
    "obs_status",
    "unit_mult",
    "decimals",
)
# Column headers of labelled SDMX-CSV files, in file order, and our names for them.
LABELLED_HEADERS = {
    "STRUCTURE_ID": "structure_id",
    "FREQ": "freq",
    "REF_AREA": "ref_area",
    "Reference area": "reference_area",
    "MEASURE": "measure",
    "UNIT_MEASURE": "unit_measure",
    "TRANSFORMATION": "transformation",
    "TIME_PERIOD": "time_period",
    "OBS_VALUE": "obs_value",
    "OBS_STATUS": "obs_status",
    "UNIT_MULT": "unit_mult",
    "DECIMALS": "decimals",
}


def latest_vintage(obs: DataFrame, key: Sequence[str] = CODED_KEY, stamp: str = "last_update") -> DataFrame:
    """One row per observation key: the row with the greatest ``stamp``.

    ``max_by`` is combined partially on the map side, so an observation that
    was landed many times costs one row per map task in the shuffle.  A NULL
    key value is an ordinary value.  A latest row with a NULL value stays NULL.
    """
    rest = [c for c in obs.columns if c not in key]
    latest = obs.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(stamp)).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*obs.columns)


def _read_layouts(spark: SparkSession, path: str, known: str) -> list[DataFrame]:
    """The CSV files under ``path`` as text columns, one DataFrame per distinct header line.

    A header line is one that names the column ``known``.  Files of one folder
    may order their columns differently, and Spark would take the first file's
    order for all of them.
    """
    header = rf'(?i)^(.*,)?"?{known}"?(,.*)?$'
    lines = spark.read.text(path).where(F.col("value").rlike(header)).select(F.col("_metadata.file_path").alias("file"), "value")
    layouts = lines.distinct().groupBy("value").agg(F.collect_list("file").alias("files")).orderBy("value").collect()
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("encoding", "UTF-8")
    return [reader.csv([unquote(f) for f in layout["files"]]) for layout in layouts] or [reader.csv(path)]


def read_sdmx_csv(
    spark: SparkSession,
    path: str,
    structure_id: str | None = None,
    geos: Sequence[str] | None = None,
    unit: str | None = None,
    s_adj: str | None = None,
    start: str | None = None,
) -> DataFrame:
    """Read coded SDMX-CSV extracts of one dataflow folder by header name.

    Every field is read as text under the header's own name, then typed:
    ``obs_value`` is a double (empty or 'NaN' is NULL) and ``last_update`` a
    timestamp.  The restrictions become filters; ``start`` is a quarter label
    compared as a period.
    """
    df = reduce(DataFrame.unionByName, [_coded(raw) for raw in _read_layouts(spark, path, "structure_id")])
    if structure_id is not None:
        df = df.where(F.col("structure_id") == structure_id)
    if geos is not None:
        df = df.where(F.col("geo").isin(*geos) if geos else F.lit(False))
    if unit is not None:
        df = df.where(F.col("unit") == unit)
    if s_adj is not None:
        df = df.where(F.col("s_adj") == s_adj)
    if start is not None:
        from quarry.plans.selection import parse_label

        df = df.where(label_to_period("time_period") >= F.lit(parse_label(start)))
    return df


def read_sdmx_labelled_csv(
    spark: SparkSession,
    path: str,
    structure_id: str | None = None,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Read labelled SDMX-CSV (code and label columns) by header name.

    Labels keep their spaces and non-ASCII characters; ``first`` and ``last``
    bound ``time_period`` as text (within one frequency the text order is the
    time order).
    """
    layouts = _read_layouts(spark, path, next(iter(LABELLED_HEADERS)))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_labelled(raw) for raw in layouts])
    if structure_id is not None:
        df = df.where(F.col("structure_id") == structure_id)
    if first is not None:
        df = df.where(F.col("time_period") >= first)
    if last is not None:
        df = df.where(F.col("time_period") <= last)
    return df.select("structure_id", "ref_area", "reference_area", "time_period", "obs_value", "obs_status")


def _coded(raw: DataFrame) -> DataFrame:
    lower = {c.lower(): c for c in raw.columns}
    cols = []
    for c in CODED_COLUMNS:
        src = F.col(f"`{lower[c]}`") if c in lower else F.lit(None).cast("string")
        if c == "obs_value":
            src = nan_to_null(src.try_cast("double"))
        elif c == "last_update":
            src = src.try_cast("timestamp")
        cols.append(src.alias(c))
    return raw.select(*cols)


def _labelled(raw: DataFrame) -> DataFrame:
    return raw.select(
        *[
            (nan_to_null(F.col(f"`{h}`").try_cast("double")) if c == "obs_value" else F.col(f"`{h}`")).alias(c)
            for h, c in LABELLED_HEADERS.items()
            if h in raw.columns
        ]
    )
