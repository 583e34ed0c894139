"""Incremental refresh of the stored quarterly panel.

Every input row belongs to a country, and so does every panel row made from it.
Each run works out one fingerprint per country over all inputs, whatever the
order of their rows, and harmonises only the countries whose fingerprint has
changed since the last run: new releases, but also replaced extracts, a changed
seed panel or code list, and withdrawn data.

The stored table is a folder on shared storage:

* ``rows/<id>/`` holds the panel rows of the countries that one run has updated;
* ``state/<id>/`` holds every country's fingerprint and the part with its rows;
* ``log/`` has one row per committed run, naming its state.

A run appends its log row last.  One that stops before leaves folders that nothing
refers to, and no change.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import recode_with_table
from quarry.plans.build import PANEL_ORDER, build_quarterly_panel

PANEL_KEY = ("quarter", "country", "industry", "variable")
PANEL_SCHEMA = "quarter DOUBLE, country STRING, industry STRING, value DOUBLE, variable STRING"
STATE_SCHEMA = "owner STRING, print STRING, part STRING"
LOG_SCHEMA = "version BIGINT, state STRING"
# Parts with current rows; with more, a run gathers them in one.
MOST_PARTS = 20


def merge_by_key(target: DataFrame, new_rows: DataFrame, key=PANEL_KEY) -> DataFrame:
    """Target rows whose key is absent from ``new_rows`` (with their repeats), plus all new rows."""
    return kept_rows(target, new_rows, key).unionByName(new_rows.select(*PANEL_ORDER))


def kept_rows(target: DataFrame, new_rows: DataFrame, key=PANEL_KEY) -> DataFrame:
    """Target rows whose key is absent from ``new_rows``, with their repeats."""
    keys = new_rows.select(*key).distinct()
    cond = [target[k].eqNullSafe(keys[k]) for k in key]
    return target.join(keys, cond, "left_anti").select(*PANEL_ORDER)


def _owner(country: str = "country") -> Column:
    return F.coalesce(country, F.lit("")).alias("owner")


def _named_geos(sdmx_coded: DataFrame, code_lists: DataFrame) -> DataFrame:
    """``geo, owner``: the country of each geography code, as the harmonised panel names it."""
    names = code_lists.where("list_name = 'geo'").select("code", "label")
    return recode_with_table(sdmx_coded.select("geo").distinct(), "geo", names, "country").select("geo", _owner())


def fingerprints(seed_panel: DataFrame, sdmx_coded: DataFrame, bulletin_files: DataFrame, sheet_cells: DataFrame, code_lists: DataFrame) -> DataFrame:
    """``owner, print`` of every country in any input.  Two inputs with the same rows in any order have the same prints."""

    def summed(rows: DataFrame, *by: str) -> DataFrame:
        # Sums rather than exclusive ors, in which copies would cancel out.
        row = F.xxhash64(*[c for c in rows.columns if c != "owner"]).cast("decimal(20,0)")
        return rows.groupBy(*by).agg(F.sum(row).alias("total"), F.count("*").alias("rows"))

    books = sheet_cells.select("workbook_id", _owner("area")).distinct()
    parts = [
        summed(seed_panel.withColumn("owner", _owner()), "owner"),
        summed(sdmx_coded, "geo").join(_named_geos(sdmx_coded, code_lists), "geo"),
        summed(bulletin_files.withColumn("owner", _owner("area")), "owner"),
        # A workbook counts as a whole for each area that it names.
        summed(sheet_cells, "workbook_id").join(books, "workbook_id"),
    ]
    tagged = [p.select("owner", F.struct(F.lit(n).alias("input"), "total", "rows").alias("sums")) for n, p in enumerate(parts)]
    together = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).unionByName(tagged[3])
    # At most a few geography codes and workbooks per country, each with one row.
    each = together.groupBy("owner", "sums.input").agg(F.sum("sums.total").alias("total"), F.sum("sums.rows").alias("rows"))
    own = F.array_sort(F.collect_list(F.struct("input", "total", "rows"))).alias("own")
    lists = summed(code_lists).select(F.struct("total", "rows")).scalar()
    return each.groupBy("owner").agg(own).select("owner", F.sha2(F.to_json(F.struct("own", lists.alias("lists"))), 256).alias("print"))


def refresh_quarterly_panel(
    spark: SparkSession,
    table: str,
    seed_panel: DataFrame,
    sdmx_coded: DataFrame,
    bulletin_files: DataFrame,
    sheet_cells: DataFrame,
    code_lists: DataFrame,
) -> DataFrame:
    """Upsert the landed sources into ``seed_panel`` and store the result at ``table``; returns the current version.

    The result is always that of one full build over the present inputs, however
    many runs led to it.  A run that finds no change writes no rows.
    """
    commits = _commits(spark, table)
    state = _state(spark, commits[-1]["state"]) if commits else spark.createDataFrame([], STATE_SCHEMA)
    known = state.select(F.col("owner").alias("known"), F.col("print").alias("old"), F.col("part").alias("old_part"))
    part, new_state = uuid.uuid4().hex, f"{table}/state/{uuid.uuid4().hex}"
    found = fingerprints(seed_panel, sdmx_coded, bulletin_files, sheet_cells, code_lists)
    kept = F.when(F.col("print") == F.col("old"), F.col("old_part")).otherwise(part).alias("part")
    found.join(known, F.col("owner") == F.col("known"), "left").select("owner", "print", kept).write.parquet(new_state)
    present = _state(spark, new_state)
    changed = present.where(F.col("part") == part).select("owner")
    if commits and changed.isEmpty() and present.count() == state.count():
        return _current(spark, table, state)

    if commits:
        geos = _named_geos(sdmx_coded, code_lists).join(changed, "owner", "left_semi")
        books = sheet_cells.select("workbook_id", _owner("area")).distinct().join(changed, "owner", "left_semi")
        sdmx_coded = sdmx_coded.join(geos.select("geo"), "geo", "left_semi")
        sheet_cells = sheet_cells.join(books.select("workbook_id"), "workbook_id", "left_semi")
        bulletin_files = bulletin_files.withColumn("owner", _owner("area")).join(changed, "owner", "left_semi").drop("owner")
    new = build_quarterly_panel(sdmx_coded, bulletin_files, sheet_cells, code_lists)
    if commits:
        # A workbook may name areas that have not changed; theirs stay as they are stored.
        seed_panel, new = (rows.select(*PANEL_ORDER, _owner()).join(changed, "owner", "left_semi") for rows in (seed_panel, new))
    # The new rows are built once; their keys are read back from the part that holds them.
    rows = f"{table}/rows/part={part}"
    new.select(*PANEL_ORDER).write.parquet(rows)
    kept_rows(seed_panel, spark.read.schema(PANEL_SCHEMA).parquet(rows)).write.mode("append").parquet(rows)

    if len(_parts(present)) > MOST_PARTS:
        whole, gathered = uuid.uuid4().hex, f"{table}/state/{uuid.uuid4().hex}"
        _current(spark, table, present).write.parquet(f"{table}/rows/part={whole}")
        present.withColumn("part", F.lit(whole)).write.parquet(gathered)
        new_state = gathered
    version = commits[-1]["version"] + 1 if commits else 1
    spark.createDataFrame([(version, new_state)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/log")
    return _current(spark, table, _state(spark, new_state))


def _commits(spark: SparkSession, table: str) -> list:
    """All committed runs (one small row each), oldest first."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{table}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return log.orderBy("version").collect()


def _state(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(folder)


def _parts(state: DataFrame) -> list[str]:
    return [r["part"] for r in state.select("part").distinct().collect()]


def _current(spark: SparkSession, table: str, state: DataFrame) -> DataFrame:
    """Each country's rows from the part that its state names."""
    folders = [f"{table}/rows/part={part}" for part in _parts(state)]
    if not folders:
        return spark.createDataFrame([], PANEL_SCHEMA)
    rows = spark.read.schema(f"{PANEL_SCHEMA}, part STRING").option("basePath", f"{table}/rows").parquet(*folders)
    return rows.withColumn("owner", _owner()).join(state.select("owner", "part"), ["owner", "part"], "left_semi").select(*PANEL_ORDER)
