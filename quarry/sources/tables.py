"""Explicit schemas of the landed and stored tables, and a typed reader.

Every table is read with its declared schema rather than an inferred one, so
a changed file layout fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import nan_to_null

SCHEMAS = {
    "quarterly_panel": "quarter DOUBLE, country STRING, industry STRING, value DOUBLE, variable STRING",
    "annual_panel": "year INT, country STRING, value DOUBLE, variable STRING",
    "sdmx_coded_obs": (
        "structure_id STRING, freq STRING, unit STRING, s_adj STRING, na_item STRING, nace_r2 STRING, "
        "geo STRING, time_period STRING, obs_value DOUBLE, obs_flag STRING, last_update TIMESTAMP"
    ),
    "sdmx_labelled_obs": (
        "structure_id STRING, freq STRING, ref_area STRING, reference_area STRING, measure STRING, "
        "unit_measure STRING, transformation STRING, time_period STRING, obs_value DOUBLE, "
        "obs_status STRING, unit_mult INT, decimals INT"
    ),
    "bulletin_files": (
        "file_id BIGINT, path STRING, area STRING, figure STRING, release STRING, "
        "landed_at TIMESTAMP, content STRING"
    ),
    "sheet_cells": (
        "workbook_id BIGINT, file_name STRING, area STRING, sheet STRING, row_no INT, col_no INT, "
        "text STRING, number DOUBLE"
    ),
    "workbook_landings": "workbook_id BIGINT, landed_at TIMESTAMP",
    "workbook_files": "file_id BIGINT, path STRING, landed_at TIMESTAMP, content BINARY",
    "code_lists": "list_name STRING, code STRING, label STRING",
}

# Double columns in which NaN means a missing value.
_NAN_COLUMNS = {
    "quarterly_panel": ("value",),
    "annual_panel": ("value",),
    "sdmx_coded_obs": ("obs_value",),
    "sdmx_labelled_obs": ("obs_value",),
    "sheet_cells": ("number",),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema; NaN doubles become NULL."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    for c in _NAN_COLUMNS.get(name, ()):
        df = df.withColumn(c, nan_to_null(c))
    return df
