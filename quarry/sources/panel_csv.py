"""Panels as UTF-8 CSV files with a header: the format users download and share.

Writing keeps text exactly (no trimming), quotes a field that holds a comma,
quote or line break (a quote is doubled), writes NULL as an empty field and
doubles with enough digits to read back bit for bit.  Reading uses an explicit
schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

QUARTERLY_CSV_SCHEMA = "quarter DOUBLE, country STRING, industry STRING, value DOUBLE, variable STRING"
ANNUAL_CSV_SCHEMA = "year INT, country STRING, value DOUBLE, variable STRING"

# Headers of the stored panel files, in file order.
QUARTERLY_HEADER = {"quarter": "Quarter", "country": "Country", "industry": "Industry", "value": "Value", "variable": "Variable"}
ANNUAL_HEADER = {"year": "Year", "country": "Country", "value": "Value", "variable": "Variable"}

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


# An empty field is null by itself; a null marker that cannot occur keeps a quoted empty text apart from it.
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\u0001"}


def write_panel_csv(df: DataFrame, path: str, header: Mapping[str, str] | None = None) -> None:
    """Write ``df`` as headered UTF-8 CSV files into a new folder ``path``.

    ``header`` renames columns on the way out (for instance ``year`` to
    ``Year``); the folder must not exist, so nothing is ever overwritten.
    """
    out = df.select(*[F.col(c).alias(header.get(c, c)) if header else F.col(c) for c in df.columns])
    out.write.options(**_CSV_OPTIONS).option("emptyValue", '""').mode("errorifexists").csv(path)


def read_panel_csv(
    spark: SparkSession, path: str, schema: str = QUARTERLY_CSV_SCHEMA, multiline: bool = False
) -> DataFrame:
    """Read headered panel CSV files with an explicit schema; an empty field is NULL.

    Large files are split among tasks.  ``multiline`` is for files whose text may
    hold line breaks: it keeps them, at the price of one task per file.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", "true" if multiline else "false")
    return reader.option("mode", "FAILFAST").schema(schema).csv(path)


def export_panel_csv(df: DataFrame, path: str, schema: str, header: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` as ``write_panel_csv`` does and return the rows read back, after checking that they are the same.

    The rows are counted and summed up while they are written, so ``df`` is
    worked out once.
    """
    written = Observation()
    write_panel_csv(df.observe(written, *_sums(df.columns)), path, header)
    back = read_panel_csv(df.sparkSession, path, schema, multiline=True)
    check_rows(back, written.get, path)
    return back


def check_rows(rows: DataFrame, written: Mapping[str, object], what: str) -> None:
    """Fail unless ``rows`` have the count and the order-free checksum that were ``written``."""
    if rows.agg(*_sums(rows.columns)).first().asDict() != dict(written):
        raise AssertionError(f"{what}: the rows read back differ from the rows written")


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.count("*").alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("checksum")]
