"""Chart-download CSV files of flash releases, landed whole in a table.

Each landed file is one row whose ``content`` holds the whole CSV text: a
preamble of title, notes and header records, one record per quarter, and
sometimes a trailing source note.  Records are split inside the JVM with one
regular expression that respects quoted fields (which may hold commas, doubled
quotes and line breaks); a second expression cuts each record into its
fields, which are unquoted into an explicit all-text schema of five columns.
Both stay inside generated code (a per-record CSV parser is about twenty times
slower here).  Data records are recognised by their quarter label, never by
counting preamble lines, because notes can span lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import coerce_numeric
from quarry.functions.periods import label_to_period, period_to_quarter

# One CSV record: fields separated by commas, each either quoted (a doubled
# quote is a quote; commas and line breaks allowed) or bare, ended by CRLF,
# LF or the end of the text.
# The quantifiers never give back what they matched, so a field of any length
# is read without backtracking.
_QUOTED = r'"(?:[^"]++|"")*+"'
_BARE = r'[^,"\r\n]*+'
RECORD_PATTERN = rf"((?:{_QUOTED}|{_BARE})(?:,(?:{_QUOTED}|{_BARE}))*+)(?:\r\n|\n|$)"
# One field of a record: quoted or bare, after the record start or a comma.
FIELD_PATTERN = rf"(?:^|,)({_QUOTED}|{_BARE})"
FIELD_COUNT = 5
# A data record: its first field, quoted or bare and trimmed, is 'YYYY Qn' or
# 'Qn YYYY' with n 1-4.  Tested on the raw record so the check costs one match.
_QUARTER_LABEL = r"(?:\d{4} Q[1-4]|Q[1-4] \d{4})"
DATA_RECORD_PATTERN = rf'^(?:"\s*{_QUARTER_LABEL}\s*"|[ \t\x0B\f]*{_QUARTER_LABEL}[ \t\x0B\f]*)(?:,|$)'
DATA_LABEL_LAYOUTS = ("year_first", "quarter_first")
FILE_COLUMNS = ("file_id", "area", "figure", "release")


def unquote(field: Column) -> Column:
    """A CSV field's text: surrounding quotes removed and doubled quotes made single."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) >= 2), inner).otherwise(field)


def split_records(files: DataFrame, keep: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """One row per CSV record of every file: ``record_no`` (1-based), the raw
    ``record`` text and its text fields ``f1``-``f5``.

    Fields beyond the fifth are ignored; absent fields are NULL.
    """
    with_records = files.select(*keep, F.regexp_extract_all(F.col("content"), F.lit(RECORD_PATTERN), 1).alias("_recs"))
    exploded = with_records.select(*keep, F.posexplode("_recs").alias("_i", "_rec"), F.size("_recs").alias("_n"))
    # The pattern also matches the empty text after the last record end.
    records = exploded.where(~((F.col("_i") == F.col("_n") - 1) & (F.col("_rec") == "")))
    cut = records.select(
        *keep,
        (F.col("_i") + 1).cast("int").alias("record_no"),
        F.col("_rec").alias("record"),
        F.regexp_extract_all(F.col("_rec"), F.lit(FIELD_PATTERN), 1).alias("_fields"),
    )
    return cut.select(
        *keep,
        "record_no",
        "record",
        *[unquote(F.get(F.col("_fields"), i)).alias(f"f{i + 1}") for i in range(FIELD_COUNT)],
    )


def is_data_record(record: Column) -> Column:
    """True for a record whose first field is a quarter label (see ``DATA_RECORD_PATTERN``)."""
    return record.rlike(DATA_RECORD_PATTERN)


def data_period(label: Column) -> Column:
    """Period of a data record's label ('Qn YYYY' or 'YYYY Qn', trimmed), else NULL."""
    return label_to_period(label, layouts=DATA_LABEL_LAYOUTS)


def parse_files(files: DataFrame, keep: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Every record of every file with ``is_data``; data records also get ``quarter`` and ``v1``-``v4``.

    ``v1``-``v4`` are fields 2-5 as numbers; empty, '[x]' or unparsable text is NULL.
    """
    recs = split_records(files, keep)
    data = is_data_record(F.col("record"))
    return recs.select(
        *keep,
        "record_no",
        *[f"f{i}" for i in range(1, FIELD_COUNT + 1)],
        data.alias("is_data"),
        F.when(data, period_to_quarter(data_period(F.col("f1")))).alias("quarter"),
        *[F.when(data, coerce_numeric(F.col(f"f{i}"))).alias(f"v{i - 1}") for i in range(2, FIELD_COUNT + 1)],
    )


def read_bulletin_records(files: DataFrame) -> DataFrame:
    """Data records of every landed file, values as numbers."""
    return parse_files(files).where(F.col("is_data")).select(
        *FILE_COLUMNS,
        "record_no",
        F.col("f1").alias("label"),
        "quarter",
        *[f"v{i}" for i in range(1, FIELD_COUNT)],
    )


def release_period(col: str = "release") -> Column:
    """Period of a release label such as '2025 Q3'."""
    return label_to_period(col)


def release_files(files: DataFrame, figures: Sequence[str]) -> DataFrame:
    """One file per area, figure and release: the latest landed copy (the file id breaks ties)."""
    wanted = files.where(F.col("figure").isin(*figures))
    order = F.struct(F.col("landed_at").alias("t"), F.col("file_id").alias("i"))
    chosen = wanted.groupBy("area", "figure", "release").agg(F.max_by(F.col("file_id"), order).alias("file_id"))
    return wanted.join(chosen.select("file_id"), "file_id", "left_semi")


def latest_release_files(files: DataFrame, figures: Sequence[str]) -> DataFrame:
    """The files of each area's latest release, one per figure.

    The latest release is the greatest release quarter that the area has for any
    of the figures, so figures of different releases are never paired; among
    copies of one release the latest landed wins (identical re-landed copies are the same
    file), and the file id breaks any remaining tie.  Only the small columns
    are aggregated; the chosen files' contents are fetched with a semi join.
    """
    wanted = files.where(F.col("figure").isin(*figures))
    order = F.struct(release_period().alias("r"), F.col("landed_at").alias("t"), F.col("file_id").alias("i"))
    figure = wanted.groupBy("area", "figure").agg(F.max(order).alias("last"))
    area = figure.groupBy("area").agg(F.max("last.r").alias("r"), F.collect_list("last").alias("files"))
    chosen = area.select("r", F.explode("files").alias("file")).where("file.r <=> r").select(F.col("file.i").alias("file_id"))
    return wanted.join(chosen.select("file_id"), "file_id", "left_semi")
