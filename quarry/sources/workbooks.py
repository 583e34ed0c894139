"""Workbook sheets landed as cells: one row per non-empty cell.

A sheet region is selected by sheet name, a header row and column positions
or spreadsheet letters ('A,C,D,GW:LF'); the header of each column is looked up
from the header row of the same workbook with a join, so any number of
workbooks is processed in one pass.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = re.compile(r"^[A-Z]+$")


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number: A is 1, Z 26, AA 27."""
    letters = letters.strip().upper()
    if not _LETTERS.match(letters):
        raise ValueError(f"not a column name: {letters!r}")
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def parse_columns(spec: str | Sequence[int | str]) -> list[tuple[int, int]]:
    """Column positions or letters, with inclusive ranges, as (first, last) spans."""
    items = [s for s in spec.split(",")] if isinstance(spec, str) else list(spec)
    spans = []
    for item in items:
        if isinstance(item, int):
            spans.append((item, item))
            continue
        text = str(item).strip()
        if not text:
            continue
        ends = [e.strip() for e in text.split(":")]
        if len(ends) > 2:
            raise ValueError(f"bad column range: {text!r}")
        nums = [int(e) if e.isdigit() else column_number(e) for e in ends]
        lo, hi = (nums[0], nums[-1])
        if lo > hi:
            lo, hi = hi, lo
        spans.append((lo, hi))
    return spans


def columns_predicate(spec: str | Sequence[int | str], col: str = "col_no") -> Column:
    """A predicate on the column number built from range tests (pushed to the scan)."""
    cond = F.lit(False)
    for lo, hi in parse_columns(spec):
        cond = cond | ((F.col(col) == lo) if lo == hi else F.col(col).between(lo, hi))
    return cond


def read_workbook_region(
    cells: DataFrame,
    sheet: str,
    header_row: int,
    columns: str | Sequence[int | str],
    first_row: int | None = None,
) -> DataFrame:
    """Cells of a region of one sheet in every workbook, each with its column header.

    ``header`` is the text of the header-row cell of the same workbook and
    column; it is NULL when that cell is absent or numeric.
    """
    first_row = header_row + 1 if first_row is None else first_row
    in_cols = columns_predicate(columns)
    sheet_cells = cells.where((F.col("sheet") == sheet) & in_cols)
    body = sheet_cells.where(F.col("row_no") >= first_row)
    headers = (
        sheet_cells.where(F.col("row_no") == header_row)
        .groupBy("workbook_id", "col_no")
        .agg(F.max("text").alias("header"))
    )
    joined = body.join(headers, ["workbook_id", "col_no"], "left")
    return joined.select("workbook_id", "file_name", "area", "row_no", "col_no", "header", "text", "number")


def header_cells(cells: DataFrame, sheet: str, header_row: int) -> DataFrame:
    """Text cells of one header row: ``(workbook_id, col_no, header)``."""
    return (
        cells.where((F.col("sheet") == sheet) & (F.col("row_no") == header_row) & F.col("text").isNotNull())
        .groupBy("workbook_id", "col_no")
        .agg(F.max("text").alias("header"))
    )
