"""Workbook files (.xlsx) read into a table of cells.

A workbook is a ZIP archive of XML members.  Each task streams the members of
its own files: only a file's shared texts and one row of a sheet are held at a
time, so a sheet of any length fits.  The cells have the layout that the sheet
plans read.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree.ElementTree import Element, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.workbooks import column_number

CELL_COLUMNS = "sheet STRING, row_no INT, col_no INT, text STRING, number DOUBLE"
# Cells that a task hands on at a time.
BATCH_CELLS = 10_000

# A character written by its code, as workbooks do for those that XML lacks.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

Cell = tuple[int, int, str | None, float | None]


def read_workbook_folder(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbook files under ``path``: ``path, landed_at, content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(path)
    return files.select("path", F.col("modificationTime").alias("landed_at"), "content")


def ingest_workbook_files(files: DataFrame, folder: str, content: str = "content") -> tuple[DataFrame, DataFrame]:
    """Write the cells of all ``files`` as a table under ``folder``, and the files that cannot be read beside them.

    ``files`` has a file's bytes in ``content``; its other columns go with every
    row.  Returns both tables: the cells, with the columns of
    ``CELL_COLUMNS``, and the unreadable files, with the ``reason``.

    Every cell with a value gives a row, on every sheet.  Exactly one of ``text``
    and ``number`` is set: a truth value is the text TRUE or FALSE, an error its
    code, and a formula its stored result.  A file that is cut off or damaged
    anywhere gives no cells and does not stop the others.
    """
    parsed = workbook_cells(files, content)
    parsed.withColumn("readable", F.col("reason").isNull()).write.partitionBy("readable").parquet(folder)
    schema = parsed.schema.add("readable", "boolean")
    stored = files.sparkSession.read.schema(schema).parquet(folder)
    unreadable = [c for c in files.columns if c != content]
    return stored.where("readable").drop("reason", "readable"), stored.where("NOT readable").select(*unreadable, "reason")


def workbook_cells(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per cell, and one with the ``reason`` for each file that cannot be read."""
    kept = [c for c in files.columns if c != content]
    fields = "".join(f"`{c}` {files.schema[c].dataType.simpleString()}, " for c in kept)
    names = [*kept, "sheet", "row_no", "col_no", "text", "number", "reason"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                rows = _rows(batch.column(len(kept))[n])
                while part := list(islice(rows, BATCH_CELLS)):
                    own = [batch.column(c).take(pa.array([n] * len(part))) for c in range(len(kept))]
                    yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, t) for c, t in zip(zip(*part), types))], names=names)

    return files.select(*kept, content).mapInArrow(run, f"{fields}{CELL_COLUMNS}, reason STRING")


def _rows(content: pa.BinaryScalar) -> Iterator[tuple]:
    """``(sheet, row, column, text, number, reason)`` of all cells of a file."""
    try:
        if not content.is_valid:
            raise ValueError("no content")
        data = pa.BufferReader(content.as_buffer())
        # Read through to the end before the first cell is handed on, so that a damaged file gives none.
        for _ in file_cells(data):
            pass
    except Exception as error:
        yield None, None, None, None, None, f"{type(error).__name__}: {error}"
        return
    for sheet, cell in file_cells(data):
        yield sheet, *cell, None


def file_cells(file: IO[bytes]) -> Iterator[tuple[str, Cell]]:
    """Every cell of a workbook with the name of its sheet."""
    with zipfile.ZipFile(file) as package:
        book = next(target for kind, target in _related(package, "").values() if kind == "officeDocument")
        parts = _related(package, book)
        texts = [text for kind, target in parts.values() if kind == "sharedStrings" for text in _shared_texts(package, target)]
        with package.open(book) as stream:
            names = [(own.get("name"), _attribute(own, "id")) for _, own in iterparse(stream) if _tag(own) == "sheet"]
        for name, link in names:
            kind, target = parts[link]
            if kind == "worksheet":
                with package.open(target) as stream:
                    yield from ((_unescaped(name), cell) for cell in sheet_cells(stream, texts))


def sheet_cells(stream: IO[bytes], texts: list[str]) -> Iterator[Cell]:
    """``(row, column, text, number)`` of each cell of a sheet that holds a value.  A row or cell without a place follows the one before."""
    row = column = 0
    for event, node in iterparse(stream, ("start", "end")):
        tag = _tag(node)
        if event == "start":
            if tag == "sheetData":
                rows = node
            elif tag == "row":
                row, column = int(node.get("r") or row + 1), 0
        elif tag == "c":
            place = node.get("r")
            column = column_number(place.rstrip("0123456789")) if place else column + 1
            text, number = _value(node, texts)
            if text or number is not None:
                yield row, column, text, number
        elif tag == "row":
            rows.clear()


def _value(cell: Element, texts: list[str]) -> tuple[str | None, float | None]:
    kind = cell.get("t", "n")
    own = {_tag(part): part for part in cell}
    if kind == "inlineStr":
        return (_joined(own["is"]) if "is" in own else None), None
    stored = own["v"].text if "v" in own else None
    if stored is None:
        return None, None
    if kind == "n":
        return None, float(stored)
    if kind == "s":
        return texts[int(stored)], None
    if kind == "b":
        return ("TRUE" if stored.strip() in ("1", "true") else "FALSE"), None
    return _unescaped(stored), None


def _shared_texts(package: zipfile.ZipFile, member: str) -> Iterator[str]:
    with package.open(member) as stream:
        for _, node in iterparse(stream):
            if _tag(node) == "si":
                yield _joined(node)
                node.clear()


def _joined(node: Element) -> str:
    """The characters of a text, all its formatted runs together, without reading aids for the pronunciation."""
    runs = (part for own in node if _tag(own) != "rPh" for part in ([own] if _tag(own) == "t" else own) if _tag(part) == "t")
    return _unescaped("".join(part.text or "" for part in runs))


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0] if m[1][0] in "dD" and m[1][1] in "89abcdefABCDEF" else chr(int(m[1], 16)), text)


def _related(package: zipfile.ZipFile, member: str) -> dict[str, tuple[str, str]]:
    """The members that ``member`` links to, by link: their kind and name."""
    folder, name = posixpath.split(member)
    with package.open(posixpath.join(folder, "_rels", f"{name}.rels")) as stream:
        links = [own for _, own in iterparse(stream) if _tag(own) == "Relationship"]
    # A target stands relative to the member's folder, or to the archive if it begins with a slash.
    return {own.get("Id"): (own.get("Type").rpartition("/")[2], posixpath.normpath(posixpath.join("/", folder, own.get("Target"))).lstrip("/")) for own in links}


def _tag(node: Element) -> str:
    """A node's name without its namespace, which differs between editions of the format."""
    return node.tag.rpartition("}")[2]


def _attribute(node: Element, name: str) -> str | None:
    return next((value for key, value in node.attrib.items() if key.rpartition("}")[2] == name), None)
