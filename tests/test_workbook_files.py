"""Workbook files read back into cells, from files that the tests put together themselves."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

import pytest

from quarry import jobs
from quarry.sources import workbook_files
from tests.conftest import data_dir

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/package/2006/relationships"
KINDS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def letters(number):
    out = ""
    while number:
        number, rest = divmod(number - 1, 26)
        out = chr(65 + rest) + out
    return out


def links(**targets):
    own = "".join(f'<Relationship Id="{name}" Type="{KINDS}/{kind}" Target="{target}"/>' for name, (kind, target) in targets.items())
    return f'<Relationships xmlns="{LINKS}">{own}</Relationships>'


def workbook(sheets, shared=()):
    """An .xlsx file of ``sheets`` (name -> XML of its rows) and shared texts (XML of each)."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("_rels/.rels", links(a=("officeDocument", "xl/workbook.xml")))
        names = "".join(f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="s{n}"/>' for n, name in enumerate(sheets))
        package.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{KINDS}"><sheets>{names}</sheets></workbook>')
        parts = {f"s{n}": ("worksheet", f"/xl/worksheets/other{len(sheets) - n}.xml") for n in range(len(sheets))}
        package.writestr("xl/_rels/workbook.xml.rels", links(**parts, t=("sharedStrings", "texts.xml")))
        package.writestr("xl/texts.xml", f'<sst xmlns="{MAIN}">{"".join(f"<si>{s}</si>" for s in shared)}</sst>')
        for (_, target), rows in zip(parts.values(), sheets.values()):
            package.writestr(target[1:], f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
    return data.getvalue()


def test_every_kind_of_cell():
    rows = """<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AB2"><v>1.5E2</v></c><c><v/></c></row>
    <row><c t="b"><v>1</v></c><c t="b"><v>0</v></c><c t="e"><v>#N/A</v></c><c t="str"><f>A1&amp;"x"</f><v> two
lines </v></c><c s="3"/><c t="inlineStr"><is><t></t></is></c><c t="inlineStr"><is><r><t xml:space="preserve">a </t></r><r><t>b_x0041_</t></r></is></c><c><f>1+1</f><v>2</v></c></row>"""
    shared = ["<t>[x]</t>", "<r><t>Part </t></r><r><t>of G</t></r><rPh><t>not this</t></rPh>"]
    found = list(workbook_files.file_cells(io.BytesIO(workbook({"A & b": rows, "Empty": ""}, shared))))
    assert found == [("A & b", cell) for cell in [
        (2, 2, "[x]", None), (2, 3, "Part of G", None), (2, 28, None, 150.0), (3, 1, "TRUE", None), (3, 2, "FALSE", None),
        (3, 3, "#N/A", None), (3, 4, " two\nlines ", None), (3, 7, "a bA", None), (3, 8, None, 2.0),
    ]]


def as_rows(cells):
    """Sheet XML of ``{(row, column): text or number}``."""
    out, last = "", None
    for (row, column), value in sorted(cells.items()):
        if row != last:
            out += f'{"</row>" if last else ""}<row r="{row}">'
            last = row
        place = f"{letters(column)}{row}"
        out += f'<c r="{place}"><v>{value!r}</v></c>' if isinstance(value, float) else f'<c r="{place}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return out + ("</row>" if last else "")


def test_stored_cells_written_as_workbooks_come_back(spark, tmp_path):
    cells = spark.read.parquet(f"{data_dir('sf0.001')}/sheet_cells.parquet").select("workbook_id", "sheet", "row_no", "col_no", "text", "number").collect()
    books = {}
    for own, sheet, row, column, text, number in cells:
        books.setdefault(own, {}).setdefault(sheet, {})[row, column] = number if text is None else text
    for own, sheets in books.items():
        (tmp_path / f"{own}.xlsx").write_bytes(workbook({name: as_rows(c) for name, c in sheets.items()}))
    files = workbook_files.read_workbook_folder(spark, str(tmp_path)).selectExpr("bigint(regexp_extract(path, '(\\\\d+)[.]xlsx', 1)) workbook_id", "content")
    found, unreadable = workbook_files.ingest_workbook_files(files, str(tmp_path / "out"))
    assert unreadable.count() == 0 and found.count() == len(cells)
    assert set(map(tuple, found.select("workbook_id", "sheet", "row_no", "col_no", "text", "number").collect())) == set(map(tuple, cells))


def test_damaged_files_are_set_aside_whole(spark, tmp_path):
    good = workbook({"S": "<row><c><v>1</v></c></row>" * 25_000})
    late = workbook({"S": "<row><c><v>1</v></c></row>" * 3 + '<row><c t="s"><v>7</v></c></row>'})
    files = [(1, "a", good), (2, "a", good[:-40]), (3, "b", None), (4, "c", b""), (5, "d", late), (1, "a", good)]
    found, unreadable = workbook_files.ingest_workbook_files(spark.createDataFrame(files, "file_id INT, path STRING, content BINARY"), str(tmp_path / "out"))
    assert {(r["file_id"], r["count"]) for r in found.groupBy("file_id").count().collect()} == {(1, 50_000)}
    assert found.columns == ["file_id", "path", "sheet", "row_no", "col_no", "text", "number"]
    assert sorted(r["file_id"] for r in unreadable.where("reason <> ''").collect()) == [2, 3, 4, 5]


def test_landed_files_give_cells_on_known_sheets(spark):
    found = jobs.ingest_workbook_files(spark, data_dir("sf0.1"))
    assert found.where("(text IS NULL) = (number IS NULL) OR text = ''").count() == 0
    assert found.groupBy("file_id", "sheet", "row_no", "col_no").count().where("count > 1").count() == 0
    assert {"Table_23", "Quarterly"} <= {r[0] for r in found.select("sheet").distinct().collect()}
