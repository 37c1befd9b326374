"""Landed workbooks and stored wide panels."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from tidemark.sources import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PANELS = "file_id long, folder string, name string, modified_at timestamp, content string"


def _workbook() -> bytes:
    """Two sheets whose files are numbered against the sheet order."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        sheets = '<sheet name="First" r:id="a"/><sheet name="Second" r:id="b"/>'
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets>{sheets}</sheets></workbook>')
        links = '<Relationship Id="a" Target="worksheets/sheet2.xml"/><Relationship Id="b" Target="worksheets/sheet1.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        runs = "<si><r><t>Rig </t></r><r><t> count </t></r><rPh><t>aid</t></rPh></si>"
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{runs}</sst>")
        top = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"/></row><row r="4"><c r="B4"><v>45292</v></c></row>'
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{top}</sheetData></worksheet>")
        other = '<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row>'
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{other}</sheetData></worksheet>")
    return out.getvalue()


def test_cells_keep_places_and_bad_files_stand_apart(spark):
    whole = _workbook()
    files = [("a", whole), ("cut", whole[: len(whole) // 2]), ("page", b"<html></html>"), ("none", None)]
    table = spark.createDataFrame(files, "path string, content binary")
    rows = workbooks.landed_cells(table).collect()
    first = {("a", "First", 0, 0, "Rig  count "), ("a", "First", 0, 2, None), ("a", "First", 3, 1, "45292")}
    assert {tuple(r)[:5] for r in rows if r.problem is None} == first | {("a", "Second", 0, 0, "x")}
    assert {r.doc for r in rows if r.problem} == {"cut", "page", "none"}
    for sheet in (0, "First"):
        assert {tuple(r)[:5] for r in workbooks.landed_cells(table, sheet).where("problem is null").collect()} == first


def _panels(spark, *files):
    day = lambda k: dt.datetime(2024, 1, k)
    return spark.createDataFrame([(k, f, n, day(m), c) for k, (f, n, m, c) in enumerate(files)], PANELS)
