"""Workbook files (``.xlsx``) into the landed cell table, and sheets into frames.

Spark lists and reads the files (``binaryFile``); each file is decoded inside
one task by :func:`decode_xlsx`, which walks the workbook's XML parts with the
standard library and yields one row per non-empty cell.  The result has the
layout of the landed ``sheet_cells`` table, ``(doc, sheet, row, col,
text)`` with 0-based row and column numbers, so every sheet job reads
decoded workbooks and landed cells alike.  Files are independent, so the work
spreads over as many tasks as there are files; a workbook is bounded by the
format's own limits and is never split.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import SHEET_CELLS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

#: What decoding raises for a file that is cut short, damaged or no workbook at all.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, NotImplementedError)


def column_index(letters: str) -> int:
    """0-based column number of spreadsheet column letters (``A`` is 0, ``AA`` is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ET.Element) -> str:
    """The whole text of ``node``, plain or in formatted runs; reading aids beside it are left out."""
    return "".join(t.text or "" for path in ("t", "r/t") for t in node.iterfind(path, {"": _MAIN[1:-1]}))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{_MAIN}sheet"):
        target = targets.get(s.get(f"{_REL}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return v.text


def decode_xlsx(content: bytes, sheets: Sequence[str | int] | None = None) -> Iterator[tuple[str, int, int, str | None]]:
    """Yield ``(sheet, row, col, text)`` for every cell of the chosen sheets; a blank cell has no text.

    ``sheets`` picks sheets by name or 0-based position; all when ``None``.
    Numbers keep their stored text (dates stay spreadsheet day numbers);
    shared and inline strings are resolved; booleans become TRUE/FALSE.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        parts = _sheet_parts(z)
        wanted = None if sheets is None else set(sheets)
        for pos, (name, part) in enumerate(parts):
            if wanted is not None and name not in wanted and pos not in wanted:
                continue
            with z.open(part) as fh:
                next_row = 0
                for _, el in ET.iterparse(fh):
                    if el.tag != f"{_MAIN}row":
                        continue
                    r = int(el.get("r", next_row + 1)) - 1
                    next_col = 0
                    for c in el.iter(f"{_MAIN}c"):
                        m = _REF.match(c.get("r", ""))
                        col = column_index(m.group(1)) if m else next_col
                        yield name, r, col, _cell_text(c, shared) or None
                        next_col = col + 1
                    next_row = r + 1
                    el.clear()


def workbook_cells(
    spark: SparkSession,
    path: str,
    sheets: Sequence[str | int] | None = None,
    glob: str = "*.xlsx",
    relative_to: str | None = None,
) -> DataFrame:
    """The cell table of every workbook under ``path`` (searched recursively).

    ``doc`` is the file's path, made relative to ``relative_to`` when given.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    prefix = relative_to.rstrip("/") + "/" if relative_to else None
    chosen = list(sheets) if sheets is not None else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                doc = p
                if prefix:
                    local = p.split(":", 1)[1] if p.startswith("file:") else p
                    local = "/" + local.lstrip("/")
                    doc = local[len(prefix):] if local.startswith(prefix) else p
                rows.extend((doc, s, r, c, t) for s, r, c, t in decode_xlsx(bytes(content), chosen) if t)
            yield pd.DataFrame(rows, columns=["doc", "sheet", "row", "col", "text"])

    return files.mapInPandas(decode, SHEET_CELLS)


def landed_cells(files: DataFrame, sheet: str | int | None = None) -> DataFrame:
    """``(doc, sheet, row, col, text, problem)`` of a table of workbooks ``(path, content)``.

    ``sheet`` picks one sheet by its exact name or its 0-based position.  A file
    that is no whole workbook gives one row, with ``problem`` alone beside its path.
    """
    chosen = None if sheet is None else [sheet]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                try:
                    rows = [(path, *cell, None) for cell in decode_xlsx(bytes(content or b""), chosen)]
                except _UNREADABLE as error:
                    rows = [(path, None, None, None, None, f"{type(error).__name__}: {error}")]
                yield pd.DataFrame(rows, columns=["doc", "sheet", "row", "col", "text", "problem"], dtype=object)

    return files.select("path", "content").mapInPandas(decode, "doc string, sheet string, row int, col int, text string, problem string")


def sheet_frame(
    cells: DataFrame,
    sheet: str,
    skip_rows: int = 0,
    header: bool = True,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """One sheet of every document as a frame: ``doc``, ``row`` and one text column per sheet column.

    The first ``skip_rows`` rows are skipped.  With ``header`` the next row
    names the columns (per document, so the names come from the first
    document that has the header); ``column_names`` names them by position
    instead, and unnamed positions are called ``c<col>``.  The column count
    is the widest row of the sheet (one small aggregate).
    """
    s = cells.where((F.col("sheet") == sheet) & (F.col("row") >= skip_rows))
    width = s.agg(F.max("col")).first()[0]
    if width is None:
        return cells.sparkSession.createDataFrame([], "doc string, row int")
    positions = list(range(width + 1))
    names = {i: f"c{i}" for i in positions}
    body = s
    if header:
        head = s.where(F.col("row") == skip_rows).groupBy("col").agg(F.min_by("text", "doc").alias("text")).collect()
        names.update({r["col"]: r["text"] for r in head if r["text"]})
        body = s.where(F.col("row") > skip_rows)
    if column_names:
        names.update(dict(enumerate(column_names)))
    wide = body.groupBy("doc", "row").pivot("col", positions).agg(F.first("text"))
    return wide.select("doc", "row", *[F.col(f"`{i}`").alias(names[i]) for i in positions])
