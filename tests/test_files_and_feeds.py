"""Workbook decoding, wide panel files, snapshot lookup, feed normalisers and reshaping helpers."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tidemark.operators import reshape as rs
from tidemark.sources import feeds, workbooks
from tidemark.sources.tables import read_table


def _letters(col: int) -> str:
    out = ""
    col += 1
    while col:
        col, r = divmod(col - 1, 26)
        out = chr(65 + r) + out
    return out


def write_xlsx(path: str, sheets: dict[str, list[tuple[int, int, str]]]) -> None:
    """A minimal workbook: numbers as numeric cells, other text as shared strings."""
    shared: list[str] = []
    index: dict[str, int] = {}
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), start=1):
        rows: dict[int, list[tuple[int, str]]] = {}
        for r, c, t in cells:
            rows.setdefault(r, []).append((c, t))
        xml_rows = []
        for r in sorted(rows):
            xml_cells = []
            for c, t in sorted(rows[r]):
                ref = f"{_letters(c)}{r + 1}"
                try:
                    float(t)
                    numeric = t.strip() == t and not t.startswith("+")
                except ValueError:
                    numeric = False
                if numeric:
                    xml_cells.append(f'<c r="{ref}"><v>{t}</v></c>')
                else:
                    if t not in index:
                        index[t] = len(shared)
                        shared.append(t)
                    xml_cells.append(f'<c r="{ref}" t="s"><v>{index[t]}</v></c>')
            xml_rows.append(f'<row r="{r + 1}">{"".join(xml_cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
        )
    sheet_xml = "".join(
        f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, start=1)
    )
    parts["xl/workbook.xml"] = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f"<sheets>{sheet_xml}</sheets></workbook>"
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i}.xml"/>'
            for i in range(1, len(sheets) + 1)
        )
        + "</Relationships>"
    )
    parts["xl/sharedStrings.xml"] = (
        '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        + "</sst>"
    )
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for name, body in parts.items():
            z.writestr(name, '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>' + body)


def test_column_letters():
    assert [workbooks.column_index(s) for s in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]
    assert [_letters(i) for i in (0, 25, 26, 51, 52)] == ["A", "Z", "AA", "AZ", "BA"]


def test_landed_cells_round_trip_through_xlsx(spark, small, workdir):
    """Every landed workbook, written as .xlsx and decoded again, gives back the same cells."""
    landed = read_table(spark, small, "sheet_cells")
    rows = landed.collect()
    docs: dict[str, dict[str, list]] = {}
    for r in rows:
        docs.setdefault(r["doc"], {}).setdefault(r["sheet"], []).append((r["row"], r["col"], r["text"]))
    for doc, sheets in docs.items():
        path = os.path.join(workdir, "books", doc)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        write_xlsx(path, sheets)
    decoded = workbooks.workbook_cells(spark, os.path.join(workdir, "books"), relative_to=os.path.join(workdir, "books"))
    assert decoded.schema == landed.schema
    assert decoded.exceptAll(landed).count() == 0
    assert landed.exceptAll(decoded).count() == 0


def test_sheet_choice_by_name_and_position(spark, workdir):
    path = os.path.join(workdir, "one.xlsx")
    write_xlsx(path, {"First": [(0, 0, "a")], "Second": [(2, 1, "b"), (0, 0, "3.5")]})
    by_name = workbooks.workbook_cells(spark, path, sheets=["Second"]).collect()
    by_pos = workbooks.workbook_cells(spark, path, sheets=[1]).collect()
    assert sorted((r.row, r.col, r.text) for r in by_name) == [(0, 0, "3.5"), (2, 1, "b")]
    assert sorted(by_name) == sorted(by_pos)


def test_sheet_frame_skips_rows_and_names_columns(spark):
    cells = spark.createDataFrame(
        [("d", "S", 0, 0, "title"), ("d", "S", 2, 0, "Date"), ("d", "S", 2, 1, "Oil"),
         ("d", "S", 3, 0, "41733"), ("d", "S", 3, 1, "374"), ("d", "S", 4, 0, "41740")],
        "doc string, sheet string, row int, col int, text string",
    )
    f = workbooks.sheet_frame(cells, "S", skip_rows=2)
    assert f.columns == ["doc", "row", "Date", "Oil"]
    assert sorted((r.row, r.Date, r.Oil) for r in f.collect()) == [(3, "41733", "374"), (4, "41740", None)]
    g = workbooks.sheet_frame(cells, "S", skip_rows=3, header=False, column_names=["when"])
    assert g.columns == ["doc", "row", "when", "c1"]


def test_normalise_bars_drops_all_null_rows(spark):
    raw = spark.createDataFrame(
        [("2024-01-02", 1.0, 2.0, 0.5, 1.5, 100), ("2024-01-03", None, None, None, None, None), ("2024-01-04", None, None, None, 2.0, None)],
        "Date string, Open double, High double, Low double, Close double, Volume long",
    )
    out = feeds.normalise_bars(raw, "SPY")
    assert out.columns == ["date", "symbol", "open", "high", "low", "close", "volume"]
    assert [r.date for r in out.orderBy("date").collect()] == [dt.date(2024, 1, 2), dt.date(2024, 1, 4)]


def test_normalise_series_drops_null_values(spark):
    raw = spark.createDataFrame([("2024-01-01", 1.0), ("2024-02-01", None), ("bad", 3.0)], "date string, value double")
    out = feeds.normalise_series(raw, identifier_value="GDP")
    assert [tuple(r) for r in out.collect()] == [(dt.date(2024, 1, 1), "GDP", 1.0)]


def test_energy_columns_are_found_by_name_and_type(spark):
    raw = spark.createDataFrame([("x", "2024-01", 2.5)], "Series string, Period string, Amount double")
    assert feeds.energy_columns(feeds._lower_names(raw).schema) == ("period", "amount")
    text_only = spark.createDataFrame([("2024-01-05", "7")], "obs_time string, reading string")
    out = feeds.normalise_energy(text_only, "E1")
    assert [tuple(r) for r in out.collect()] == [(dt.date(2024, 1, 5), "E1", 7.0)]
    with pytest.raises(ValueError):
        feeds.energy_columns(spark.createDataFrame([(1.0,)], "amount double").schema)


def test_reshape_helpers(spark):
    raw = spark.createDataFrame(
        [("2024-01-31", " 1,200 ", 5.0, 44000, "n/a"), ("2024-02-29", "x", float("nan"), 44001, "3")],
        "`Report Date` string, `Oil (bbl)` string, `Gas-Share %` double, serial long, note string",
    )
    clean = rs.clean_column_names(raw)
    assert clean.columns == ["Report_Date", "Oil_bbl", "Gas_Share_pct", "serial", "note"]
    assert rs.drop_percentage_columns(raw).columns == ["Report Date", "Oil (bbl)", "serial", "note"]
    assert rs.detect_date_columns(clean) == ["Report_Date", "serial"]
    num = rs.coerce_numeric(clean, ["Oil_bbl", "Gas_Share_pct", "note"])
    assert [tuple(r) for r in num.select("Oil_bbl", "Gas_Share_pct", "note").collect()] == [(1200.0, 5.0, None), (None, None, 3.0)]
    assert rs.clean_rows(num, required=["serial"], drop_na=["Gas_Share_pct"]).count() == 1
    with pytest.raises(ValueError):
        rs.clean_rows(num, required=["missing"])
    assert rs.order_columns(clean, ["note", "absent", "serial"]).columns == ["note", "serial", "Report_Date", "Oil_bbl", "Gas_Share_pct"]
    assert rs.add_prefix(clean.select("Report_Date", "Oil_bbl"), "X_", exclude=["Report_Date"]).columns == ["Report_Date", "X_Oil_bbl"]
    assert rs.add_prefix(spark.createDataFrame([(1, 2)], "X_a int, b int"), "X_", skip_prefixed=True).columns == ["X_a", "X_b"]
    assert rs.numeric_columns(clean, exclude=["serial"]) == ["Gas_Share_pct"]


def test_standard_long_chain(spark):
    wide = spark.createDataFrame(
        [("2024-01-31", 1.0, 2.0, 50.0), ("2024-02-29", None, 4.0, 60.0), ("bad", 9.0, 9.0, 9.0)],
        "date string, a double, b double, `b %` double",
    )
    out = rs.standard_long(wide, ["date"], prefix="P_")
    assert out.columns == ["date", "symbol", "metric", "value"]
    got = sorted((r.date, r.symbol, r.value) for r in out.collect())
    assert got == [
        (dt.date(2024, 1, 31), "P_a", 1.0),
        (dt.date(2024, 1, 31), "P_b", 2.0),
        (dt.date(2024, 2, 29), "P_b", 4.0),
    ]


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, 0.5)], "id int, score double")
    assert rs.concat_batches([a, b]).columns == ["id", "name", "score"]
    assert rs.metadata_union(a, b).count() == 2
    assert rs.metadata_union(a, b, keep_all_columns=False).columns == ["id", "name"]


def test_scan_pushes_equality_filters(spark, small):
    from tidemark.sources.tables import scan

    df = scan(spark, small, "single_obs", {"series_id": "GDP"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(series_id,GDP)" in plan
    assert df.count() == read_table(spark, small, "single_obs").where(F.col("series_id") == "GDP").count() > 0


def test_source_filter_ignores_case(spark):
    from tidemark.sources.tables import source_filter

    df = spark.createDataFrame([("FRED",), ("eia ",), ("occ",), (None,)], "source string")
    assert sorted(r[0] for r in source_filter(df, allow=["fred", "EIA"]).collect()) == ["FRED", "eia "]
    assert sorted(str(r[0]) for r in source_filter(df, deny=["OCC"]).collect()) == ["FRED", "None", "eia "]
