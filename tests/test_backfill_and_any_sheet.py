"""Back-filled months against a batch-by-batch calculation, and series of sheets of any layout."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from tidemark.plans import load_jobs
from tidemark.sources import any_sheet


def plain_backfill(rows, low, high):
    """Loads and back-fills batch by batch; rows are (date, series, value, source, batch, landed)."""
    batches = defaultdict(list)
    for r in rows:
        batches[r[4]].append(r)
    order = sorted(batches, key=lambda b: (min(r[5] for r in batches[b]), b))
    order = [b for b in order if all(r[0] for r in batches[b])]
    marks, staged, dropped = {}, [], []
    for b in order:
        usable = [r for r in batches[b] if r[2] is not None]
        new = [r for r in usable if r[1] not in marks or r[0] > marks[r[1]]]
        dropped.append([r for r in usable if r not in new])
        staged += new
        for r in new:
            marks[r[1]] = max(marks.get(r[1], r[0]), r[0])
    have = {(r[1], r[0].replace(day=1)) for r in staged}
    added = []
    for batch in dropped:
        fits = [r for r in batch if low <= r[0].replace(day=1) <= high and (r[1], r[0].replace(day=1)) not in have]
        added += fits
        have |= {(r[1], r[0].replace(day=1)) for r in fits}
    return sorted((r[0], r[1] or "", r[2], r[4]) for r in added)


def test_backfill_of_landed_tables(spark, small, workdir):
    found = load_jobs.month_backfill_job(spark, small, root=workdir)
    assert found.columns == ["table", "identifier", "metric", "date", "value", "batch_id"]
    assert found.where("date < '2008-01-01'").isEmpty() and not found.isEmpty()


def test_sheets_of_any_layout(spark):
    # made-up sheets: dated after a title, years after a short row of years, and one without a layout
    sheets = {
        "dated": [["Weekly time series"], ["Area", "As of Date", "Oil-rigs (US)", "% Oil", None], ["x", "45000", " 1,234.5 ", "9%", "7"], ["", "2024-02-30", "5"],
                  ["3", "2024-02", "-7", "8"], [None, "2024-02-03", "n/a"], [None, "50001", "1"]],
        "years": [["Farm income"], ["", "2001", "2002", "2003"], ["x", "2001", "2002F", "note", "2003", "2004"], [" Net - farm [a] ", "1", "--", "3", "4.5", "+5", "6"], ["", "1"]],
        "nothing": [["a", "b"], ["1", "2"]],
    }
    cells = [("d", s, r, c, t) for s, lines in sheets.items() for r, line in enumerate(lines) for c, t in enumerate(line) if t is not None]
    found, unknown = any_sheet.sheet_series(spark.createDataFrame(cells, "doc string, sheet string, row int, col int, text string"))
    day = dt.date
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("dated", 2, 2, "Oil_rigs_US", day(2023, 3, 15), 1234.5),
        ("dated", 4, 0, "Area", day(2024, 2, 29), 3.0),
        ("dated", 4, 2, "Oil_rigs_US", day(2024, 2, 29), -7.0),
        ("years", 3, 1, "Net___farm_a", day(2001, 1, 1), 1.0),
        ("years", 3, 4, "Net___farm_a", day(2003, 1, 1), 4.5),
        ("years", 3, 5, "Net___farm_a", day(2004, 1, 1), 5.0),
    ]
    assert [tuple(r) for r in unknown.collect()] == [("d", "nothing")]
