"""Steps whose memory, disk or time must not outgrow their input: same rows as the plain calculation, without the costly step."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.operators import align, features, observations, quality, research
from tidemark.sources import any_sheet, lake
from tidemark.sources.tables import BAR_OBS, SINGLE_OBS

DAY, LANDED = dt.date(2020, 1, 1), dt.datetime(2024, 1, 1)


def _day(k):
    return DAY + dt.timedelta(days=k)


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def observed(spark):
    """Made-up series: one with gaps, one that starts late, a flag, and one without a name."""
    rows = [("A", _day(k), float(k % 11)) for k in range(0, 900, 7)] + [("B", _day(k), 2.0 + k) for k in (300, 301, 640)]
    rows += [("USREC", _day(5), 1.0), (None, _day(9), 4.0), (None, _day(700), -4.0)]
    sparse = spark.createDataFrame(rows, "symbol string, date date, value double")
    return align.observed_panel(sparse, align.method_by_symbol(["USREC"]))


def test_store_rows_are_written_in_order_without_a_sort(spark, observed, workdir):
    days = align.every_day(observed)
    every = days.select("date", "symbol", "value").unionByName(features.basic_features(days).select("date", "symbol", "value"))
    wanted = every.where("value is not null and not isnan(value)")
    found = features.store_rows(observed)
    rounded = lambda df: df.withColumn("value", F.round("value", 6) + 0.0)
    assert rounded(found).exceptAll(rounded(wanted)).count() == rounded(wanted).exceptAll(rounded(found)).count() == 0
    lake.overwrite(found, os.path.join(workdir, "store"))
    rows = [(r.symbol, r.date) for r in spark.read.parquet(os.path.join(workdir, "store")).where("symbol like 'A%'").collect()]
    starts = [k for k in range(len(rows)) if k == 0 or rows[k][0] != rows[k - 1][0]]
    assert len(starts) == len({s for s, _ in rows}) == 9
    assert all(a[1] < b[1] for a, b in zip(rows, rows[1:]) if a[0] == b[0])


def test_tables_in_date_order_take_little_space(spark, workdir):
    path = os.path.join(workdir, "days")
    lake.overwrite(spark.range(0, 100_000, 1, 1).select(F.date_add(F.lit(DAY), (F.col("id") % 25_000).cast("int")).alias("date"), F.lit(1.0).alias("value")), path)
    assert sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path)) < 20_000
    assert spark.read.parquet(path).agg(F.count_distinct("date"), F.sum("value")).first()[:] == (25_000, 100_000.0)


def test_sheets_are_not_merged_into_a_few_tasks(spark):
    # made-up sheets
    rows = [(f"d{k}", "s", row, col, text) for k in range(40) for row, col, text in ((0, 0, "Date"), (0, 1, "x"), (1, 0, "2020-01-01"), (1, 1, "5"))]
    found, _ = any_sheet.sheet_series(spark.createDataFrame(rows, "doc string, sheet string, row int, col int, text string"))
    assert found.count() == 40
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_wide_tables_have_no_expression_per_column(spark):
    rows = [("A", DAY, 1.0), ("a", DAY, float("nan")), ("A", _day(40), 3.0), ("B", _day(40), None), ("other", _day(2), 5.0)]
    long = spark.createDataFrame(rows, "symbol string, date date, value double")
    wide = observations.to_wide(long, ["A", "B", "a", "empty"]).orderBy("date")
    assert wide.columns == ["date", "A", "B", "a", "empty"]
    assert [str(tuple(r)[1:]) for r in wide.collect()] == ["(1.0, None, nan, None)", "(None, None, None, None)", "(3.0, None, None, None)"]
    assert "pivotfirst" not in _plan(wide)
    doubled = observations.to_wide(long.unionByName(long.where("symbol = 'A'").withColumn("value", F.col("value") + 1)), ["A"], "mean")
    assert sorted(r.A or 0 for r in doubled.collect()) == [0, 1.5, 3.5]


def test_text_copies_are_compressed(spark, workdir):
    path = os.path.join(workdir, "text")
    lake.export_csv(spark.createDataFrame([('say "x"', 1)], "a string, b int"), path)
    assert all(f.endswith(".csv.gz") for f in os.listdir(path) if f.startswith("part-"))
    assert [tuple(r) for r in spark.read.option("header", True).option("escape", '"').csv(path).collect()] == [('say "x"', "1")]


def test_grid_is_not_joined_back(spark):
    rows = [("A", _day(1), 1.0), ("A", _day(400), 2.0), ("B", _day(3), 3.0)]
    grid = align.observed_grid(spark.createDataFrame(rows, "symbol string, date date, value double"))
    assert "LeftOuter" not in _plan(grid)
    known = {(s, d): v for s, d, v in rows}
    assert {(r.symbol, r.date): r.value for r in grid.collect()} == {(s, _day(k)): known.get((s, _day(k))) for s in "AB" for k in (1, 3, 400)}


def test_profile_counts_repeats_once_per_date(spark):
    rows = [("A", _day(k)) for k in (0, 0, 0, 1, 3, 10, 40)] + [("B", _day(2))] * 2
    profile = quality.frequency_profile(spark.createDataFrame(rows, "symbol string, date date"))
    assert "Expand" not in _plan(profile)
    assert {r.symbol: tuple(r)[1:] for r in profile.collect()} == {
        "A": (7, 5, 2, 2, "daily", _day(0), _day(40)),
        "B": (2, 1, 1, None, "annual", _day(2), _day(2)),
    }


def test_revisions_are_reduced_by_batch(spark):
    at = lambda k: LANDED + dt.timedelta(days=k)
    rows = [(DAY, "A", v, "FRED", b, at(t)) for v, b, t in ((5.0, 1, 1), (4.0, 1, 2), (7.0, 2, 2), (6.0, 2, 0))]
    rows += [(_day(1), "A", 1.0, "FRED", b, at(b)) for b in range(3)]
    report = quality.revision_report(spark.createDataFrame(rows, SINGLE_OBS))
    assert "Expand" not in _plan(report)
    assert [tuple(r) for r in report.collect()] == [("A", DAY, 6.0, 7.0, 2)]


def test_correlations_do_not_depend_on_blocks(spark):
    draw = np.random.default_rng(3)
    rows = []
    for s in range(5):
        for k in range(s, 60 - 4 * s):
            close = 50.0 if s == 4 or (s == 3 and k > 20) else float(50 + draw.random())
            rows.append((_day(k), f"T{s}", close, close, close, close, 1, 1, LANDED))
    rows += [(_day(k), "U", 1.0, 1.0, 1.0, 1.0 + (k == 22), 1, 1, LANDED) for k in range(22, 50)]
    bars = spark.createDataFrame(rows, BAR_OBS)
    found = [{(r.symbol_a, r.symbol_b): (r.days, r.correlation and round(r.correlation, 9)) for r in research.return_correlations(bars, n).collect()} for n in (500, 2)]
    assert found[0] == found[1] and len(found[0]) == 15
    assert found[0]["T0", "T4"][1] is None and found[0]["T3", "U"][1] is None and found[0]["T0", "T1"][1] is not None


def test_a_version_in_use_has_no_second_copy(spark, workdir):
    table = lambda value: spark.createDataFrame([(DAY, "A", value)], "date date, symbol string, value double")
    read = lambda version=None: [r.value for r in lake.read_snapshot(spark, workdir, "features", version).collect()]
    lake.replace_table(table(1.0), workdir, "features", "store", "20200101_000000")
    assert read() == [1.0] and not os.path.exists(os.path.join(workdir, "features"))
    lake.replace_table(table(2.0), workdir, "features", "store", "20200102_000000")
    lake.replace_table(table(3.0), workdir, "features", "store")
    assert lake.snapshot_versions(spark, workdir, "features") == ["20200101_000000", "20200102_000000"]
    assert read("20200101_000000") == [1.0] and read() == [2.0]
    assert spark.read.parquet(os.path.join(workdir, "store")).first().value == 3.0
