"""Loads that come in parts or stage nothing, and series or sources without a name."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import mismatches
from tidemark.operators import align, equity, quality
from tidemark.sources.tables import METRIC_OBS, SINGLE_OBS

DAY = dt.date(2020, 1, 1)


def _single(spark, rows):
    landed = lambda batch: dt.datetime(2021, 1, 1) + dt.timedelta(days=batch)
    return spark.createDataFrame([(DAY + dt.timedelta(days=d), s, v, "FRED", b, landed(b)) for d, s, v, b in rows], SINGLE_OBS)


def test_comparison_sees_null_against_a_value():
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE a AS SELECT 1 AS k, CAST(NULL AS DOUBLE) AS v")
    con.execute("CREATE TABLE e AS SELECT 1 AS k, 5.0::DOUBLE AS v")
    assert mismatches(con, ["k"])["bad"] == 1


def test_flat_stretch_has_no_crossover(spark):
    values = [100.1 + 0.37 * k for k in range(300)] + [211.7] * 300
    rows = [("X", DAY + dt.timedelta(days=k), v) for k, v in enumerate(values)]
    found = equity.ma_crossover(spark.createDataFrame(rows, "symbol string, date date, value double"), "X").orderBy("date").collect()
    assert [r.signal for r in found[55:300]] == [1] * 245
    assert {(r.spread, r.signal) for r in found[500:]} == {(0.0, 0)}


def test_series_without_a_name(spark):
    rows = [(None, DAY, 1.0), (None, DAY + dt.timedelta(days=7), 2.0), ("A", DAY, 3.0)]
    obs = spark.createDataFrame(rows, "symbol string, date date, value double")
    grid = {(r.symbol, r.date.day): r.value for r in align.observed_grid(obs).collect()}
    assert grid == {(None, 1): 1.0, (None, 8): 2.0, ("A", 1): 3.0, ("A", 8): None}
    profile = {r.symbol: (r.median_gap, r.frequency) for r in quality.frequency_profile(obs).collect()}
    assert profile[None] == (7, "weekly")


def test_months_of_a_source_without_a_name(spark):
    rows = [(dt.date(2020, m, 3), "S", "value", 1.0, s, 1, dt.datetime(2021, 1, 1)) for m, s in ((1, None), (3, None), (2, "usda"))]
    metrics = spark.createDataFrame(rows, METRIC_OBS)
    missing = {(r.source, r.month.month) for r in quality.missing_months(metrics, "2020-03-31", since="2020-01-01").collect()}
    assert missing == {(None, 2), ("usda", 1), ("usda", 3)}
    decided = {r.source: (r.expected, r.present, r.missing) for r in quality.coverage_decision(metrics, "2020-03-31", "2020-01-01").collect()}
    assert decided == {None: (3, 2, 1), "usda": (3, 1, 2)}
