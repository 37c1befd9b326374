"""Landed files, the load of workbook and page feeds, and the tables for back-tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tidemark.operators import panel, research
from tidemark.sources.tables import Landed

FILES = "file_id long, feed string, name string, content string"


def _files(spark, feed, *contents):
    return spark.createDataFrame([(k, feed, f"S{k}", c) for k, c in enumerate(contents)], FILES)


def test_recession_indicators_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    days = [dt.date(2020, 1, 1) + dt.timedelta(k) for k in range(30)]
    label = [int(10 <= k < 18) for k in range(30)]
    series = {"a": rng.normal(5, 1, 30), "flat": np.full(30, 7.0) + 1e-10 * rng.random(30), "short": np.r_[[np.nan] * 25, rng.random(5)]}
    series["scaled"] = series["a"] * 1e-6
    rows = [(s, d, None if np.isnan(v) else float(v)) for s, values in series.items() for d, v in zip(days, values)]
    panel = spark.createDataFrame(rows, "symbol string, date date, value double")
    labels = spark.createDataFrame(list(zip(days, label)), "date date, RecInit int")
    found = {r.symbol: tuple(r)[1:] for r in research.recession_indicators(panel, labels, year=4).collect()}
    a = series["a"]
    growth = (a[4:] / a[:-4] - 1) * 100
    expected = (30, np.corrcoef(a, label)[0, 1], 26, np.corrcoef(growth, label[4:])[0, 1])
    assert found["a"] == pytest.approx(expected)
    assert found["scaled"] == pytest.approx(expected)
    assert found["flat"] == (30, None, 26, None)
    assert found["short"] == (5, None, 1, None)


def test_correlations_of_constant_returns_are_null(spark):
    closes = {"still": [5.0] * 4, "up": [1.0, 2.0, 3.0, 5.0], "down": [8.0, 4.0, 3.0, 1.0]}
    landed = dt.datetime(2024, 2, 1)
    rows = [(s, dt.date(2024, 1, k + 1), c, 1, landed) for s, values in closes.items() for k, c in enumerate(values)]
    bars = spark.createDataFrame(rows, "symbol string, date date, close double, batch_id long, landed_at timestamp")
    found = {(r.symbol_a, r.symbol_b): r.correlation for r in research.return_correlations(bars).collect()}
    assert found["down", "still"] is None and found["still", "up"] is None
    assert found["down", "up"] == pytest.approx(np.corrcoef([-0.5, -0.25, -2 / 3], [1.0, 0.5, 2 / 3])[0, 1])
