"""Per-series features: the one-pass grouped map against the native window expressions and brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import features as ft


def _native(panel):
    """The window-expression versions of the seven non-smoothing features, wide."""
    lags = {n: y * ft.YEAR_ROWS for n, y in ft.YOY_FEATURES.items()}
    out = ft.with_yoy(panel, lags)
    out = ft.with_log(out, out="Log")
    out = ft.with_moving_means(out, ft.MVA_FEATURES)
    return out.select("symbol", "date", *ft.YOY_FEATURES, "Log", *ft.MVA_FEATURES)


def _assert_same(basic, native):
    names = [*ft.YOY_FEATURES, "Log", *ft.MVA_FEATURES]
    long = native.unpivot(["symbol", "date"], names, "feature", "value").withColumnRenamed("symbol", "base")
    got = basic.where(F.col("feature").isin(names)).select("base", "feature", "date", "value")
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in ("base", "feature", "date")]
    j = got.alias("a").join(long.alias("e"), same, "full")
    a, e = F.col("a.value"), F.col("e.value")
    bad = j.where(~((a.isNull() & e.isNull()) | F.coalesce(F.abs(a - e) <= 1e-9 + 1e-9 * F.abs(e), F.lit(False))))
    assert bad.count() == 0, bad.limit(5).collect()
    assert got.count() == long.count()


def test_one_pass_matches_window_expressions_on_gappy_series(spark):
    """Made-up series: gaps longer than a window, zeros, negatives, a short and an empty series."""
    rng = np.random.default_rng(7)
    start = dt.date(2000, 1, 1)
    rows = []
    n = 2400
    y = np.cumsum(rng.normal(size=n)) + 5
    for i in range(n):
        v = float(y[i])
        if 300 <= i < 800 or i % 97 == 0:
            v = None
        elif i % 53 == 0:
            v = 0.0
        rows.append(("GAPPY", start + dt.timedelta(days=i), v))
    rows += [("SHORT", start + dt.timedelta(days=i), float(i - 3)) for i in range(30)]
    rows += [("EMPTY", start + dt.timedelta(days=i), None) for i in range(10)]
    panel = spark.createDataFrame(rows, "symbol string, date date, value double")
    basic = ft.basic_features(panel)
    _assert_same(basic, _native(panel))
    names = {r[0] for r in basic.select("symbol").distinct().collect()}
    assert names == {f"{b}_{f}" for b in ("GAPPY", "SHORT", "EMPTY") for f in ft.BASIC_FEATURES}


def test_crossover_is_zero_over_flat_stretches(spark):
    """A flat start gives equal means (signal 0); a steady rise puts the short mean above the long one."""
    from tidemark.operators import equity

    start = dt.date(2001, 1, 1)
    # A made-up price that repeats a value with no short binary form, then climbs.
    rows = [("P", start + dt.timedelta(days=i), 45.43 if i < 400 else 45.43 + 0.1 * (i - 399)) for i in range(700)]
    panel = spark.createDataFrame(rows, "symbol string, date date, value double")
    out = {r.date: r for r in equity.ma_crossover(panel, "P").collect()}
    flat = [out[start + dt.timedelta(days=i)].signal for i in range(250, 400)]
    rising = [out[start + dt.timedelta(days=i)].signal for i in range(460, 700)]
    assert set(flat) == {0}
    assert set(rising) == {1}
