"""The observation table and the daily panel against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.operators import align, features

SK = ["symbol", "date"]


def _sparse(spark, rows):
    return spark.createDataFrame(
        [(s, dt.date(2024, 1, 1) + dt.timedelta(days=d), v) for s, d, v in rows], "symbol string, date date, value double"
    )


def _values(df, symbol="A"):
    return [r.value for r in df.where(F.col("symbol") == symbol).orderBy("date").collect()]


def test_fill_rules_differ_only_at_the_ends(spark):
    # days 0..5 with values on days 1 and 4; B spans the calendar
    sparse = _sparse(spark, [("A", 1, 1.0), ("A", 4, 4.0), ("B", 0, 0.0), ("B", 5, 5.0)])
    assert _values(align.expand_calendar(sparse, "linear")) == [1, 1, 2, 3, 4, 4]
    assert _values(align.expand_calendar(sparse, "forward")) == [None, 1, 1, 1, 4, 4]
    assert _values(align.expand_calendar(sparse, "interior")) == [None, 1, 2, 3, 4, None]
    assert _values(align.expand_calendar(sparse, "spine")) == [None, 1, None, None, 4, None]


def test_single_point_series_spans_calendar(spark):
    sparse = _sparse(spark, [("A", 2, 7.0), ("B", 0, 1.0), ("B", 4, 1.0)])
    assert _values(align.expand_calendar(sparse, "linear")) == [7.0] * 5
    assert _values(align.expand_calendar(sparse, "interior")) == [None, None, 7.0, None, None]


def test_interpolate_interior_on_dense_frame(spark):
    dense = _sparse(spark, [("A", 0, None), ("A", 1, 1.0), ("A", 2, None), ("A", 3, None), ("A", 4, 4.0), ("A", 5, None)])
    assert _values(features.interpolate_interior(dense, ["value"])) == [None, 1, 2, 3, 4, None]
