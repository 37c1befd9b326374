"""Shared fixtures: one local Spark session, the test-data folder and a SQL twin."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

LANDED = ("single_obs", "bar_obs", "metric_obs", "sheet_cells", "feed_pages", "series_catalog")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landed tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cols(con, table):
    return [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()]


def _num(con, table):
    return {r[0] for r in con.execute(f"DESCRIBE {table}").fetchall() if r[1] in ("DOUBLE", "FLOAT")}


def mismatches(con, key=None, rel=1e-7, abs_=1e-6):
    """Rows of ``a`` (actual) and ``e`` (expected) that have no partner.

    With ``key`` the tables are joined on it and numbers compared with a
    tolerance; without, rows are compared as bags with numbers rounded.
    """
    cols = _cols(con, "e")
    assert _cols(con, "a") == cols, (_cols(con, "a"), cols)
    nums = _num(con, "e") | _num(con, "a")
    if key:
        on = " AND ".join(f'a."{k}" IS NOT DISTINCT FROM e."{k}"' for k in key)
        checks = []
        for c in cols:
            if c in key:
                continue
            if c in nums:
                x, y = f'CAST(a."{c}" AS DOUBLE)', f'CAST(e."{c}" AS DOUBLE)'
                checks.append(
                    f"NOT (COALESCE(isnan({x}), TRUE) AND COALESCE(isnan({y}), TRUE) OR "
                    f"COALESCE(abs({x} - {y}) <= {abs_} + {rel} * abs({y}), FALSE))"
                )
            else:
                checks.append(f'a."{c}" IS DISTINCT FROM e."{c}"')
        bad = " OR ".join(checks) if checks else "FALSE"
        missing = " OR ".join(f'a."{k}" IS NULL' for k in key[:1])
        extra = " OR ".join(f'e."{k}" IS NULL' for k in key[:1])
        q = (
            f"SELECT count(*) FILTER (WHERE {bad}) AS bad, count(*) AS n FROM a JOIN e ON {on}"
        )
        n_a = con.execute("SELECT count(*) FROM a").fetchall()[0][0]
        n_e = con.execute("SELECT count(*) FROM e").fetchall()[0][0]
        bad_n, joined = con.execute(q).fetchall()[0]
        return {"rows_actual": n_a, "rows_expected": n_e, "joined": joined, "bad": bad_n}
    def proj(t):
        parts = []
        for c in cols:
            if c in nums:
                parts.append(f'CASE WHEN isnan(CAST("{c}" AS DOUBLE)) THEN NULL ELSE round(CAST("{c}" AS DOUBLE), 4) + 0.0 END AS "{c}"')
            else:
                parts.append(f'"{c}"')
        return f"SELECT {', '.join(parts)} FROM {t}"
    only_a = con.execute(f"SELECT count(*) FROM ({proj('a')} EXCEPT ALL {proj('e')})").fetchall()[0][0]
    only_e = con.execute(f"SELECT count(*) FROM ({proj('e')} EXCEPT ALL {proj('a')})").fetchall()[0][0]
    return {"only_actual": only_a, "only_expected": only_e}


def compare_with_sql(df, folder: str, sql: str, key=None):
    """Assert that Spark's ``df`` and DuckDB's ``sql`` over ``folder`` hold the same rows."""
    con = duck(folder)
    con.execute(f"CREATE TABLE e AS {sql}")
    arrow_a = df.toArrow()
    con.register("a_src", arrow_a)
    con.execute("CREATE TABLE a AS SELECT * FROM a_src")
    res = mismatches(con, key)
    if key:
        ok = res["rows_actual"] == res["rows_expected"] == res["joined"] and res["bad"] == 0
    else:
        ok = res["only_actual"] == 0 and res["only_expected"] == 0
    assert ok, res
