"""Per-series features on the dense daily panel.

A year is 365 rows: the panel has one row per calendar day, so row frames
equal day frames.  All windows are partitioned by ``symbol``; a partition is
one series, bounded by the calendar length.

Moving means use running sums rather than sliding frames: Spark re-aggregates
a sliding frame for every row (O(n * N)), while the difference of two running
sums is O(n).  The sums run over deviations from the series mean, which keeps
their magnitude, and so the cancellation error, small.

Each feature exists twice with the same definition: as native window
expressions (``with_yoy``, ``with_log``, ``with_moving_means``), for jobs
that want one feature, and inside :func:`basic_features`, which computes all
ten in one grouped map per series because the smoothing needs that pass
anyway.  The tests hold the two to the same values.

Given an observed panel (:func:`tidemark.operators.align.observed_panel`), every
feature runs in a grouped map that fills the days of a series and computes on
them in one go; no daily row is shuffled or sorted.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.align import CALENDAR, is_observed, series_days, series_table
from tidemark.operators.savgol import savgol

# The grouped-map functions are shipped to Python workers by value, so
# executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

YEAR_ROWS = 365

# What the features of observations without a series name are called after.
UNNAMED = "null"

# Growth-rate features: name suffix -> lag in years.
YOY_FEATURES = {"YoY": 1, "YoY4": 4, "YoY5": 5}

# Moving-mean features: name suffix -> window in rows.
MVA_FEATURES = {"mva365": 365, "mva200": 200, "mva050": 50}

# Smoothing features: name suffix -> (window, derivative order), cubic fits.
SMOOTH_FEATURES = {"Smooth": (365, 0), "Smooth_short": (15, 0), "SmoothDer": (501, 1)}

BASIC_FEATURES = ("YoY", "YoY4", "YoY5", "Log", "mva365", "mva200", "mva050", "Smooth", "Smooth_short", "SmoothDer")


def _w(key: str = "symbol"):
    return Window.partitionBy(key).orderBy("date")


def growth(value: Column, lagged: Column) -> Column:
    """Percentage growth ``(x / x_lag - 1) * 100``; null on a zero or null base."""
    return (F.try_divide(value, lagged) - F.lit(1.0)) * F.lit(100.0)


def _on_days(observed: DataFrame, features: Mapping[str, Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """``symbol, date, value`` of an observed panel on every day, and each of ``features``, computed from values and day numbers."""
    schema = T.StructType([observed.schema["symbol"], observed.schema["date"], *(T.StructField(n, T.DoubleType()) for n in ("value", *features))])

    def run(table: pa.Table) -> pa.Table:
        days, y = series_days(table)
        return series_table(table, ["symbol"], days, {"value": y} | {name: f(y, days) for name, f in features.items()})

    return observed.select("symbol", "date", "value", *CALENDAR).groupBy("symbol").applyInArrow(run, schema)


def with_yoy(df: DataFrame, lags: Mapping[str, int] | None = None, value: str = "value", key: str = "symbol") -> DataFrame:
    """Add growth columns; ``lags`` maps output name to a lag in rows."""
    lags = lags or {"yoy": YEAR_ROWS, "yoy4": 4 * YEAR_ROWS, "yoy5": 5 * YEAR_ROWS}
    if is_observed(df):
        return _on_days(df, {name: lambda y, _, n=n: _growth(y, n) for name, n in lags.items()})
    w = _w(key)
    return df.withColumns({name: growth(F.col(value), F.lag(value, n).over(w)) for name, n in lags.items()})


def positive_log(value: Column) -> Column:
    """Natural log where positive, else null."""
    return F.when(value > 0, F.ln(value))


def interpolate_interior(df: DataFrame, cols: Sequence[str], key: str = "symbol") -> DataFrame:
    """Fill interior nulls of ``cols`` linearly by day; ends stay null.

    One ascending and one descending running ``last`` per column give the
    neighbouring known points; both frames end at the current row, so each
    costs O(n).  Dates and values are carried as separate primitive columns
    (a struct-valued running ``last`` is markedly slower in the window
    operator); both skip the same null rows, so they describe the same point.
    """
    asc = Window.partitionBy(key).orderBy(F.col("date").asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(key).orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)

    def known_date(c):
        return F.when(F.col(c).isNotNull(), F.col("date"))

    prev = {}
    for c in cols:
        prev[f"__pd_{c}"] = F.last(known_date(c), ignorenulls=True).over(asc)
        prev[f"__pv_{c}"] = F.last(F.col(c), ignorenulls=True).over(asc)
    out = df.withColumns(prev)
    nxt = {}
    for c in cols:
        nxt[f"__nd_{c}"] = F.last(known_date(c), ignorenulls=True).over(desc)
        nxt[f"__nv_{c}"] = F.last(F.col(c), ignorenulls=True).over(desc)
    out = out.withColumns(nxt)
    filled = {}
    for c in cols:
        pd_, pv = F.col(f"__pd_{c}"), F.col(f"__pv_{c}")
        nd, nv = F.col(f"__nd_{c}"), F.col(f"__nv_{c}")
        off = F.datediff(F.col("date"), pd_)
        span = F.datediff(nd, pd_)
        filled[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(
            pd_.isNotNull() & nd.isNotNull(), pv + (nv - pv) * off / span
        )
    return out.withColumns(filled).drop(*prev.keys(), *nxt.keys())


def with_log(df: DataFrame, out: str = "log_value", value: str = "value", key: str = "symbol") -> DataFrame:
    """Add ``ln(value)`` where positive, interior gaps interpolated."""
    if is_observed(df):
        return _on_days(df, {out: _log})
    return interpolate_interior(df.withColumn(out, positive_log(F.col(value))), [out], key)


def with_moving_means(
    df: DataFrame,
    windows: Mapping[str, int] | None = None,
    value: str = "value",
    key: str = "symbol",
    fill: bool = True,
) -> DataFrame:
    """Add trailing means over the current and previous ``N - 1`` rows (partial frames allowed).

    A column is null on every row of a series with fewer than ``N`` non-null
    values in total.  Where all rows of a frame are equal the mean is that very
    value, free of rounding.  With ``fill``, interior gaps are then interpolated.
    """
    windows = windows or {"mva365": 365, "mva200": 200, "mva050": 50}
    if is_observed(df):
        filled = interior_fill if fill else lambda x, _: x
        return _on_days(df, {name: lambda y, days, n=n: filled(_trailing_mean(y, n), days) for name, n in windows.items()})
    w = _w(key)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    # Ordered like ``run`` so the series-wide stats share its sort.
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = F.col(value)
    staged = df.withColumns({
        "__ref": F.avg(x).over(whole),
        "__n": F.count(x).over(whole),
    })
    staged = staged.withColumns({
        "__cs": F.sum(x - F.col("__ref")).over(run),
        "__cc": F.count(x).over(run),
        "__row": F.row_number().over(w),
        "__new": ~x.eqNullSafe(F.lag(x).over(w)),
    })
    staged = staged.withColumn("__since", F.coalesce(F.max(F.when(F.col("__new"), F.col("__row"))).over(run), F.lit(1)))
    means = {}
    for name, n in windows.items():
        s = F.col("__cs") - F.coalesce(F.lag("__cs", n).over(w), F.lit(0.0))
        c = F.col("__cc") - F.coalesce(F.lag("__cc", n).over(w), F.lit(0))
        mean = F.when(c > 0, F.col("__ref") + F.coalesce(s, F.lit(0.0)) / c)
        flat = x.isNotNull() & (F.col("__since") <= F.greatest(F.lit(1), F.col("__row") - (n - 1)))
        means[name] = F.when(F.col("__n") >= n, F.when(flat, x).otherwise(mean))
    out = staged.withColumns(means).drop("__ref", "__n", "__cs", "__cc", "__row", "__new", "__since")
    return interpolate_interior(out, list(windows), key) if fill else out


def interior_fill(x: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Linear fill of interior NaN by day number; ends stay NaN (the array twin of :func:`interpolate_interior`)."""
    ok = ~np.isnan(x)
    if ok.all() or not ok.any():
        return x
    idx = np.flatnonzero(ok)
    lo, hi = idx[0], idx[-1] + 1
    out = x.copy()
    out[lo:hi] = np.interp(days[lo:hi], days[ok], x[ok])
    return out


def _log(y: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Natural log where positive, interior gaps filled."""
    positive = y > 0
    return interior_fill(np.where(positive, np.log(np.where(positive, y, 1.0)), np.nan), days)


def _growth(y: np.ndarray, n: int) -> np.ndarray:
    """``(y / y[i - n] - 1) * 100`` by rows; NaN without a base or on a zero base."""
    out = np.full(len(y), np.nan)
    if n < len(y):
        base = y[:-n]
        with np.errstate(divide="ignore", invalid="ignore"):
            g = (y[n:] / base - 1.0) * 100.0
        g[base == 0] = np.nan
        out[n:] = g
    return out


def _trailing_mean(y: np.ndarray, n: int) -> np.ndarray:
    """Mean of the non-NaN values among the current and previous ``n - 1`` rows.

    NaN everywhere when the series has fewer than ``n`` values; running sums
    of deviations from the series mean, and the value itself where all rows of
    the frame are equal, as in :func:`with_moving_means`.
    """
    ok = ~np.isnan(y)
    if ok.sum() < n:
        return np.full(len(y), np.nan)
    ref = y[ok].mean()
    cs = np.cumsum(np.where(ok, y - ref, 0.0))
    cc = np.cumsum(ok)
    s = cs.copy()
    c = cc.astype("float64")
    s[n:] -= cs[:-n]
    c[n:] -= cc[:-n]
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = np.where(c > 0, ref + s / c, np.nan)
    rows = np.arange(len(y))
    since = np.maximum.accumulate(np.where(np.diff(y, prepend=np.nan) != 0, rows, 0))
    return np.where(ok & (since <= np.maximum(0, rows - (n - 1))), y, mean)


def _features(days: np.ndarray, y: np.ndarray, year: int) -> dict[str, np.ndarray]:
    """All ten basic features of one series, by name."""
    cols = {name: _growth(y, years * year) for name, years in YOY_FEATURES.items()}
    cols["Log"] = _log(y, days)
    for name, n in MVA_FEATURES.items():
        cols[name] = interior_fill(_trailing_mean(y, year if n == YEAR_ROWS else n), days)
    for name, (window, deriv) in SMOOTH_FEATURES.items():
        cols[name] = savgol(y, year if window == YEAR_ROWS else window, 3, deriv)
    return {name: cols[name] for name in BASIC_FEATURES}


def _feature_table(table: pa.Table, keys: Sequence[str], year: int) -> pa.Table:
    """All ten basic features of one series (an Arrow table), one row per day."""
    days, y = series_days(table)
    return series_table(table, keys, days, _features(days, y, year))


def _store_table(table: pa.Table, year: int, since: Sequence[str] = ()) -> pa.Table:
    """The known values of one series and then of each of its features, in date order, from the days in ``since`` on."""
    days, y = series_days(table)
    base = table.column("symbol")[0].as_py()
    value_since, features_since = (table.column(c)[0].cast(pa.int32()).as_py() for c in since) if since else (days[0], days[0])
    parts = []
    for name, values in {None: y, **_features(days, y, year)}.items():
        known = ~np.isnan(values) & (days >= (value_since if name is None else features_since))
        symbol = base if name is None else f"{UNNAMED if base is None else base}_{name}"
        dates = pa.array(days[known].astype("int32")).cast(pa.date32())
        parts.append(pa.table([dates, pa.repeat(pa.scalar(symbol, pa.string()), len(dates)), pa.array(values[known])], ["date", "symbol", "value"]))
    return pa.concat_tables(parts)


def feature_name(base: str, feature: str) -> Column:
    """Name of a feature, from the columns that name its series and its kind."""
    return F.concat(F.coalesce(base, F.lit(UNNAMED)), F.lit("_"), F.col(feature))


def basic_features(panel: DataFrame, key: str = "symbol", year: int = YEAR_ROWS, store: Sequence[str] = ()) -> DataFrame:
    """The ten standard features of every series, long: ``(symbol, base, feature, date, value)``.

    ``year`` is the number of rows in a year: it sets the growth rates, the
    longest mean and the long smoothing.  ``store`` names further columns that
    tell series apart, such as the folder of a stored panel; they come first.

    One grouped map per series (Arrow batches, NumPy inside) computes all ten
    columns: the smoothing needs the whole ordered series anyway, and the
    growth rates, log and moving means are shifts and running sums over the
    same arrays, so one pass replaces a chain of window sorts.  A group is one
    series, bounded by the calendar.  The JVM then unpivots the ten columns
    into long rows.  The same definitions as native window expressions are
    :func:`with_yoy`, :func:`with_log` and :func:`with_moving_means`.
    """
    keys = [*store, key]
    base = panel.select(*keys, "date", "value", *(CALENDAR if is_observed(panel) else ()))
    schema = T.StructType(
        [base.schema[k] for k in (*keys, "date")] + [T.StructField(n, T.DoubleType()) for n in BASIC_FEATURES]
    )

    def run(table: pa.Table) -> pa.Table:
        return _feature_table(table, keys, year)

    wide = base.groupBy(*keys).applyInArrow(run, schema)
    long = wide.withColumnRenamed(key, "base").unpivot([*store, "base", "date"], list(BASIC_FEATURES), "feature", "value")
    return long.select(
        *store,
        feature_name("base", "feature").alias("symbol"),
        "base",
        "feature",
        "date",
        "value",
    )


def store_rows(panel: DataFrame, year: int = YEAR_ROWS, since: Sequence[str] = ()) -> DataFrame:
    """``(date, symbol, value)`` of every series and of its :func:`basic_features`; missing values give no row.

    The task that computes a series emits it and its features one after the other,
    each by date, so what is written from here needs no shuffle and no sort.
    ``since`` names two columns of dates, the same on all rows of a series: earlier
    days of its values, and of its features, give no row.
    """
    columns = panel.select("symbol", "date", "value", *(CALENDAR if is_observed(panel) else ()), *since)
    return columns.groupBy("symbol").applyInArrow(lambda table: _store_table(table, year, since), "date date, symbol string, value double")


def features_of(panel: DataFrame, bases: Iterable[str], key: str = "symbol", year: int = YEAR_ROWS) -> DataFrame:
    """:func:`basic_features` for the named series only."""
    return basic_features(panel.where(F.col(key).isin(list(bases))), key, year)
