"""Align sparse observations on one daily calendar and fill the gaps.

The dense calendar is generated from the sparse rows rather than built as a
grid and joined back: each observed row knows its next observed row (``lead``
over the series, at most one row per day), and emits the days of its own
segment with ``explode(sequence(...))``.  The expansion is a narrow step, so
the only shuffle is the one that groups a series; the dense rows are never
shuffled.  The first segment of a series starts at the global first day and
the last ends at the global last day, taken from a one-row aggregate read as
a scalar subquery.

A panel can also stay in its observations (:func:`observed_panel`): a step that
takes a whole series at a time fills its days itself (:func:`series_days`), so
days are neither shuffled nor sorted, and a stored panel is as small as its
observations.  :func:`every_day` writes the days out.

Fill rules differ only at the ends:

* ``spine``: observed value on its day, null elsewhere;
* ``linear``: interpolate by day distance, hold the first and last value flat
  to both ends of the calendar;
* ``forward``: last known value; null before the first;
* ``interior``: interpolate between known values; null before the first and
  after the last.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Grouped maps that fill series are shipped to Python workers by value, so
# executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILL_METHODS = ("spine", "linear", "forward", "interior")

# What an observed panel says on every row: how its series is filled, and the ends of the calendar.
CALENDAR = ("fill", "first_day", "last_day")


def calendar_bounds(sparse: DataFrame) -> tuple[Column, Column]:
    """Global first and last date of ``sparse``, both fields of one scalar subquery."""
    bounds = sparse.select(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    return bounds["lo"], bounds["hi"]


def _segments(sparse: DataFrame, lo: Column, hi: Column, keep: Iterable[str] = ()) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("date")
    seg = sparse.select(
        "symbol",
        F.col("date").alias("d0"),
        F.col("value").alias("v0"),
        F.lead("date").over(w).alias("d1"),
        F.lead("value").over(w).alias("v1"),
        (F.row_number().over(w) == 1).alias("is_first"),
        *keep,
    )
    start = F.when(F.col("is_first"), F.least(lo, F.col("d0"))).otherwise(F.col("d0"))
    end = F.coalesce(F.date_sub(F.col("d1"), 1), F.greatest(hi, F.col("d0")))
    return seg.withColumn("date", F.explode(F.sequence(start, end)))


def _fill_value(method: Column | str) -> Column:
    off = F.datediff(F.col("date"), F.col("d0"))
    span = F.datediff(F.col("d1"), F.col("d0"))
    interp = F.col("v0") + (F.col("v1") - F.col("v0")) * off / span
    before = off < 0
    after_last = (off > 0) & F.col("d1").isNull()
    between = (off > 0) & F.col("d1").isNotNull()
    exprs = {
        "spine": F.when(off == 0, F.col("v0")),
        "linear": F.when(between, interp).otherwise(F.col("v0")),
        "forward": F.when(~before, F.col("v0")),
        "interior": F.when(off == 0, F.col("v0")).when(between, interp),
    }
    if isinstance(method, str):
        return exprs[method]
    out = None
    for name, e in exprs.items():
        out = F.when(method == name, e) if out is None else out.when(method == name, e)
    return out


def expand_calendar(
    sparse: DataFrame,
    method: str | Column = "linear",
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Dense daily ``(symbol, date, value)`` from sparse unique observations.

    ``sparse`` holds at most one non-null value per ``(symbol, date)``.  Every
    symbol gets every day between the global bounds (default: the first and
    last date of ``sparse``).  ``method`` is one of :data:`FILL_METHODS`, or a
    Column naming the method per row (for example forward-fill for flags).
    """
    lo, hi = bounds if bounds is not None else calendar_bounds(sparse)
    seg = _segments(sparse, lo, hi)
    return seg.select("symbol", "date", _fill_value(method).alias("value"))


def observed_panel(
    sparse: DataFrame,
    method: str | Column = "linear",
    bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """The panel that :func:`expand_calendar` gives, kept as observations that say how to fill their series.

    A null in place of a calendar's end stands for the series' own first or last day.
    """
    lo, hi = bounds if bounds is not None else calendar_bounds(sparse)
    fill = F.lit(method) if isinstance(method, str) else method
    return sparse.select("symbol", "date", "value", fill.alias("fill"), lo.alias("first_day"), hi.alias("last_day"))


def is_observed(panel: DataFrame) -> bool:
    """True if ``panel`` is kept as observations."""
    return set(CALENDAR) <= set(panel.columns)


def every_day(panel: DataFrame) -> DataFrame:
    """An observed panel with one row per series and day; any other table as it is."""
    if not is_observed(panel):
        return panel
    seg = _segments(panel, F.col("first_day"), F.col("last_day"), CALENDAR)
    return seg.select("symbol", "date", _fill_value(F.col("fill")).alias("value"))


def series_days(table: pa.Table, value: str = "value") -> tuple[np.ndarray, np.ndarray]:
    """Day numbers and values of one series in date order, missing values as NaN.

    ``table`` holds its days, or its rows of an observed panel; these are filled
    by the rules of :func:`expand_calendar`.
    """
    days = table.column("date").cast(pa.int32()).to_numpy()
    order = np.argsort(days, kind="stable")
    days, y = days[order], table.column(value).to_numpy()[order].astype("float64")
    if "fill" not in table.column_names:
        return days, y
    method, first, last = (table.column(c)[0] for c in CALENDAR)
    ends = [days[0], days[-1], *(day.cast(pa.int32()).as_py() for day in (first, last) if day.is_valid)]
    out = np.arange(min(ends), max(ends) + 1, dtype="int32")
    at = np.searchsorted(days, out, side="right") - 1
    before, at = at < 0, np.maximum(at, 0)
    after = np.minimum(at + 1, len(days) - 1)
    off, held = out - days[at], y[at]
    between = (off > 0) & (after > at)
    with np.errstate(invalid="ignore"):
        line = held + (y[after] - held) * off / np.where(between, days[after] - days[at], 1)
    filled = {
        "spine": np.where(off == 0, held, np.nan),
        "linear": np.where(between, line, held),
        "forward": np.where(before, np.nan, held),
        "interior": np.where(off == 0, held, np.where(between, line, np.nan)),
    }
    return out, filled[method.as_py()]


def series_table(table: pa.Table, keys: Iterable[str], days: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per day of the series in ``table``: its keys, the date and ``columns``, NaN as null."""
    first = np.zeros(len(days), dtype="int32")
    arrays = {k: table.column(k).slice(0, 1).combine_chunks().take(pa.array(first)) for k in keys}
    arrays["date"] = pa.array(days, from_pandas=True).cast(pa.int32()).cast(pa.date32())
    return pa.table(arrays | {name: pa.array(x, pa.float64(), from_pandas=True) for name, x in columns.items()})


def method_by_symbol(forward_symbols: Iterable[str], default: str = "linear") -> Column:
    """Per-row fill method: forward fill for the named flag series, ``default`` otherwise."""
    names = list(forward_symbols)
    if not names:
        return F.lit(default)
    return F.when(F.col("symbol").isin(names), F.lit("forward")).otherwise(F.lit(default))


def observed_grid(dedup: DataFrame, observations: DataFrame | None = None) -> DataFrame:
    """Every distinct observed date crossed with every symbol, value where observed.

    The distinct dates are bounded by the calendar (one per day), so they are
    gathered once into a sorted array, from ``observations`` with repeats if given.
    Each observed row emits the dates up to the next one of its series, so the
    grid is neither shuffled nor joined.
    """
    dates = (observations or dedup).select(F.sort_array(F.collect_set("date"))).scalar()
    places = dedup.sparkSession.range(1).select(F.posexplode(dates).alias("place", "date"))
    placed = dedup.join(F.broadcast(places), "date")
    w = Window.partitionBy("symbol").orderBy("place")
    start = F.when(F.row_number().over(w) == 1, 0).otherwise(F.col("place"))
    end = F.coalesce(F.lead("place").over(w), F.size(dates))
    seg = placed.select("symbol", F.col("date").alias("d0"), "value", start.alias("start"), end.alias("end"))
    days = seg.select("symbol", "d0", "value", F.explode(F.slice(dates, F.col("start") + 1, F.col("end") - F.col("start"))).alias("date"))
    return days.select("symbol", "date", F.when(F.col("date") == F.col("d0"), F.col("value")).alias("value"))


def fill_both_directions(df: DataFrame, col: str, key: str = "symbol") -> DataFrame:
    """Forward fill then backward fill ``col`` within each ``key`` over dense days."""
    asc = Window.partitionBy(key).orderBy(F.col("date").asc()).rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(key).orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    fwd = F.last(F.col(col), ignorenulls=True).over(asc)
    out = df.withColumn(col, fwd)
    return out.withColumn(col, F.last(F.col(col), ignorenulls=True).over(desc))
