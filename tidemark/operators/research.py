"""Tables for back-tests and portfolio work: what was known when, and how returns move together."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import YEAR_ROWS, with_yoy
from tidemark.operators.monthly import numbered
from tidemark.sources.lake import materialize

# Python workers get these functions by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tickers of a block, and the return days that are multiplied at once.
BLOCK, DAYS = 500, 2000

#: Returns of one ticker that differ by no more than this are equal: prices in other units round differently.
EQUAL_RETURNS = 1e-12
#: Values of one series whose spread is no larger than this part of them agree to nine digits.
EQUAL_LEVELS = 1e-9


def panel_as_known(single: DataFrame) -> DataFrame:
    """``(as_of, series_id, date, value)``: per month end, each series' latest observation landed by then.

    An observation is known from the month in which both its date and its
    landing lie in the past.  Per series and month only the best one is kept, so the
    running maximum and the months until the next change are over a table
    bounded by series x months, however many rows have landed.
    """
    last_month = single.select(F.trunc(F.max("landed_at"), "month")).scalar()
    known = F.trunc(F.greatest(F.col("date"), F.to_date("landed_at")), "month")
    usable = single.where("date is not null and series_id is not null and value is not null and not isnan(value)")
    best = usable.groupBy("series_id", known.alias("month")).agg(F.max(F.struct("date", "landed_at", "batch_id", "value")).alias("best"))
    months = Window.partitionBy("series_id").orderBy("month")
    spans = best.select(
        "series_id",
        "month",
        F.max("best").over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("best"),
        F.add_months(F.lead("month").over(months), -1).alias("until"),
    ).where(F.col("month") <= last_month)
    every = F.sequence("month", F.least(F.coalesce("until", last_month), last_month), F.expr("interval 1 month"))
    return spans.select(F.explode(every).alias("month"), "series_id", "best").select(
        F.last_day("month").alias("as_of"), "series_id", F.col("best.date").alias("date"), F.col("best.value").alias("value")
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """``(symbol, date, r)``: return of each close on the one before; of repeated days the first landed counts."""
    closes = bars.where("date is not null and close is not null and not isnan(close)")
    one = closes.groupBy("symbol", "date").agg(F.min(F.struct("landed_at", "batch_id", "close"))["close"].alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    return one.select("symbol", "date", (F.try_divide("close", before) - 1).alias("r")).where("r is not null")


def _correlation(x: str, y: str) -> Column:
    """Correlation over the rows that have both; null, and no error, where one of them is constant."""
    spread = [F.stddev_pop(F.when(F.col(other).isNotNull(), F.col(own))) for own, other in ((x, y), (y, x))]
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(x, y), spread[0] * spread[1])))


def _shared(days: list[np.ndarray], returns: list[np.ndarray], k: int, m: int) -> tuple[bool, float]:
    """Whether two tickers both vary over the days they share, and their correlation there."""
    _, at, other = np.intersect1d(days[k], days[m], assume_unique=True, return_indices=True)
    x, y = returns[k][at], returns[m][other]
    with np.errstate(invalid="ignore", over="ignore"):
        if np.ptp(x) <= EQUAL_RETURNS or np.ptp(y) <= EQUAL_RETURNS:
            return False, np.nan
        x, y = x - x.mean(), y - y.mean()
        return True, float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _block_pairs(rows: pa.Table) -> pa.Table:
    """Correlations of all tickers of one block with those of another, or of the same, that follow them by name."""
    rows = rows.sort_by("place")
    symbols, size = rows["symbol"], np.asarray(pc.list_value_length(rows["days"]))
    ends = np.cumsum(size)[:-1]
    flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks])
    day, r, ticker = flat("days"), flat("returns"), np.repeat(np.arange(len(size)), size)
    days, returns = np.split(day, ends), np.split(r, ends)
    finite = np.isfinite(r)
    whole = np.bincount(ticker, finite, len(size)) == size
    mean = np.bincount(ticker, np.where(finite, r, 0), len(size)) / size
    x = np.where(finite, r - mean[ticker], 0)
    same = rows["a"][0] == rows["b"][0]
    a = slice(0, None if same else int((rows["block"].to_numpy() == rows["a"][0].as_py()).sum()))
    b = slice(0 if same else a.stop, None)

    dates, column = np.unique(day, return_inverse=True)
    order = np.argsort(column, kind="stable")
    ticker, column, x = ticker[order], column[order], x[order]
    sums = 0
    for low in range(0, len(dates), DAYS):
        part = slice(*np.searchsorted(column, [low, low + DAYS]))
        values, known = np.zeros((2, len(size), DAYS))
        values[ticker[part], column[part] - low] = x[part]
        known[ticker[part], column[part] - low] = 1
        squares = values**2
        pairs = [(known, known), (values, known), (known, values), (squares, known), (known, squares), (values, values)]
        sums = sums + np.stack([p[a] @ q[b].T for p, q in pairs])
    shared = np.rint(sums[0]).astype(np.int64)
    k, m = np.nonzero(np.triu(shared >= 2, 1) if same else shared >= 2)
    n, sum_x, sum_y, square_x, square_y, product = sums[:, k, m]
    spread_x, spread_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    clear = (spread_x > 1e-5 * square_x) & (spread_y > 1e-5 * square_y) & (np.minimum(spread_x, spread_y) > n * EQUAL_RETURNS**2)
    found = (product - sum_x * sum_y / n) / np.sqrt(np.where(clear, spread_x * spread_y, 1))
    first, second = k, m + (b.start or 0)
    clear &= whole[first] & whole[second]
    varied = np.ones(len(k), bool)
    flat_ticker = np.array([np.ptp(v) <= EQUAL_RETURNS if w else False for v, w in zip(returns, whole, strict=True)], bool)
    varied[flat_ticker[first] | flat_ticker[second]] = False
    for at in np.flatnonzero(~clear & varied):
        varied[at], found[at] = _shared(days, returns, first[at], second[at])
    return pa.table({
        "symbol_a": symbols.take(pa.array(first)),
        "symbol_b": symbols.take(pa.array(second)),
        "days": pa.array(shared[k, m]),
        "correlation": pa.array(found, mask=~varied),
    })


def return_correlations(bars: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(symbol_a, symbol_b, days, correlation)`` of every two tickers with two or more shared return days.

    Pairs are the result itself.  Tickers are dealt out in blocks of ``block``; a
    task takes two blocks and adds up matrix products over a few days at a time,
    so its memory is bounded by the block and the calendar.  Pairs that hardly
    vary over their shared days are compared on these days alone.
    """
    returns = daily_returns(bars).where("symbol is not null").groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "r")).alias("r"))
    rows = numbered(returns.select("symbol", F.col("r.day").alias("days"), F.col("r.r").alias("returns")), "symbol", name="place")
    rows = materialize(rows.withColumn("block", F.floor(F.col("place") / block).cast("int")))
    other = F.explode(F.sequence(F.lit(0), rows.select(F.max("block")).scalar()))
    met = rows.withColumn("other", other).withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other")
    pairs = met.groupBy("a", "b").applyInArrow(_block_pairs, "symbol_a string, symbol_b string, days long, correlation double")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation"))
    return pairs.withColumn("correlation", F.when(F.col("correlation").isNotNull(), bounded))


def _varied(value: str) -> Column:
    """Whether the values of a group differ in their first nine digits."""
    return F.max(value) - F.min(value) > EQUAL_LEVELS * F.max(F.abs(value))


def recession_indicators(panel: DataFrame, labels: DataFrame, year: int = YEAR_ROWS) -> DataFrame:
    """``(symbol, days, level_corr, growth_days, growth_corr)`` of every series against the run-up label.

    ``labels (date, RecInit)`` has one row per calendar day, which bounds what is
    broadcast.  A correlation is null where the series, its growth or the label
    does not vary over the days that count.
    """
    growth = with_yoy(panel.withColumn("value", F.nanvl("value", F.lit(None))), {"growth": year})
    factor = 1 + F.col("growth") / 100
    rows = growth.join(F.broadcast(labels.select("date", "RecInit")), "date").withColumn("factor", factor)

    def correlation(value: str, varied: Column) -> Column:
        label = F.when(F.col(value).isNotNull(), F.col("RecInit"))
        return F.when(varied & (F.min(label) < F.max(label)), _correlation(value, "RecInit"))

    return rows.groupBy("symbol").agg(
        F.count("value").alias("days"),
        correlation("value", _varied("value")).alias("level_corr"),
        F.count("growth").alias("growth_days"),
        correlation("growth", _varied("value") & _varied("factor")).alias("growth_corr"),
    )
