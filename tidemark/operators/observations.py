"""The long observation table: unification, de-duplication and pivots.

All feeds become rows of ``(date, symbol, value, batch_id, landed_at)``.
Re-landed copies of one ``(symbol, date)`` are dealt out by the pair and reduced
where they arrive, so a hot series that is re-landed many times does not land in
one task, and no task has to sort a whole input split.  After the reduction a series holds at most one row per calendar day,
which bounds every per-series step that follows.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.names import norm_source, series_key
from tidemark.functions.numbers import is_real

# Python workers get these functions by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAR_FIELDS = ("open", "high", "low", "close", "volume")

DEFAULT_START = dt.date(1950, 1, 1)

OBS_COLUMNS = ("date", "symbol", "value", "batch_id", "landed_at")


def bars_unpivot(bars: DataFrame, keep: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Each bar becomes up to five rows named ``<symbol>_open`` .. ``<symbol>_volume``.

    One scan feeds all five names (a single ``unpivot``).  Null measures and
    rows without a date give no row; repeated bars give repeated rows.
    """
    ids = ["date", "symbol", *keep]
    wide = bars.where(F.col("date").isNotNull()).select(
        *ids, *[F.col(f).cast("double").alias(f) for f in BAR_FIELDS]
    )
    long = wide.unpivot(ids, list(BAR_FIELDS), "field", "value").where(F.col("value").isNotNull())
    return long.select(
        "date",
        F.concat(F.col("symbol"), F.lit("_"), F.col("field")).alias("symbol"),
        "value",
        *keep,
    )


def _excluded(source: Column, exclude: Iterable[str]) -> Column:
    names = [s.strip().lower() for s in exclude]
    if not names:
        return F.lit(False)
    return F.coalesce(norm_source(source).isin(names), F.lit(False))


def unify_sources(
    single: DataFrame,
    bars: DataFrame,
    metrics: DataFrame,
    exclude: Iterable[str] = ("occ",),
    with_source: bool = False,
) -> DataFrame:
    """Bag union of every feed as non-null observations with a series name per row.

    ``single`` rows are named by ``series_id``, bars by :func:`bars_unpivot`,
    metric rows by :func:`series_key`.  Sources in ``exclude`` (compared
    trimmed and case-folded; bars count as ``yahoo``) are left out.  Rows with
    a null date or a null or NaN value are dropped; repeats stay.  With
    ``with_source`` a ``source`` column names the provider (trimmed,
    lower-cased; ``yahoo`` for bars).
    """
    exclude = list(exclude)
    src = [norm_source(F.col("source")).alias("source")] if with_source else []
    s = single.where(~_excluded(F.col("source"), exclude)).select(
        "date", F.col("series_id").alias("symbol"), "value", "batch_id", "landed_at", *src
    )
    parts = [s]
    if "yahoo" not in [e.strip().lower() for e in exclude]:
        b = bars_unpivot(bars, keep=("batch_id", "landed_at"))
        parts.append(b.withColumn("source", F.lit("yahoo")) if with_source else b)
    m = metrics.where(~_excluded(F.col("source"), exclude)).select(
        "date", series_key(F.col("symbol"), F.col("metric")).alias("symbol"), "value", "batch_id", "landed_at", *src
    )
    parts.append(m)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("date").isNotNull() & is_real(F.col("value")))


def first_landed(value: str = "value") -> Column:
    """Aggregate picking the value of the earliest landing: landed_at, then batch_id, then value."""
    return F.min(F.struct(F.col("landed_at"), F.col("batch_id"), F.col(value)))[value]


def dedup_observations(obs: DataFrame) -> DataFrame:
    """One value per ``(symbol, date)``: the earliest landed row wins, then lowest batch, then value."""
    return obs.repartition("symbol", "date").groupBy("symbol", "date").agg(first_landed().alias("value"))


def observation_dedup(obs: DataFrame) -> DataFrame:
    """:func:`dedup_observations` plus the number of rows and distinct values per pair."""
    return obs.groupBy("symbol", "date").agg(
        first_landed().alias("value"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_values"),
    )


def start_filter(obs: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Keep ``date >= start``; applied before any filling so older rows never anchor one."""
    return obs.where(F.col("date") >= F.lit(start).cast("date"))


def observations_in_scope(
    single: DataFrame,
    metrics: DataFrame,
    allow: Iterable[str] | None = None,
    deny: Iterable[str] = (),
    start: dt.date | str = DEFAULT_START,
    required: Sequence[str] = ("value",),
) -> DataFrame:
    """Single-value and metric rows selected by source allow / deny lists and start date.

    Sources compare trimmed and case-folded.  Rows with a null (or NaN) in any
    ``required`` column are dropped.  Repeats stay.
    """
    s = single.select("date", F.col("series_id").alias("symbol"), "value", "source")
    m = metrics.select("date", series_key(F.col("symbol"), F.col("metric")).alias("symbol"), "value", "source")
    rows = s.unionByName(m)
    src = norm_source(F.col("source"))
    cond = F.col("date") >= F.lit(start).cast("date")
    if allow is not None:
        cond = cond & F.coalesce(src.isin([a.strip().lower() for a in allow]), F.lit(False))
    deny = [d.strip().lower() for d in deny]
    if deny:
        cond = cond & ~F.coalesce(src.isin(deny), F.lit(False))
    for c in required:
        col = F.col(c)
        ok = col.isNotNull()
        if dict(rows.dtypes)[c] in ("double", "float"):
            ok = ok & ~F.isnan(col)
        cond = cond & ok
    return rows.where(cond)


def pivot_mean_long(obs: DataFrame, start: dt.date | str = DEFAULT_START) -> DataFrame:
    """Mean of all values per ``(symbol, date)`` from ``start`` on, in long form."""
    return start_filter(obs, start).groupBy("symbol", "date").agg(F.avg("value").alias("value"))


def _wide_month(symbols: Sequence[str]):
    """The values of one month as one row per date and one column per symbol."""
    names = pa.array(symbols, pa.string())

    def run(table: pa.Table) -> pa.Table:
        dates = table["date"].combine_chunks().dictionary_encode("encode")
        place, value = pc.index_in(table["symbol"], names), table["value"]
        known = pc.and_(place.is_valid(), value.is_valid()).to_numpy()
        at = dates.indices.to_numpy()[known], place.to_numpy()[known].astype(int)
        matrix = np.zeros((len(dates.dictionary), len(names)), order="F")
        missing = np.ones(matrix.shape, bool, order="F")
        matrix[at], missing[at] = value.to_numpy()[known], False
        columns = [pa.array(matrix[:, k], mask=missing[:, k]) for k in range(len(names))]
        return pa.Table.from_arrays([dates.dictionary, *columns], ["date", *symbols])

    return run


def to_wide(long: DataFrame, symbols: Sequence[str], agg: str = "first") -> DataFrame:
    """Long ``(symbol, date, value)`` to one row per date and one column per symbol.

    The column list is given explicitly, so no extra job has to discover it.
    ``agg`` is ``first`` (values are already unique per pair) or ``mean``.  A
    task lays out one month at a time: the plan holds the columns' names but no
    expression for each, so there may be tens of thousands.
    """
    if agg == "mean":
        long = long.groupBy("symbol", "date").agg(F.avg("value").alias("value"))
    schema = T.StructType([T.StructField("date", T.DateType()), *(T.StructField(s, T.DoubleType()) for s in symbols)])
    cells = long.select("date", "symbol", F.col("value").cast("double").alias("value"))
    return cells.groupBy(F.trunc("date", "month").alias("month")).applyInArrow(_wide_month(list(symbols)), schema)
