"""Data-quality reports: batch validation, load summaries, coverage and profiles.

Every report is a DataFrame built from aggregates, so it runs on the cluster
and its size grows with the number of sources, series or batches, never with
the number of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import norm_source

# Providers a landed batch may name (compared trimmed and lower-cased).
KNOWN_SOURCES = ("fred", "eia", "baker", "finra", "sp500", "usda", "occ")

BAR_MEASURES = ("open", "high", "low", "close", "volume")


ALL_CHECKS = ("empty", "unknown_source", "bad_date", "non_numeric")

# The load jobs reject a batch only when it is empty or has a row without a
# date; NaN values are dropped row by row instead.
LOAD_CHECKS = ("empty", "bad_date")


def validate_batches(rows: DataFrame, table: str, kind: str, checks: tuple[str, ...] = ALL_CHECKS) -> DataFrame:
    """One row per batch: ``table, batch_id, rows, null_values, passed, reason``.

    ``kind`` is ``single``, ``bars`` or ``metrics``.  The first failing check
    of ``checks`` gives the reason: ``empty``; ``unknown_source`` (not for
    bars, whose provider is fixed); ``bad_date`` for a null date;
    ``non_numeric`` for a NaN value (occ rows are not checked).  Null values
    alone pass and are counted in ``null_values``.
    """
    if kind == "bars":
        nulls = sum((F.col(m).isNull().cast("int") for m in BAR_MEASURES), F.lit(0))
        nan = F.lit(False)
        for m in BAR_MEASURES[:4]:
            nan = nan | F.coalesce(F.isnan(F.col(m)), F.lit(False))
        unknown = F.lit(False)
    else:
        src = norm_source(F.col("source"))
        nulls = F.col("value").isNull().cast("int")
        nan = F.coalesce(F.isnan(F.col("value")), F.lit(False))
        if kind == "metrics":
            nan = nan & ~F.coalesce(src == F.lit("occ"), F.lit(False))
        unknown = ~F.coalesce(src.isin(list(KNOWN_SOURCES)), F.lit(False))
    agg = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nulls).cast("long").alias("null_values"),
        F.max(unknown.cast("int")).alias("__unknown"),
        F.max(F.col("date").isNull().cast("int")).alias("__bad_date"),
        F.max(nan.cast("int")).alias("__nan"),
    )
    tests = {
        "empty": F.col("rows") == 0,
        "unknown_source": F.col("__unknown") == 1,
        "bad_date": F.col("__bad_date") == 1,
        "non_numeric": F.col("__nan") == 1,
    }
    reason = None
    for name in ALL_CHECKS:
        if name in checks:
            reason = F.when(tests[name], F.lit(name)) if reason is None else reason.when(tests[name], F.lit(name))
    reason = reason if reason is not None else F.lit(None).cast("string")
    return agg.select(
        F.lit(table).alias("table"),
        "batch_id",
        "rows",
        "null_values",
        reason.isNull().alias("passed"),
        reason.alias("reason"),
    )


def load_summary(staged: Mapping[str, tuple[DataFrame, str]], catalog: DataFrame) -> DataFrame:
    """Per source and in total: rows, identifiers, date bounds and catalog coverage.

    ``staged`` maps a table name to ``(rows, identifier column)``; rows carry
    a ``source`` column (already trimmed and lower-cased).  ``with_data``
    counts distinct catalog symbols of the source that occur in staging, under
    whatever source; ``without_data`` the rest.
    """
    parts = None
    for _, (rows, key) in staged.items():
        p = rows.select(F.col("source"), F.col(key).alias("identifier"), "date")
        parts = p if parts is None else parts.unionByName(p)
    per = parts.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("identifier").alias("identifiers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    ids = parts.select("identifier").where(F.col("identifier").isNotNull()).distinct()
    cat = catalog.select(F.coalesce(norm_source(F.col("source")), F.lit("")).alias("source"), F.col("symbol").alias("identifier")).where(
        F.col("identifier").isNotNull()
    ).distinct()
    cov = cat.join(ids.withColumn("__has", F.lit(1)), "identifier", "left").groupBy("source").agg(
        F.count_if(F.col("__has").isNotNull()).alias("with_data"),
        F.count_if(F.col("__has").isNull()).alias("without_data"),
    )
    rows = per.join(cov, "source", "left").select(
        "source", "rows", "identifiers", "first_date", "last_date",
        F.coalesce(F.col("with_data"), F.lit(0)).cast("long").alias("with_data"),
        F.coalesce(F.col("without_data"), F.lit(0)).cast("long").alias("without_data"),
    )
    total = rows.agg(
        F.lit("TOTAL").alias("source"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("identifiers").cast("long").alias("identifiers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("with_data").cast("long").alias("with_data"),
        F.sum("without_data").cast("long").alias("without_data"),
    )
    return rows.unionByName(total)


def month_range(start: Column, end: Column) -> Column:
    """Array of first days of months from ``start``'s month to ``end``'s month."""
    s, e = F.trunc(start, "month"), F.trunc(end, "month")
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH")))


def missing_months(metrics: DataFrame, as_of: dt.date | str, mode: str = "all", since: dt.date | str = dt.date(2008, 1, 1)) -> DataFrame:
    """``(source, month)`` for months in range with no row of the source.

    ``mode`` ``all`` spans ``since`` to the ``as_of`` month; ``recent`` the
    three months ending with the ``as_of`` month.  Any row dated in a month
    makes it present, whatever its value.
    """
    as_of_m = F.trunc(F.lit(as_of).cast("date"), "month")
    lo = F.trunc(F.lit(since).cast("date"), "month") if mode == "all" else F.add_months(as_of_m, -2)
    if mode not in ("all", "recent"):
        raise ValueError("mode is 'all' or 'recent'")
    src = metrics.select(norm_source(F.col("source")).alias("source"), "date")
    sources = src.select("source").distinct()
    present = src.where(F.col("date").isNotNull()).select("source", F.trunc("date", "month").alias("month")).distinct()
    expected = sources.select("source", F.explode(month_range(lo, as_of_m)).alias("month"))
    found = expected["source"].eqNullSafe(present["source"]) & (expected["month"] == present["month"])
    return expected.join(present, found, "left_anti")


def coverage_decision(metrics: DataFrame, as_of: dt.date | str, since: dt.date | str = dt.date(2008, 1, 1), max_missing: int = 3) -> DataFrame:
    """Expected, present and missing months per source, and whether to reload in full."""
    as_of_m = F.trunc(F.lit(as_of).cast("date"), "month")
    lo = F.trunc(F.lit(since).cast("date"), "month")
    expected = (F.months_between(as_of_m, lo).cast("long") + F.lit(1))
    src = metrics.select(norm_source(F.col("source")).alias("source"), "date")
    dated = src.groupBy("source").agg(F.count("date").alias("__dated"))
    miss = missing_months(metrics, as_of, "all", since).groupBy("source").agg(F.count(F.lit(1)).alias("__missing"))
    j = dated.join(miss, dated["source"].eqNullSafe(miss["source"]), "left").drop(miss["source"])
    missing = F.coalesce(F.col("__missing"), F.lit(0)).cast("long")
    return j.select(
        "source",
        expected.alias("expected"),
        (expected - missing).alias("present"),
        missing.alias("missing"),
        ((F.col("__dated") == 0) | (missing > max_missing)).alias("full_reload"),
    )


def frequency_profile(obs: DataFrame) -> DataFrame:
    """Per series: rows, distinct dates, repeats, median gap, inferred frequency and bounds.

    The median gap is the lower middle of the day gaps between consecutive
    distinct dates, found by adding up how often each gap occurs.  Repeats are
    dealt out by series and date and counted first, so no task holds more
    than its share of the dates, and a series is bounded by the calendar.
    """
    dates = obs.select("symbol", "date").repartition("symbol", "date").groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("n"))
    days = Window.partitionBy("symbol").orderBy("date")
    gaps = dates.withColumn("gap", F.datediff("date", F.lag("date").over(days))).groupBy("symbol", "gap").agg(
        F.sum("n").alias("n"), F.count("date").alias("days"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    known = F.when(F.col("gap").isNotNull(), F.col("days"))
    upto = F.sum(known).over(Window.partitionBy("symbol").orderBy("gap"))
    total = F.sum(known).over(Window.partitionBy("symbol"))
    per = gaps.withColumns({"upto": upto, "total": total}).groupBy("symbol").agg(
        F.sum("n").alias("n_rows"),
        F.sum("days").alias("n_dates"),
        F.min(F.when(F.col("upto") > F.floor((F.col("total") - 1) / 2), F.col("gap"))).alias("median_gap"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    g = F.col("median_gap")
    freq = (
        F.when(g <= 3, "daily").when(g <= 8, "weekly").when(g <= 31, "monthly").when(g <= 92, "quarterly").otherwise("annual")
    )
    return per.select(
        "symbol", "n_rows", "n_dates", (F.col("n_rows") - F.col("n_dates")).alias("repeated"), "median_gap",
        freq.alias("frequency"), "first_date", "last_date",
    )


def revision_report(single: DataFrame) -> DataFrame:
    """Pairs re-landed with a different value: first and last landed value and batch count.

    Rows are dealt out by the pair and reduced by batch where they arrive, so
    no task sorts a whole input split.
    """
    ok = single.where(F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    landed, key = F.struct("landed_at", "value"), ["series_id", "date"]
    batches = ok.select(*key, "batch_id", "landed_at", "value").repartition(*key).groupBy(*key, "batch_id").agg(
        F.min(landed).alias("first"), F.max(landed).alias("last"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    in_order = lambda end: F.struct(F.col(end)["landed_at"], "batch_id", F.col(end)["value"].alias("value"))
    agg = batches.groupBy(*key).agg(
        F.min(in_order("first"))["value"].alias("first_value"),
        F.max(in_order("last"))["value"].alias("last_value"),
        F.count("batch_id").alias("n_batches"),
        (F.min("low") < F.max("high")).alias("__revised"),
    )
    return agg.where("__revised").drop("__revised")


def null_profile(sparse: DataFrame, flags: Iterable[str], lo: Column, hi: Column) -> DataFrame:
    """Calendar days and null days per series before and after filling, from the sparse rows.

    A series spans every day of the calendar; its spine is null except on
    observed days, and its filled panel is null only before the first value
    of a forward-filled flag.  Counting from the sparse rows gives the same
    numbers without building the dense tables.
    """
    days = F.datediff(hi, lo) + F.lit(1)
    per = sparse.groupBy("symbol").agg(F.count(F.lit(1)).alias("__obs"), F.min("date").alias("__first"))
    flags = list(flags)
    is_flag = F.col("symbol").isin(flags) if flags else F.lit(False)
    return per.select(
        "symbol",
        days.cast("long").alias("days"),
        (days - F.col("__obs")).cast("long").alias("null_before"),
        F.when(is_flag, F.datediff(F.col("__first"), lo)).otherwise(F.lit(0)).cast("long").alias("null_after"),
    )
