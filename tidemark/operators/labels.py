"""Recession episodes and the labels of their run-up.

The flag series (``USREC``, 0/1, forward-filled on the daily calendar) is one
partition of at most one row per day.  Episode windows are generated as days
(``explode(sequence)``) rather than range-joined against the calendar, so
overlapping windows merge by a distinct and no pair of rows is formed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.savgol import SavgolSpec, savgol_columns

FLAG = "USREC"

def _w():
    """Per-series window in date order."""
    return Window.partitionBy("symbol").orderBy("date")


class MissingFlagError(ValueError):
    """The flag series the labels are built from is absent."""


def flag_series(panel: DataFrame, flag: str = FLAG) -> DataFrame:
    """The flag's rows of the daily panel; raises when the flag series is absent."""
    rows = panel.where(F.col("symbol") == F.lit(flag))
    if rows.isEmpty():
        raise MissingFlagError(f"flag series {flag!r} is missing")
    return rows


def episodes(flag_rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``(start, end, init_start, init_end)``: one row per episode start.

    A start is a day at 1 after a day at 0, an end a day at 0 after a day at
    1.  An episode under way on the first day (or an end before any start) is
    ignored; an open episode ends at ``as_of``.  With ``M`` the first day of the
    start's month, the lead window runs from ``M - 12 months`` to ``M - 1 month``.
    """
    prev = F.lag("value").over(_w())
    marked = flag_rows.select(
        "symbol",
        "date",
        F.when((F.col("value") == 1) & (prev == 0), F.lit("start"))
        .when((F.col("value") == 0) & (prev == 1), F.lit("end"))
        .alias("kind"),
    ).where(F.col("kind").isNotNull())
    nxt = F.lead(F.struct("kind", "date")).over(_w())
    pairs = marked.withColumn("__next", nxt).where(F.col("kind") == "start")
    end = F.when(F.col("__next.kind") == "end", F.col("__next.date")).otherwise(F.lit(as_of).cast("date"))
    month = F.trunc("date", "month")
    return pairs.select(
        F.col("date").alias("start"),
        end.alias("end"),
        F.add_months(month, -12).alias("init_start"),
        F.add_months(month, -1).alias("init_end"),
    )


def lead_window_label(flag_rows: DataFrame, eps: DataFrame) -> DataFrame:
    """``(date, RecInit)``: 1 strictly inside any lead window, else 0, per calendar day."""
    inside = (
        eps.where(F.date_add("init_start", 1) <= F.date_sub("init_end", 1))
        .select(F.explode(F.sequence(F.date_add("init_start", 1), F.date_sub("init_end", 1))).alias("date"))
        .distinct()
        .withColumn("__in", F.lit(1))
    )
    days = flag_rows.select("symbol", "date", F.col("value").alias("USREC"))
    labelled = days.join(inside, "date", "left")
    return labelled.select("symbol", "date", "USREC", F.coalesce(F.col("__in"), F.lit(0)).cast("int").alias("RecInit"))


def with_run_counter(labelled: DataFrame, label: str = "RecInit", out: str = "run_day") -> DataFrame:
    """Number each day within a run of ones (1, 2, ...); 0 elsewhere."""
    run = _w().rowsBetween(Window.unboundedPreceding, 0)
    grp = F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).over(run)
    staged = labelled.withColumn("__grp", grp)
    w = Window.partitionBy("symbol", "__grp").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return staged.withColumn(out, F.when(F.col(label) == 1, F.sum(F.col(label)).over(w)).otherwise(0).cast("int")).drop("__grp")


def jitter(seed: int, amplitude: float = 0.01) -> "F.Column":
    """Deterministic uniform noise in [-amplitude, amplitude] keyed by date and seed."""
    h = F.abs(F.xxhash64(F.col("date"), F.lit(seed))) % F.lit(2_000_001)
    return (h.cast("double") / F.lit(1_000_000.0) - F.lit(1.0)) * F.lit(amplitude)


def recession_labels(flag_rows: DataFrame, as_of: dt.date | str, seed: int = 0, window: int = 201) -> DataFrame:
    """``(date, USREC, RecInit, RecInit_Smooth)`` per calendar day.

    ``RecInit_Smooth`` smooths the run counter with a centred cubic filter,
    clips it below at 0, divides by its maximum and adds seeded jitter of at
    most 0.01.  Without any episode start both labels are 0.
    """
    eps = episodes(flag_rows, as_of)
    counted = with_run_counter(lead_window_label(flag_rows, eps))
    smooth = savgol_columns(counted.select("symbol", "date", F.col("run_day").cast("double").alias("value")), [SavgolSpec("__sm", window, 0)])
    joined = counted.join(smooth, ["symbol", "date"])
    clipped = F.greatest(F.col("__sm"), F.lit(0.0))
    peak = F.max(clipped).over(Window.partitionBy("symbol"))
    any_start = F.max(F.col("RecInit")).over(Window.partitionBy("symbol")) > 0
    soft = F.when(any_start, F.try_divide(clipped, peak) + jitter(seed)).otherwise(F.lit(0.0))
    return joined.select("date", "USREC", "RecInit", soft.alias("RecInit_Smooth"))
