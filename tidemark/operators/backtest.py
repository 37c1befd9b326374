"""Backtests of trading rules on price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.observations import first_landed

#: Share of the long mean by which the short one has to exceed it, so that rounding gives no signal.
MARGIN = 1e-9


def closes(bars: DataFrame) -> DataFrame:
    """One positive close per symbol and date: the earliest landed, then of the lowest batch, then the lowest."""
    usable = bars.where(F.col("date").isNotNull() & (F.col("close") > 0) & ~F.isnan("close"))
    return usable.groupBy("symbol", "date").agg(first_landed("close").alias("close"))


def crossover_backtest(prices: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """How the crossover rule would have done on each symbol of ``prices (symbol, date, close)``.

    The signal is on at a date with ``long`` closes up to it if the mean of the
    last ``short`` exceeds that of the last ``long``.  From such a date to the next
    one the rule owns the symbol, else cash, which earns nothing.

    ``growth`` is what 1 has become at the end, ``hold_growth`` what holding the
    symbol would have made of it, ``entries`` how often the rule bought, and
    ``drawdown`` the largest fall of its worth from an earlier peak.  All steps
    share one sort of each symbol's dates; worth is summed as logarithms.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    known = F.count(F.lit(1)).over(so_far)
    means = [F.avg("close").over(by_date.rowsBetween(1 - n, 0)) for n in (short, long)]
    on = (known >= long) & (means[0] - means[1] > MARGIN * means[1])
    step = F.when(F.lag("on").over(by_date), F.ln(F.col("close") / F.lag("close").over(by_date))).otherwise(0.0)
    worth = (
        prices.withColumn("on", on)
        .withColumns({"bought": F.col("on") & ~F.coalesce(F.lag("on").over(by_date), F.lit(False)), "step": step})
        .withColumn("worth", F.sum("step").over(so_far))
        .withColumn("fall", 1 - F.exp(F.col("worth") - F.greatest(F.lit(0.0), F.max("worth").over(so_far))))
    )
    return worth.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("bought").alias("entries"),
        F.exp(F.sum("step")).alias("growth"),
        (F.max_by("close", "date") / F.min_by("close", "date")).alias("hold_growth"),
        F.max("fall").alias("drawdown"),
    )
