"""Return and equity curves of one daily series, plus derived ratio and crossover series.

Each operator takes the dense daily panel (or any long ``(symbol, date,
value)`` frame), selects its series and works over windows partitioned by
``symbol``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.align import fill_both_directions
from tidemark.operators.features import interpolate_interior, with_moving_means

def _w():
    """Per-series window in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def _run():
    """Per-series running frame up to the current row."""
    return _w().rowsBetween(Window.unboundedPreceding, 0)


def with_period_return(df: DataFrame, out: str = "ret", value: str = "value") -> DataFrame:
    """Row-to-row simple return as a fraction; first row, nulls and zero bases give 0."""
    prev = F.lag(value, 1).over(_w())
    return df.withColumn(out, F.coalesce(F.try_divide(F.col(value), prev) - F.lit(1.0), F.lit(0.0)))


def with_compound_equity(df: DataFrame, ret: str = "ret", out: str = "equity") -> DataFrame:
    """Running product of ``1 + ret``."""
    return df.withColumn(out, F.product(F.lit(1.0) + F.col(ret)).over(_run()))


def with_simple_equity(df: DataFrame, rate: str = "value", days: int = 365, r: str = "r", out: str = "equity") -> DataFrame:
    """Cash accrual curve: ``r = rate / days`` (null as 0); ``1 + cumsum(r) - r_first``.

    The rate is taken as given and not divided by 100.
    """
    step = df.withColumn(r, F.coalesce(F.col(rate) / F.lit(float(days)), F.lit(0.0)))
    first = F.first(F.col(r)).over(_run())
    return step.withColumn(out, F.lit(1.0) + F.sum(F.col(r)).over(_run()) - first)


def series(panel: DataFrame, symbol: str) -> DataFrame:
    """Rows of one series."""
    return panel.where(F.col("symbol") == F.lit(symbol))


def period_return(panel: DataFrame, symbol: str = "^GSPC_close") -> DataFrame:
    """``(date, ret)`` for one series."""
    return with_period_return(series(panel, symbol)).select("date", "ret")


def compound_equity(panel: DataFrame, symbol: str = "^GSPC_close") -> DataFrame:
    """``(date, equity)``: the equity curve of holding one series."""
    return with_compound_equity(with_period_return(series(panel, symbol))).select("date", "equity")


def simple_equity(panel: DataFrame, symbol: str = "TB3MS") -> DataFrame:
    """``(date, r, equity)``: the cash equity curve of one rate series."""
    return with_simple_equity(series(panel, symbol)).select("date", "r", "equity")


def ratio_series(panel: DataFrame, numerator: str, denominator: str, name: str = "ratio") -> DataFrame:
    """``numerator / denominator`` per day as a long series named ``name``, null on zero.

    The two inputs meet through one join on date; each side is one series,
    bounded by the calendar.
    """
    num = series(panel, numerator).select("date", F.col("value").alias("__num"))
    den = series(panel, denominator).select("date", F.col("value").alias("__den"))
    both = num.join(den, "date")
    return both.select(F.lit(name).alias("symbol"), "date", F.try_divide(F.col("__num"), F.col("__den")).alias("value"))


def fill_ratio(df: DataFrame, value: str = "value") -> DataFrame:
    """Interior interpolation, then forward and backward fill."""
    return fill_both_directions(interpolate_interior(df, [value]), value)


def ratio_filled(panel: DataFrame, numerator: str = "^GSPC_close", denominator: str = "GDP") -> DataFrame:
    """``(date, ratio)``: one series divided by another, gaps filled in both directions."""
    return fill_ratio(ratio_series(panel, numerator, denominator)).select("date", F.col("value").alias("ratio"))


def crossover_signal(spread: Column) -> Column:
    """1 when ``spread`` is above zero, else 0; null without a spread."""
    return F.when(spread.isNotNull(), (spread > 0).cast("int"))


def ma_crossover(panel: DataFrame, symbol: str = "^GSPC_open") -> DataFrame:
    """``(date, norm, spread, signal)``: price against its 200-day mean and the 50/200 crossover."""
    mv = with_moving_means(series(panel, symbol), {"mva200": 200, "mva050": 50})
    spread = F.col("mva050") - F.col("mva200")
    return mv.select(
        "date",
        (F.lit(100.0) * F.try_divide(F.col("value"), F.col("mva200"))).alias("norm"),
        spread.alias("spread"),
        crossover_signal(spread).alias("signal"),
    )
