"""tidemark: a Spark-native engine for economic and market time series.

Landed feeds (single-value series, price bars, file and page metrics, workbook
cells, stored web pages and a series catalog) are normalised into typed
staging tables, loaded incrementally by per-series high-water marks, aligned
on one daily calendar, combined by cross-series formulas and turned into a
long feature store with growth rates, moving means, Savitzky-Golay trends,
return curves and recession labels.

Everything is a ``DataFrame -> DataFrame`` transformation around one long
``(symbol, date, value)`` table partitioned by ``symbol``, so work grows with
the number of series and every per-series step is bounded by the calendar.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
