"""Normalisers that turn a vendor-shaped feed frame into a landed feed table.

Each takes the frame of one download (or of many, with the identifier in a
column) and returns rows in the layout the load jobs expect:

* bars: ``(date, symbol, open, high, low, close, volume)``;
* single-value series: ``(date, series_id, value)``;
* energy series: the single-value layout, with the date and value columns
  found by name and type when they are not called ``date`` and ``value``.

They are plain projections and filters, so they run where the data sits and
never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.reshape import is_numeric, to_date_column

BAR_MEASURES = ("open", "high", "low", "close", "volume")

# Name fragments that mark the date column of an energy feed, in order of preference.
ENERGY_DATE_HINTS = ("date", "time", "period")


def _lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip().lower() for c in df.columns])


def normalise_bars(raw: DataFrame, symbol: str | None = None) -> DataFrame:
    """Price bars with lower-case measure names; rows whose five measures are all null are dropped.

    Column names are matched ignoring case and surrounding blanks, so
    ``Date/Open/High/Low/Close/Volume`` and their lower-case forms both work.
    ``symbol`` sets the symbol of a single-ticker frame; otherwise the frame
    must carry a ``symbol`` column.
    """
    df = _lower_names(raw)
    if symbol is not None:
        df = df.withColumn("symbol", F.lit(symbol))
    missing = [c for c in ("date", "symbol", *BAR_MEASURES) if c not in df.columns]
    if missing:
        raise ValueError(f"bar feed lacks columns {missing}")
    df = to_date_column(df, "date")
    out = df.select(
        "date",
        "symbol",
        *[F.col(m).cast("double").alias(m) for m in BAR_MEASURES[:-1]],
        F.col("volume").cast("long").alias("volume"),
    )
    return out.dropna(how="all", subset=list(BAR_MEASURES))


def normalise_series(
    raw: DataFrame,
    identifier_column: str = "series_id",
    identifier_value: str | None = None,
    date_column: str = "date",
    value_column: str = "value",
) -> DataFrame:
    """Dated values as ``(date, series_id, value)``; rows with a null value or date are dropped.

    ``identifier_value`` names the series of a one-series frame; otherwise
    ``identifier_column`` is read from the frame.
    """
    df = raw
    if identifier_value is not None:
        df = df.withColumn(identifier_column, F.lit(identifier_value))
    missing = [c for c in (date_column, identifier_column, value_column) if c not in df.columns]
    if missing:
        raise ValueError(f"series feed lacks columns {missing}")
    df = to_date_column(df, date_column)
    out = df.select(
        F.col(date_column).alias("date"),
        F.col(identifier_column).cast("string").alias("series_id"),
        F.col(value_column).cast("double").alias("value"),
    )
    return out.where(F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))


def energy_columns(schema: T.StructType) -> tuple[str, str]:
    """The (date, value) columns of a lower-cased energy frame.

    ``date`` and ``value`` win when present.  Otherwise the date column is the
    first whose name contains date, time or period, and the value column is
    the first numeric column other than the date, else the first other column.
    """
    names = [f.name for f in schema.fields]
    if "date" in names:
        date_col = "date"
    else:
        hits = [n for n in names if any(h in n for h in ENERGY_DATE_HINTS)]
        if not hits:
            raise ValueError(f"no date-like column among {names}")
        date_col = hits[0]
    if "value" in names:
        value_col = "value"
    else:
        others = [f for f in schema.fields if f.name != date_col]
        numeric = [f.name for f in others if is_numeric(f.dataType)]
        if numeric:
            value_col = numeric[0]
        elif others:
            value_col = others[0].name
        else:
            raise ValueError("no value column")
    return date_col, value_col


def normalise_energy(raw: DataFrame, series_id: str) -> DataFrame:
    """An energy download as ``(date, series_id, value)``, columns detected by :func:`energy_columns`."""
    df = _lower_names(raw)
    date_col, value_col = energy_columns(df.schema)
    df = df.withColumn(value_col, F.col(value_col).try_cast("double")) if value_col != date_col else df
    return normalise_series(df, "series_id", series_id, date_col, value_col)
