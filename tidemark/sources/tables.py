"""Landed and staged tables: schemas and readers.

Every landed table is one Parquet dataset under a folder, named after the
table.  Readers select columns by name, so a file whose columns come in a
different order is still read correctly, and Catalyst prunes unused columns
and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SINGLE_OBS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

BAR_OBS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

METRIC_OBS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

SHEET_CELLS = T.StructType([
    T.StructField("doc", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

SERIES_CATALOG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("label_y", T.StringType()),
    T.StructField("expense_ratio", T.DoubleType()),
    T.StructField("series_start", T.StringType()),
    T.StructField("series_end", T.StringType()),
])

FEED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("content", T.StringType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

PANEL_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("parts", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("observations", T.ArrayType(T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]))),
])

SERIES_FORMULAS = T.StructType([
    T.StructField("formula_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("expression", T.StringType()),
    T.StructField("unit", T.StringType()),
])

SCHEMAS = {
    "single_obs": SINGLE_OBS,
    "bar_obs": BAR_OBS,
    "metric_obs": METRIC_OBS,
    "sheet_cells": SHEET_CELLS,
    "feed_pages": FEED_PAGES,
    "series_catalog": SERIES_CATALOG,
    "feed_files": FEED_FILES,
    "workbook_files": WORKBOOK_FILES,
    "panel_files": PANEL_FILES,
    "landing_files": LANDING_FILES,
    "series_formulas": SERIES_FORMULAS,
}

# Staging tables hold what the ingest jobs accepted; the columns a load writes.
STAGED_SINGLE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])
STAGED_BARS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
STAGED_METRICS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared columns.

    Columns are selected and cast by name, so the physical column order of the
    files never matters.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """True when table ``name`` can be read from ``folder``."""
    try:
        spark.read.parquet(table_path(folder, name)).schema
        return True
    except Exception as exc:  # the analyzer raises when the path is missing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


class Landed:
    """The landed tables of one folder, read lazily and once per name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def scan(spark: SparkSession, folder: str, name: str, filters: dict | None = None) -> DataFrame:
    """Landed table ``name`` with ANDed equality ``filters`` (column -> value) sitting on the scan.

    The predicates are plain comparisons on the declared columns, so the
    Parquet reader receives them as pushed filters.
    """
    df = read_table(spark, folder, name)
    for col, value in (filters or {}).items():
        df = df.where(F.col(col).isNull() if value is None else F.col(col) == F.lit(value))
    return df


def source_filter(df: DataFrame, allow=None, deny=None, column: str = "source") -> DataFrame:
    """Keep rows whose ``column`` is in ``allow`` and not in ``deny``, both compared ignoring case and blanks."""
    src = F.lower(F.trim(F.col(column)))
    if allow:
        df = df.where(src.isin([a.strip().lower() for a in allow]))
    if deny:
        df = df.where(~src.isin([d.strip().lower() for d in deny]) | F.col(column).isNull())
    return df
