"""Series and column naming rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_key(symbol: Column, metric: Column) -> Column:
    """Series name of a metric row: the symbol when metric is 'value', else symbol_metric."""
    return F.when(metric == F.lit("value"), symbol).otherwise(F.concat(symbol, F.lit("_"), metric))


def norm_source(source: Column) -> Column:
    """Provider name compared case-insensitively: trimmed and lower-cased."""
    return F.lower(F.trim(source))


def joined_name(text: Column) -> Column:
    """Text as one word: trimmed; spaces and '-' become '_'; brackets are removed."""
    return F.regexp_replace(F.regexp_replace(F.trim(text), r"[ \-]", "_"), r"[\(\)\[\]\{\}]", "")


def clean_header(text: Column) -> Column:
    """Header text cleaned for use in a series name: :func:`joined_name` with '%' as 'pct'."""
    return F.regexp_replace(joined_name(text), "%", "pct")


def clean_name(name: str) -> str:
    """Python twin of :func:`clean_header` for schema-level renames."""
    t = name.strip()
    t = re.sub(r"[ \-]", "_", t)
    t = re.sub(r"[\(\)\[\]\{\}]", "", t)
    return t.replace("%", "pct")
