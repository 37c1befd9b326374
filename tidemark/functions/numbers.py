"""Number parsing for raw text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, after thousands separators are removed.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """Text to double: trimmed, thousands separators removed; other text gives null."""
    t = F.regexp_replace(F.trim(text), ",", "")
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def clean_double(value: Column) -> Column:
    """NaN becomes null, so NaN never sorts above real numbers."""
    return F.when(~F.isnan(value), value)


def is_real(value: Column) -> Column:
    """Not null and not NaN."""
    return value.isNotNull() & ~F.isnan(value)
