"""Generic reshaping of wide feed frames into the standard long layout.

A fetched or landed feed often arrives wide: one date column, an identifier
or two, and one column per measure.  These helpers are the building blocks
the feed normalisers chain: require and clean rows, coerce measures to
numbers, order, select and rename columns, detect date-like columns, and
melt to ``(date, symbol, metric, value)``.  All are ``DataFrame ->
DataFrame`` transforms over whole tables; the only driver-side work is on
column names, plus one single-row aggregate in :func:`detect_date_columns`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import parse_date_or_serial
from tidemark.functions.numbers import parse_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Name fragments that mark a column as date-like.
DATE_NAME_HINTS = ("date", "time", "year", "month")

# A numeric column whose every value lies in this range may hold spreadsheet day numbers or years.
DATE_NUMBER_RANGE = (1, 50000)


def _q(name: str) -> Column:
    """A column reference that takes ``name`` literally (dots and blanks included)."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` naming every column of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def clean_rows(df: DataFrame, required: Sequence[str] = (), drop_na: Sequence[str] | None = ("value",)) -> DataFrame:
    """Check ``required`` columns exist, then drop rows with a null in any ``drop_na`` column.

    A NaN in a floating column counts as null.
    """
    require_columns(df, [*required, *(drop_na or ())])
    if not drop_na:
        return df
    types = dict(df.dtypes)
    keep = [
        (F.col(c).isNotNull() & ~F.isnan(c)) if types[c] in ("double", "float") else F.col(c).isNotNull()
        for c in drop_na
    ]
    cond = keep[0]
    for k in keep[1:]:
        cond = cond & k
    return df.where(cond)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast ``columns`` (default: every text and numeric column) to double; bad text and NaN become null."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if columns is None:
        columns = [n for n, t in fields.items() if is_numeric(t) or isinstance(t, T.StringType)]
    out = {}
    for c in columns:
        raw = F.col(c)
        num = parse_number(raw) if isinstance(fields[c], T.StringType) else raw.cast("double")
        out[c] = F.when(~F.isnan(num), num)
    return df.withColumns(out)


def order_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Put the ``expected`` columns that exist first, in that order, and the rest after, as they were."""
    first = [c for c in expected if c in df.columns]
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


def drop_percentage_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name contains ``%``."""
    return df.drop(*[c for c in df.columns if "%" in c])


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df`` outside ``exclude``, in column order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if f.name not in skip and is_numeric(f.dataType)]


def clean_column_name(name: str) -> str:
    """Trim; spaces and ``-`` to ``_``; brackets removed; ``%`` to ``pct``."""
    out = name.strip().replace(" ", "_").replace("-", "_")
    out = re.sub(r"[()\[\]{}]", "", out)
    return out.replace("%", "pct")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_column_name`."""
    return df.toDF(*[clean_column_name(c) for c in df.columns])


def add_prefix(df: DataFrame, prefix: str, exclude: Iterable[str] = (), skip_prefixed: bool = False) -> DataFrame:
    """Prefix column names with ``prefix``, except ``exclude`` and, with ``skip_prefixed``, names already prefixed."""
    skip = set(exclude)

    def name(c: str) -> str:
        if c in skip or (skip_prefixed and c.startswith(prefix)):
            return c
        return prefix + c

    return df.toDF(*[name(c) for c in df.columns])


def detect_date_columns(df: DataFrame) -> list[str]:
    """Columns that look like dates.

    A column qualifies when its lower-cased name contains one of
    ``DATE_NAME_HINTS``, or when it is numeric and every non-null value lies
    in ``DATE_NUMBER_RANGE`` (spreadsheet day numbers, years).  The numeric
    test is one aggregate pass over the table.
    """
    by_name = [c for c in df.columns if any(h in c.lower() for h in DATE_NAME_HINTS)]
    candidates = [c for c in numeric_columns(df) if c not in by_name]
    by_range: set[str] = set()
    if candidates:
        lo, hi = DATE_NUMBER_RANGE
        aggs = [F.count_if(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))).alias(f"o{i}") for i, c in enumerate(candidates)]
        aggs += [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(candidates)]
        row = df.agg(*aggs).first()
        by_range = {c for i, c in enumerate(candidates) if row[f"o{i}"] == 0 and row[f"n{i}"] > 0}
    return [c for c in df.columns if c in by_name or c in by_range]


def melt(
    df: DataFrame,
    id_vars: Sequence[str],
    value_vars: Sequence[str] | None = None,
    var_name: str = "metric",
    value_name: str = "value",
    symbol_column: str | None = "symbol",
) -> DataFrame:
    """Wide to long with :meth:`DataFrame.unpivot`.

    ``value_vars`` defaults to every column outside ``id_vars``; values are
    cast to double so mixed numeric types can share one column.  When
    ``symbol_column`` is not among the identifiers, it is added and set to the
    variable name.
    """
    value_vars = list(value_vars) if value_vars is not None else [c for c in df.columns if c not in id_vars]
    cast = df.select(*[_q(c) for c in id_vars], *[_q(c).cast("double").alias(c) for c in value_vars])
    long = cast.unpivot([_q(c) for c in id_vars], [_q(c) for c in value_vars], var_name, value_name)
    if symbol_column and symbol_column not in id_vars:
        long = long.withColumn(symbol_column, F.col(var_name))
    return long


def to_date_column(df: DataFrame, column: str = "date") -> DataFrame:
    """Turn ``column`` into a date: text in the usual patterns, spreadsheet day numbers, or timestamps truncated."""
    dtype = dict(df.dtypes)[column]
    c = F.col(column)
    if dtype == "date":
        return df
    if dtype.startswith("timestamp"):
        return df.withColumn(column, F.to_date(c))
    return df.withColumn(column, parse_date_or_serial(c.cast("string")))


def standard_long(
    df: DataFrame,
    id_vars: Sequence[str],
    expected_order: Sequence[str] = ("date", "symbol", "metric", "value"),
    prefix: str | None = None,
    date_column: str = "date",
) -> DataFrame:
    """The standard chain: prefix measures, drop ``%`` columns, melt, order, convert dates, clean.

    Rows whose date cannot be read or whose value is null are dropped.
    """
    out = df
    if prefix:
        out = add_prefix(out, prefix, exclude=id_vars)
    out = drop_percentage_columns(out)
    out = melt(out, id_vars)
    out = order_columns(out, expected_order)
    if date_column in out.columns:
        out = to_date_column(out, date_column)
    return clean_rows(out, drop_na=[c for c in (date_column, "value") if c in out.columns])


def ordered(df: DataFrame, by: str = "date_symbol") -> DataFrame:
    """Sort for output: ``date``, ``date_symbol`` (date then symbol) or ``date_desc``."""
    keys: dict[str, list[Column]] = {
        "date": [F.col("date").asc()],
        "date_symbol": [F.col("date").asc(), F.col("symbol").asc()],
        "date_desc": [F.col("date").desc()],
    }
    return df.orderBy(*keys[by])


def concat_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of batches by column name; a column missing from a batch is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def metadata_union(original: DataFrame, extra: DataFrame, keep_all_columns: bool = True) -> DataFrame:
    """Append metadata rows with differing columns.

    With ``keep_all_columns`` the result has the columns of both (missing
    ones null); otherwise only the original columns are kept.
    """
    both = original.unionByName(extra, allowMissingColumns=True)
    return both if keep_all_columns else both.select(*original.columns)
