"""Date helpers as native column expressions.

Text dates are parsed against an explicit, extendable list of patterns tried
in order; anything else becomes null rather than being guessed at.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns tried in order for free-standing date text.
DATE_PATTERNS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss")

# Patterns used for catalog dates, in the order they are tried.
CATALOG_DATE_PATTERNS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy")

# Day zero of spreadsheet serial day numbers.
SERIAL_ORIGIN = dt.date(1899, 12, 30)


def parse_date(text: Column, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """First pattern that parses the trimmed text, truncated to a date; else null."""
    t = F.trim(text)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(p)) for p in patterns]).cast("date")


def serial_to_date(number: Column, origin: dt.date = SERIAL_ORIGIN) -> Column:
    """Spreadsheet serial day number (fraction ignored) to a date."""
    return F.date_add(F.lit(origin), F.floor(number).cast("int"))


def is_whole_number_text(text: Column) -> Column:
    """True when the trimmed text is an unsigned whole number, such as a day number."""
    return F.trim(text).rlike(r"^[0-9]+(\.0+)?$")


def parse_date_or_serial(text: Column, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """A date text by ``patterns``, or else a spreadsheet day number."""
    t = F.trim(text)
    serial = F.when(is_whole_number_text(t), serial_to_date(t.try_cast("double")))
    return F.coalesce(parse_date(t, patterns), serial)


def month_end(date: Column) -> Column:
    """Last day of the date's month."""
    return F.last_day(date)


def quarter_end(date: Column) -> Column:
    """Last day of the date's calendar quarter."""
    return F.last_day(F.make_date(F.year(date), F.quarter(date) * 3, F.lit(1)))


def add_business_days(start: Column, days: Column | int) -> Column:
    """Add ``days`` >= 0 weekdays (Monday to Friday, no holidays) to ``start``.

    A Saturday or Sunday start first rolls forward to the next Monday.
    """
    n = days if isinstance(days, Column) else F.lit(days)
    # dayofweek: 1 = Sunday .. 7 = Saturday; shift to Monday = 0 .. Sunday = 6.
    wd = (F.dayofweek(start) + 5) % 7
    rolled = F.when(wd == 5, F.date_add(start, 2)).when(wd == 6, F.date_add(start, 1)).otherwise(start)
    rwd = (F.dayofweek(rolled) + 5) % 7  # 0..4 after rolling
    weeks = F.floor((rwd + n) / 5)
    rest = (rwd + n) % 5
    offset = weeks * 7 + rest - rwd
    return F.date_add(rolled, offset.cast("int"))


def date_steps(start: Column, end: Column, step: str) -> Column:
    """Array of the dates in [start, end] that fall on ``step``.

    ``step`` is ``day`` (every day), ``month_end`` (last days of months) or
    ``year_end`` (31 December).  Null when either bound is null or end < start.
    """
    valid = start.isNotNull() & end.isNotNull() & (start <= end)
    if step == "day":
        seq = F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    elif step == "month_end":
        first = F.last_day(start)
        seq = F.filter(
            F.transform(
                F.sequence(F.lit(0), F.months_between(F.last_day(end), first).cast("int")),
                lambda k: F.last_day(F.add_months(F.trunc(start, "month"), k)),
            ),
            lambda d: d <= end,
        )
    elif step == "year_end":
        seq = F.filter(
            F.transform(
                F.sequence(F.year(start), F.year(end)),
                lambda y: F.make_date(y, F.lit(12), F.lit(31)),
            ),
            lambda d: d <= end,
        )
    else:
        raise ValueError(f"unknown step {step!r}; use day, month_end or year_end")
    return F.when(valid, seq)


def format_date(date: Column, pattern: str = "yyyy-MM-dd", missing: str | None = None) -> Column:
    """Render a date by pattern; null renders as ``missing`` when given."""
    out = F.date_format(date, pattern)
    return F.coalesce(out, F.lit(missing)) if missing is not None else out
