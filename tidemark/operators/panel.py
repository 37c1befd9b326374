"""The daily panel: staged observations to one gap-filled long table.

Order of work (each step is one lazy plan; Catalyst fuses the narrow ones):

1. union the feeds and drop null values (:func:`unify_sources`);
2. drop rows before the start date, so they never anchor a fill;
3. reduce duplicates to one value per ``(symbol, date)``;
4. take the calendar from the earliest to the latest remaining date over all series;
5. forward-fill the flag series, linearly fill every other one.

Interpolation, back-filling and centred smoothing use later values, so panel
values are not point-in-time safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from tidemark.operators import align
from tidemark.operators.align import expand_calendar, method_by_symbol
from tidemark.operators.observations import DEFAULT_START, dedup_observations, pivot_mean_long, start_filter, unify_sources

FLAG_SYMBOLS = ("USREC",)


def panel_observations(
    single: DataFrame,
    bars: DataFrame,
    metrics: DataFrame,
    start: dt.date | str = DEFAULT_START,
    exclude: Iterable[str] = ("occ",),
    duplicates: str = "first",
) -> DataFrame:
    """Unique ``(symbol, date, value)`` observations from ``start`` on.

    Of a day's repeated observations the ``first`` landed counts, or their ``mean``.
    """
    obs = unify_sources(single, bars, metrics, exclude=exclude)
    if duplicates == "mean":
        return pivot_mean_long(obs, start)
    if duplicates != "first":
        raise ValueError(f"duplicates must be 'first' or 'mean', not {duplicates!r}")
    return dedup_observations(start_filter(obs, start))


def panel_calendar(
    single: DataFrame,
    bars: DataFrame,
    metrics: DataFrame,
    start: dt.date | str = DEFAULT_START,
    exclude: Iterable[str] = ("occ",),
) -> tuple[Column, Column]:
    """First and last date of :func:`panel_observations`, read from the feeds without reducing duplicates."""
    return align.calendar_bounds(start_filter(unify_sources(single, bars, metrics, exclude=exclude), start))


def daily_spine(sparse: DataFrame, bounds: tuple[Column, Column] | None = None) -> DataFrame:
    """Every symbol on every calendar day between the global bounds, unfilled."""
    return expand_calendar(sparse, "spine", bounds)


def daily_panel_from(sparse: DataFrame, flags: Iterable[str] = FLAG_SYMBOLS, bounds: tuple[Column, Column] | None = None) -> DataFrame:
    """Gap-filled daily panel from unique observations; ``flags`` are forward-filled."""
    return expand_calendar(sparse, method_by_symbol(flags, "linear"), bounds)


def daily_panel(
    single: DataFrame,
    bars: DataFrame,
    metrics: DataFrame,
    start: dt.date | str = DEFAULT_START,
    flags: Iterable[str] = FLAG_SYMBOLS,
    exclude: Iterable[str] = ("occ",),
    duplicates: str = "first",
) -> DataFrame:
    """Staged feeds to the filled daily long panel ``(symbol, date, value)``."""
    sparse = panel_observations(single, bars, metrics, start, exclude, duplicates)
    return daily_panel_from(sparse, flags, panel_calendar(single, bars, metrics, start, exclude))


def observed_panel(
    single: DataFrame,
    bars: DataFrame,
    metrics: DataFrame,
    start: dt.date | str = DEFAULT_START,
    flags: Iterable[str] = FLAG_SYMBOLS,
    exclude: Iterable[str] = ("occ",),
    duplicates: str = "first",
) -> DataFrame:
    """:func:`daily_panel` kept as observations, for steps that take a whole series at a time."""
    sparse = panel_observations(single, bars, metrics, start, exclude, duplicates)
    return align.observed_panel(sparse, method_by_symbol(flags, "linear"), panel_calendar(single, bars, metrics, start, exclude))
