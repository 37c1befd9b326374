"""Passages that repeat back to back: maximal periodic runs of words, found through names of power-of-two factors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many periods and this many words.
PERIODS, WORDS = 4, 6
#: Words and documents that are searched together; a longer document is searched by itself.
SLICE_WORDS = 400_000

COLLAPSED = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_PIECE = 1 << 20


def periodic_runs(words: np.ndarray, docs: np.ndarray, periods: int = PERIODS, shortest: int = WORDS) -> np.ndarray:
    """The maximal runs in ``words``, rows of ``(start, length, period)`` by start, then period.

    ``words`` are word numbers and ``docs`` the number of each word's document,
    which no run leaves.  A run is a stretch whose words are equal to those
    ``period`` places on, for the smallest such period, and that neither
    neighbour extends.

    Factors of 1, 2, 4, ... words get equal numbers where they are equal, each
    level from two numbers of the level below.  Where a factor comes again within
    its own length, two copies touch or overlap.  Such places in a row with one
    distance form a progression, and the distance is the period of the stretch
    that they cover.  Only factors that their document repeats reach the next level.
    """
    found = [np.empty((0, 3), np.int64)]
    at, keys, size = np.arange(len(words)), docs * (words.max(initial=0) + 1) + words, 1
    while len(at):
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        same, distance = keys[1:] == keys[:-1], np.diff(at)
        close = np.flatnonzero(same & (distance <= size))
        begin, period = at[close], distance[close]
        order = np.lexsort((begin, period))
        begin, period = begin[order], period[order]
        first = np.flatnonzero((np.diff(begin, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        last = np.append(first[1:], len(begin)) - 1
        if len(first):
            found.append(np.stack([begin[first], begin[last] - begin[first] + period[first] + size, period[first]], axis=1))
        repeated = np.append(same, False) | np.append(False, same)
        names = np.full(len(words), -1)
        names[at[repeated]] = np.cumsum(np.append(True, ~same))[repeated]
        at = np.flatnonzero((names[:-size] >= 0) & (names[size:] >= 0)) if size < len(words) else at[:0]
        keys = names[at] * (len(words) + 1) + names[at + size] if len(at) else keys[:0]
        size *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(shortest, periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _Slice:
    """Documents whose words are searched together."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.doc_ids: list[int | None] = []
        self.words: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, text: bytes) -> None:
        # bytes split at the same six characters as the words of this library
        parts, at = [np.empty(0, np.int64)], 0
        while at < len(text):
            end = min((k for k in (text.find(b" ", at + _PIECE), text.find(b"\n", at + _PIECE)) if k >= 0), default=len(text))
            words = text[at:end].split()
            parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            at = end
        self.doc_ids.append(doc_id)
        self.words.append(np.concatenate(parts))
        self.size += len(self.words[-1]) + 1

    def table(self) -> pa.RecordBatch:
        """Each document's runs, counted from its own first word, and its text without the repeats."""
        sizes = [len(w) for w in self.words]
        starts = np.cumsum([0, *sizes])
        words = np.concatenate(self.words)
        runs = periodic_runs(words, np.repeat(np.arange(len(sizes)), sizes))
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        names = list(self.numbers)
        texts = [b" ".join([names[w] for w in words[a:b][kept[a:b]]]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        owner = np.searchsorted(starts, runs[:, 0], "right") - 1
        fields = [pa.array(c) for c in (runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2])]
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN))
        )
        return pa.RecordBatch.from_arrays([pa.array(self.doc_ids, pa.int64()), listed, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = _Slice()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary()), strict=True):
            part.add(doc_id.as_py(), text.as_py() or b"")
            if part.size >= SLICE_WORDS:
                yield part.table()
                part = _Slice()
    if part.doc_ids:
        yield part.table()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text``: the periodic runs of each document, and its text with each run cut to one period.

    A run is a maximal stretch of at least six words that repeats its first
    ``period`` words four times or more; ``start`` counts words from 0.  A word
    goes if it lies beyond the first period of any run.  The others are joined
    by one blank.

    Null and empty texts have no run and an empty text; every row gives one row,
    repeated and unnamed ones too.  No text moves between tasks.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapsed, COLLAPSED)
