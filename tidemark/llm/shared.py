"""Helpers of the corpus operators: stored intermediate tables, bounded sieves, word counts."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: A term is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: UTF-8 bytes of terms as they are, of A-Z as a-z, and of all else as a blank.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_PIECE = 1 << 20

#: Rows a sieve can have, and so the most that is broadcast for one.
SLOTS = 1 << 18


def scratch_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables.

    It is the session's ``spark.checkpoint.dir``; only a session without one
    (a local run) gets a temporary folder of its own.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared scratch folder and return the written table.

    The lineage ends at the files, so a lost executor costs a re-read and not
    a re-run, and joins on the result can be split by Spark where a key is hot.
    """
    spark = df.sparkSession
    path = os.path.join(scratch_folder(spark), f"tidemark-{uuid.uuid4().hex}")
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give the system back what earlier work left unused in this Python process.

    Spark keeps its workers for later stages, and the C library keeps freed
    arrays of up to 32 MB for itself unless it is told to trim (GNU systems).
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts have about ``most`` bytes; a longer text comes alone.

    Arrow batches are bounded by rows, so whatever is computed for a whole batch
    would otherwise grow with the length of its texts.
    """
    for batch in batches:
        release_memory()
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        edges = [0, *(np.flatnonzero(np.diff(ends // most)) + 1), len(sizes)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a megabyte of text at a time."""
    folded, at = text.translate(_FOLD), 0
    while at < len(folded):
        end = folded.find(b" ", at + _PIECE)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


def _slot(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def sieve(keys_table: DataFrame, keys: list[str]) -> DataFrame:
    """The slots that the keys of ``keys_table`` fall into: at most ``SLOTS`` rows, whatever its size."""
    return F.broadcast(keys_table.select(_slot(keys).alias("_slot")).distinct())


def maybe_in(rows: DataFrame, slots: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key may be in the sieved table (``left_semi``) or surely is not (``left_anti``).

    No row moves.  A key that is there always passes; others pass by chance,
    so an exact step has to follow.
    """
    return rows.join(slots, _slot(keys) == slots["_slot"], how)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped``; only rows that may be there are shuffled."""
    slots = sieve(dropped, [key])
    suspects = maybe_in(docs, slots, [key])
    return maybe_in(docs, slots, [key], "left_anti").unionByName(suspects.join(dropped.select(key), key, "left_anti"))


def word_count(text: Column) -> Column:
    """Number of words in ``text``, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))
