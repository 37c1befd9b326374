"""Packing tokenized documents into training sequences with a bounded number of open windows."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import documents, release_memory, stored

#: Tokens of a sequence.
SEQUENCE_TOKENS = 2048
#: Windows that a partition keeps open.
OPEN_WINDOWS = 32
#: Strings that the vocabulary knows as one token, wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Id put after each document.
END_ID = 1
#: Input partitions whose leftover windows one task merges.
MERGED_PARTITIONS = 64
#: Words whose ids a Python process remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 150_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    ``path`` is a rank file: a token in base64 and its id on each line.  The
    split never joins characters across a single blank between two words, so a
    text whose blanks all stand alone is the sum of its words, and words are
    looked up.  Any other text is encoded as a whole.  The string of a special
    token in a text becomes that token, as in the vocabulary's own library.
    """

    def __init__(self, path: str) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self.ranks.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        first, *rest = text.split(" ")
        unknown = {w for w in rest if w not in self.words}
        if not first or first[-1].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in unknown):
            return self._encode(text)
        if len(self.words) + len(unknown) > REMEMBERED_WORDS:
            self.words.clear()
            unknown = set(rest)
        self.words.update((w, self._encode(f" {w}")) for w in unknown)
        return self._encode(first) + b"".join(map(self.words.__getitem__, rest))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This Python process's encoder for the vocabulary file at ``path``."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


class Windows:
    """Open windows of one partition; ``closed`` collects the pieces of finished ones."""

    def __init__(self, size: int, most: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, most, first_id
        self.open: dict[int, tuple[int, list[tuple]]] = {}
        self.closed: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes, start: int, doc_tokens: int) -> None:
        """Place the ids, best fit first.

        Where no open window has room and no more may be opened, the head of the
        piece fills the fullest window up, which is then finished.
        """
        left = len(ids) // 4
        at = 0
        while left:
            take = min(left, self.size)
            fits = [(self.size - used, w) for w, (used, _) in self.open.items() if self.size - used >= take]
            if fits:
                window = min(fits)[1]
            elif take == self.size or len(self.open) < self.most:
                window, self.next_id = self.next_id, self.next_id + 1
                self.open[window] = (0, [])
            else:
                window = max(self.open, key=lambda w: self.open[w][0])
                take = self.size - self.open[window][0]
            used, pieces = self.open[window]
            pieces.append((doc_id, start + at, take, ids[4 * at : 4 * (at + take)], doc_tokens, window, used))
            self.open[window] = (used + take, pieces)
            if used + take == self.size:
                self.closed += self.open.pop(window)[1]
            at, left = at + take, left - take

    def leftovers(self) -> list[tuple]:
        """Pieces of the windows that are still open."""
        return [p for _, pieces in self.open.values() for p in pieces]


def _table(pieces: list[tuple], **more: pa.Array) -> pa.RecordBatch:
    names = [x.split()[0] for x in PIECES.split(", ")]
    columns = list(zip(*pieces, strict=True)) or [[]] * len(names)
    arrays = [pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES, strict=True)]
    return pa.RecordBatch.from_arrays([*arrays, *more.values()], [*names, *more])


def _pack_partition(path: str, size: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        part = TaskContext.get().partitionId()
        windows, coder, end = Windows(size, most, part << 32), encoder(path), array("I", [END_ID]).tobytes()

        def flush(pieces: list[tuple], is_open: bool) -> pa.RecordBatch:
            n = len(pieces)
            return _table(pieces, part=pa.array([part] * n, pa.int64()), is_open=pa.array([is_open] * n, pa.bool_()))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = coder.encode(text.as_py() or "") + end
                windows.add(doc_id.as_py(), ids, 0, len(ids) // 4)
                if len(windows.closed) >= 2000:
                    yield flush(windows.closed, False)
                    windows.closed = []
        yield flush(windows.closed, False)
        yield flush(windows.leftovers(), True)

    return run


def _merge_group(size: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        windows = Windows(size, 1, ((1 << 30) + key[0].as_py()) << 32)
        for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            windows.add(row["doc_id"], row["ids"], row["start"], row["doc_tokens"])
        kept = windows.closed + windows.leftovers()
        # a piece that was cut starts at its own place, not at the start of the piece it came from
        return pa.Table.from_batches([_table(kept)])

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids, by the rank file ``tokenizer``, and an
    end id.  Each partition packs its documents as they come and keeps
    ``open_windows`` windows open.  What is still open at its end is merged with
    the leftovers of up to 63 other partitions, so that only one window of such
    a group stays partly filled.  ``ids`` holds little-endian unsigned 32-bit
    ids.  Sequence ids are unique, not consecutive.

    Null and empty texts are the end id alone; documents longer than a sequence
    are cut; repeated rows are packed once each; no documents give no rows.
    Other columns are not read.
    """
    packed = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _pack_partition(tokenizer, sequence_tokens, open_windows), f"{PIECES}, part long, is_open boolean"
        ),
        "zstd",
    )
    names = [x.split()[0] for x in PIECES.split(", ")]
    merged = (
        packed.where("is_open")
        .select(*names, F.floor(F.col("part") / MERGED_PARTITIONS).alias("group"))
        .groupBy("group")
        .applyInArrow(_merge_group(sequence_tokens), PIECES)
    )
    return packed.where("not is_open").select(*names).unionByName(merged)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, with a checksum of each piece's ids.  The vocabulary lies in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(documents(spark, folder), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
