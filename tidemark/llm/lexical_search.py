"""Ranked lexical search: a compressed block index of whole texts, searched with Block-Max MaxScore."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import LOWER, TERM, UPPER, documents, stored, term_lists

#: Documents that a search returns for each query.
BEST = 50
#: Postings of a block.
BLOCK = 128
#: Bytes of text after which a task closes a segment of the index.
SEGMENT_BYTES = 16 << 20
#: Query terms that are searched in one pass over the index; more queries take further passes.
PASS_TERMS = 200_000

#: One row per block of postings.  The row whose term is null holds a segment's document ids and lengths.
INDEX = "segment long, term string, postings long, occurrences long, first int, last int, most long, packed binary"

_WIDTHS = (np.uint8, np.uint16, np.uint32)

RANKING_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), postings AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY ALL),
whole AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
found AS (SELECT term, count(*) AS df FROM postings GROUP BY ALL),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN found USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), whole
    GROUP BY ALL
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 50
"""


class _Segment:
    """Postings of the documents that a task has read since its last segment."""

    def __init__(self) -> None:
        self.places: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.terms: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        found: Counter[bytes] = Counter()
        for terms in term_lists(text):
            found.update(terms)
        self.size += len(text)
        if found:
            self.doc_ids.append(doc_id)
            self.lengths.append(found.total())
            self.terms.append(np.fromiter(map(self.places.__getitem__, found), np.int64, len(found)))
            self.counts.append(np.fromiter(found.values(), np.int64, len(found)))

    def table(self, segment: int, block: int) -> pa.RecordBatch:
        """The segment's rows of the index, ``block`` postings a row.

        Documents are numbered from the shortest to the longest, so a block's
        first document and its greatest count bound all its scores closely.
        """
        lengths = np.asarray(self.lengths)
        by_length = np.argsort(lengths, kind="stable")
        number = np.empty(len(lengths), np.int64)
        number[by_length] = np.arange(len(lengths))
        terms, counts = np.concatenate(self.terms), np.concatenate(self.counts)
        docs = np.repeat(number, [len(t) for t in self.terms])
        order = np.argsort(terms * len(lengths) + docs)
        terms, counts, docs = terms[order], counts[order], docs[order]

        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        rank = np.arange(len(terms)) - np.repeat(starts, np.diff(np.append(starts, len(terms))))
        first = np.flatnonzero(rank % block == 0)
        end = np.append(first[1:], len(terms))
        gaps = np.diff(docs, prepend=0)
        gaps[first] = 0
        most = np.maximum.reduceat(counts, first)
        width = np.searchsorted([1 << 8, 1 << 16], np.maximum(most, np.maximum.reduceat(gaps, first)), "right")
        packed = [(gaps.astype(w).tobytes(), counts.astype(w).tobytes(), np.dtype(w).itemsize) for w in _WIDTHS]
        blocks = [g[a * s : b * s] + c[a * s : b * s] for a, b, (g, c, s) in zip(first, end, (packed[w] for w in width), strict=True)]

        names = [t.decode() for t in self.places]
        whole = np.asarray(self.doc_ids)[by_length].tobytes() + lengths[by_length].tobytes()
        columns = {
            "segment": np.full(len(first) + 1, segment),
            "term": [None, *(names[t] for t in terms[first])],
            "postings": np.append(len(lengths), end - first),
            "occurrences": np.append(lengths.sum(), np.add.reduceat(counts, first)),
            "first": np.append(0, docs[first]).astype(np.int32),
            "last": np.append(len(lengths) - 1, docs[end - 1]).astype(np.int32),
            "most": np.append(0, most),
            "packed": [whole, *blocks],
        }
        return pa.RecordBatch.from_pydict(columns)


def _indexed(segment_bytes: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        segment = _Segment()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary()), strict=True):
                segment.add(doc_id.as_py(), text.as_py())
                if segment.size >= segment_bytes:
                    if segment.doc_ids:
                        yield segment.table(next(numbers), block)
                    segment = _Segment()
        if segment.doc_ids:
            yield segment.table(next(numbers), block)

    return run


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES, block: int = BLOCK) -> DataFrame:
    """The block index of ``docs (doc_id, text)``, written once for any number of searches.

    Each task indexes its own documents in segments of about ``segment_bytes``, so
    no text moves.  A row is up to ``block`` postings of one term: document gaps
    and counts in the narrowest whole bytes that hold them.  Documents without an id, a text or a term are
    left out; rows with one id are documents of their own.
    """
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return stored(named.mapInArrow(_indexed(segment_bytes, block), INDEX), "zstd")


def _weightless(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """A term's part of a score before its weight: it grows with the count and falls with the document's length."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


class _Postings:
    """The wanted terms of one segment; a block is unpacked when a score needs it for the first time."""

    def __init__(self, table: pa.Table, n_docs: int, n_terms: int) -> None:
        rows = table.combine_chunks()
        self.packed, terms = rows.column("packed").chunk(0), rows.column("term").to_pylist()
        self.sizes, self.first, self.last, most = (rows.column(c).to_numpy() for c in ("postings", "first", "last", "most"))
        self.doc_ids, lengths = np.frombuffer(self.packed[0].as_py(), np.int64).reshape(2, -1)
        # lengths of a corpus too large for 64-bit products are multiplied as Python's own integers
        wide = 50 * int(lengths[-1]) * n_docs >= 1 << 63
        self.norms = (50 + 50 * lengths.astype(object if wide else np.int64) * n_docs // n_terms).astype(np.int64)
        self.bounds = _weightless(most, self.norms[self.first])
        starts = [k for k in range(1, len(terms)) if terms[k] != terms[k - 1]]
        self.lists = {terms[a]: (a, b) for a, b in zip(starts, [*starts[1:], len(terms)], strict=False)}
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.wholes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and weightless scores of block ``k``."""
        if k not in self.blocks:
            packed = self.packed[k].as_py()
            gaps, counts = np.frombuffer(packed, f"u{len(packed) // (2 * self.sizes[k])}").reshape(2, -1).astype(np.int64)
            docs = self.first[k] + np.cumsum(gaps)
            self.blocks[k] = docs, _weightless(counts, self.norms[docs])
        return self.blocks[k]

    def whole(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and weightless scores of the list that fills blocks ``a`` to ``b``."""
        if a not in self.wholes:
            docs, scores = zip(*map(self.block, range(a, b)), strict=True)
            self.wholes[a] = np.concatenate(docs), np.concatenate(scores)
        return self.wholes[a]


class _Best:
    """The best documents that one query has found so far."""

    def __init__(self, most: int) -> None:
        self.most, self.scores, self.doc_ids = most, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """The score that a further document must reach."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.append(self.scores, scores), np.append(self.doc_ids, doc_ids)
        order = np.lexsort((doc_ids, -scores))[: self.most]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def _search_segment(postings: _Postings, terms: list[tuple[str, int]], best: _Best) -> None:
    """Add to ``best`` what the segment has for one query.

    Lists are put in order of their greatest possible part of a score.  The
    first of them, as long as they cannot reach the least score together, are
    not essential: a document that has none of the other terms is never looked
    at.  Of the documents left, the greatest score in the block where each would
    lie decides whether a non-essential block is unpacked at all.
    """
    found = [(weight, *postings.lists[term]) for term, weight in terms if term in postings.lists]
    lists = sorted((weight * int(postings.bounds[a:b].max()), weight, a, b) for weight, a, b in found)
    reach = np.cumsum([0, *(bound for bound, *_ in lists)])
    least = best.least()
    essential = int(np.searchsorted(reach[1:], least))
    if essential == len(lists):
        return
    scores = np.zeros(len(postings.doc_ids), np.int64)
    for _, weight, a, b in lists[essential:]:
        docs, parts = postings.whole(a, b)
        scores[docs] += weight * parts
    left = np.flatnonzero(scores + reach[essential] >= least)
    for place in range(essential - 1, -1, -1):
        _, weight, a, b = lists[place]
        at = np.minimum(a + np.searchsorted(postings.last[a:b], left), b - 1)
        inside = (postings.first[at] <= left) & (left <= postings.last[at])
        hopeful = scores[left] + np.where(inside, weight * postings.bounds[at], 0) + reach[place] >= least
        left = left[hopeful]
        for k in np.unique(at[hopeful & inside]):
            docs, parts = postings.block(k)
            scores[docs] += weight * parts
    left = left[scores[left] >= least]
    best.add(scores[left], postings.doc_ids[left])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one segment after another."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if parts and b > a and parts[-1].column(0)[0].as_py() != ids[a]:
                yield pa.Table.from_batches(parts)
                parts = []
            if b > a:
                parts.append(batch.slice(a, b - a))
    if parts:
        yield pa.Table.from_batches(parts)


def _searched(queries: dict[int, list[tuple[str, int]]], n_docs: int, n_terms: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: _Best(most) for item in queries}
        for table in _segments(batches):
            postings = _Postings(table, n_docs, n_terms)
            for item, terms in queries.items():
                _search_segment(postings, terms, best[item])
        for item, found in best.items():
            yield pa.RecordBatch.from_pydict({"item_id": np.full(len(found.scores), item), "doc_id": found.doc_ids, "score": found.scores})

    return run


def _passes(asked: DataFrame, most_terms: int) -> Iterator[dict[int, list[tuple[str, int]]]]:
    """The queries in blocks of about ``most_terms`` terms."""
    block: dict[int, list[tuple[str, int]]] = {}
    size = 0
    for row in asked.toLocalIterator():
        block[row.item_id] = [(t.term, t.weight) for t in row.terms]
        size += len(row.terms)
        if size >= most_terms:
            yield block
            block, size = {}, 0
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame, most: int = BEST, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``most`` best documents of each query: ``item_id, rank, doc_id, score``.

    ``index`` comes from :func:`build_index`, ``queries`` has ``item_id, text``.
    With N documents of L terms, a term in df documents weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``; a document of n terms that has it tf
    times gets that weight times ``10^9 tf div (1000 tf + 20 (50 + 50 n N div L))``.
    Only scores above 0 count; equal ones are ranked by the smaller id.

    Segments are dealt to tasks, and each task carries a query's best documents
    from one segment to the next, so later segments are mostly skipped.  Queries
    go to the tasks in blocks of about ``pass_terms`` terms.  Null texts, texts without a term
    of the index and rows without an id find nothing; texts of one ``item_id``
    are one query.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.where("term is null").agg(F.sum("postings"), F.sum("occurrences")).first()
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    terms = queries.where("item_id is not null").select(F.col("item_id").cast("long"), F.explode(words).alias("term")).distinct()
    spread = index.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("postings").alias("df"))
    weight = F.floor(1000 * F.ln((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).alias("weight")
    asked = stored(terms.join(spread, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", weight)).alias("terms")))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _passes(asked, pass_terms):
        named = spark.createDataFrame([(t,) for t in {None, *(t for q in block.values() for t, _ in q)}], "wanted string")
        rows = index.join(F.broadcast(named), index["term"].eqNullSafe(named["wanted"]), "left_semi")
        dealt = rows.repartition("segment").sortWithinPartitions("segment", F.asc_nulls_first("term"), "first")
        found = found.union(dealt.mapInArrow(_searched(block, n_docs, n_terms, most), found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search(build_index(documents(spark, folder)), spark.read.parquet(os.path.join(folder, "benchmark.parquet")))
