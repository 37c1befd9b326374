"""Near duplicates: one-permutation MinHash, banded buckets, stars and rare shingles for candidates, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import documents, maybe_in, sieve, stored, text_slices, without

#: Words of a shingle.
WORDS = 5
#: Least similarity of linked documents, in percent of the union.
PERCENT = 75
#: Bands of a signature and bins of a band.  Two sets at the least similarity share a band with probability 0.99993.
BANDS, BAND_BINS = 25, 4

_BINS = BANDS * BAND_BINS
_BLOCK = 1 << 20
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_BAND = _random.integers(1, 1 << 63, BAND_BINS, dtype=np.uint64) | np.uint64(1)
_EDGES = np.asarray([(i << 64) // _BINS for i in range(1, _BINS)], np.uint64)
#: For each bin, the order in which it borrows from other bins when it is empty.
_BORROW = np.argsort(np.argsort(_random.random((_BINS, _BINS)), axis=1), axis=1).astype(np.int16)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word, A-Z as a-z; ``starts`` are the words' first bytes."""
    out = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, "right")))
        low, high = starts[first], ends[last - 1]
        begin = starts[first:last] - low
        place = np.arange(high - low) - np.repeat(begin, np.diff(np.append(begin, high - low)))
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(place.max(), _STEP)]), dtype=np.uint64)
        out[first:last] = np.add.reduceat(_BYTE[data[low:high]] * powers[place], begin)
        first = last
    return _mixed(out)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for a null text or one without words.

    The work is on bytes: white space and A-Z are single bytes in UTF-8.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = ends[:-1][ends[:-1] < len(data)]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    words = _word_hashes(data, starts) if len(starts) else np.empty(0, np.uint64)
    spans = np.searchsorted(starts, ends)
    whole = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS if len(whole) else 0):
        whole += words[k : k + len(whole)] * _PLACE[k]
    whole = _mixed(whole)
    for a, b in zip(spans[:-1], spans[1:], strict=True):
        if b - a >= WORDS:
            yield np.unique(whole[a : b - WORDS + 1])
        elif b > a:
            yield _mixed((words[a:b] * _PLACE[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The band keys of a non-empty sorted shingle set.

    The hash range is cut into bins, and a bin's value is its least hash.  An
    empty bin takes the value of the first filled one in its own random order,
    so bins of small sets still agree as often as the sets do.
    """
    at = np.concatenate([[0], np.searchsorted(shingles, _EDGES), [len(shingles)]])
    filled = at[1:] > at[:-1]
    values = np.empty(_BINS, np.uint64)
    values[filled] = shingles[at[:-1][filled]]
    if not filled.all():
        donors = np.flatnonzero(filled)
        values[~filled] = values[donors[np.argmin(_BORROW[np.ix_(~filled, donors)], axis=1)]]
    rows = (_mixed(values).reshape(BANDS, BAND_BINS) * _BAND).sum(axis=1, dtype=np.uint64)
    return _mixed(rows + np.arange(BANDS, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sizes, left, right, bands = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            left.append(s.sum(dtype=np.uint64))
            right.append(_mixed(s + _STEP).sum(dtype=np.uint64))
            bands.append(band_keys(s).view(np.int64) if len(s) else np.empty(0, np.int64))
        offsets = np.cumsum([0, *map(len, bands)])
        values = pa.array(np.concatenate([np.empty(0, np.int64), *bands]), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.asarray(left, np.uint64).view(np.int64)),
                pa.array(np.asarray(right, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
            ],
            ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        found = [pa.array(s.view(np.int64)) for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough.

    Sets are made only for documents that a pair may name; each pair then moves
    one set to the other.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(maybe_in(docs, sieve(named, ["doc_id"]), ["doc_id"]).mapInArrow(_sets, "doc_id long, shingles array<long>"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .where(100 * common >= PERCENT * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node that it reaches.

    Labels fall to the least label next to them and then to that label's own
    label, so the number of rounds grows with the logarithm of a chain's length.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = stored(labels.join(near, "node").select("node", "component", F.least("component", "near").alias("near")))
        up = lower.select(F.col("node").alias("near"), F.col("near").alias("next"))
        moved = stored(lower.join(up, "near").select("node", F.least("near", "next").alias("new"), "component"))
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where("new <> component").isEmpty():
            return labels


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed (doc_id, component)`` after ``links (a, b)`` have joined some of its components."""
    ends = [placed.select(F.col("doc_id").alias(c), F.col("component").alias(f"of_{c}")) for c in ("a", "b")]
    between = links.join(ends[0], "a").join(ends[1], "b").where("of_a <> of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    above = components(between).select(F.col("node").alias("component"), F.col("component").alias("above"))
    return stored(placed.join(above, "component", "left").select("doc_id", F.coalesce("above", "component").alias("component")))


def _stars(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Members of a bucket with its centre, once per pair, if they are in two components and their sizes allow enough similarity."""
    return (
        members.join(centres, "bucket")
        .where("component <> centre_component")
        .where(100 * F.least("n_shingles", "centre_size") >= PERCENT * F.greatest("n_shingles", "centre_size"))
        .select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )


def _centres(members: DataFrame, *order) -> DataFrame:
    centre = F.struct(*order, F.col("doc_id").alias("centre"), F.col("n_shingles").alias("centre_size"), F.col("component").alias("centre_component"))
    return members.groupBy("bucket").agg(F.max(centre).alias("best")).select("bucket", "best.centre", "best.centre_size", "best.centre_component")


def _open(members: DataFrame, placed: DataFrame) -> DataFrame:
    """The members, with their component, of the buckets that hold several components."""
    now = members.drop("component").join(placed, "doc_id")
    split = now.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    return stored(now.join(split.select("bucket"), "bucket"))


def _rare_pairs(placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Every pair ``(a, b)`` of ``placed (doc_id, n_shingles, component)`` that may be similar enough and joins two components.

    All sets are put into one order: first the shingles that a single component
    has, then the others from rare to common.  What two sets share lies at or
    after their first common shingle, so that one comes early in both if they
    are similar.  A passage that many documents share comes last, and gives a
    pair only where it is long enough to make the two similar by itself.
    """
    sets = maybe_in(docs, sieve(placed, ["doc_id"]), ["doc_id"]).mapInArrow(_sets, "doc_id long, shingles array<long>")
    rows = stored(sets.join(placed, "doc_id").select("doc_id", "n_shingles", "component", F.explode("shingles").alias("shingle")))
    common = stored(
        rows.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("others"), F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least <> most")
        .drop("most")
    )
    ordered = (
        rows.join(common, "shingle")
        .groupBy("doc_id", "n_shingles", "component")
        .agg(F.sort_array(F.collect_list(F.struct("others", "shingle", "least"))).alias("last"))
        .select("doc_id", "n_shingles", "component", F.size("last").alias("n_last"), F.posexplode("last").alias("at", "entry"))
    )
    early = stored(
        ordered.withColumn("rest", F.col("n_last") - F.col("at"))
        .where(100 * F.col("rest") >= PERCENT * F.col("n_shingles"))
        .select("doc_id", "n_shingles", "component", "rest", "entry.shingle", "entry.least")
    )
    one = early.where("component <> least").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "n_shingles", "component", "rest")])
    other = early.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "n_shingles", "component", "rest")])
    most = F.least("rest_a", "rest_b")
    similar = 100 * most >= PERCENT * (F.col("n_shingles_a") + F.col("n_shingles_b") - most)
    met = one.join(other, (one["shingle"] == other["shingle"]) & (F.col("component_b") < F.col("component_a")) & similar)
    return met.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of distinct five-word shingles share at
    least 75% of their union; ``component_id`` is the smallest id reachable over
    links, and that document is kept.  A text with fewer words is one shingle.
    A null text, or one without words, has no shingle and no link.

    Documents with equal sets are one class from the start, whatever their
    number, and only its smallest id goes on.  Each bucket of each band gives
    one pair per member: the member and the bucket's centre, which is the
    document that shares most buckets with others.  Documents whose buckets still
    hold several components after that are joined on their rarest shingles, which
    misses no link between two components.  Every pair is confirmed on the whole
    sets.

    ``doc_id`` has to be unique; rows without one are linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"))
    prints = ["print_a", "print_b"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("doc_id")))
    buckets = signed.join(classes.select("doc_id"), "doc_id").select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = stored(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("others")).where("others > 1"))
    members = stored(buckets.join(shared, "bucket").withColumn("component", F.col("doc_id")))
    reach = stored(members.groupBy("doc_id").agg(F.sum("others").alias("reach")))
    pairs = stored(_stars(members, stored(_centres(members.join(reach, "doc_id"), "reach"))))
    placed = _merged(reach.select("doc_id", F.col("doc_id").alias("component")), _confirmed(pairs, docs))
    still_open = _open(members.drop("others"), placed)
    rest = stored(_rare_pairs(stored(still_open.select("doc_id", "n_shingles", "component").distinct()), docs))
    placed = _merged(placed, _confirmed(rest, docs))
    whole = stored(
        classes.join(placed, "doc_id", "left").select(*prints, F.coalesce("component", "doc_id").alias("component_id"))
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.drop("bands")
        .join(whole, prints, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of each group of near duplicates."""
    return without(docs, stored(near_duplicates(docs).where("not kept")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, folder))
