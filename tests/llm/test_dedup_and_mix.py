"""Deduplication, mixing and packing against plain calculations on small tables."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tidemark.llm import exact_dedup, near_dedup, packing, source_mix

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: equal and near copies, null, empty, blank, short and very long texts."""
    draw = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    base = [draw.choices(words, k=60) for _ in range(12)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "x" * 50_000, " ".join(draw.choices(words, k=9000)), "a  b\n c <|endoftext|> é", "one <|endoftext|> two", "x<|endoftext|>y z <|endoftext|>", "<|endoftext|> <|endoftext|><|end"]
    for b in base:
        texts += [" ".join(b)] * draw.randint(1, 4)
        for changed in (1, 2, 3, 9):
            near = list(b)
            for at in draw.sample(range(60), changed):
                near[at] = "changed"
            texts.append(" ".join(near))
    draw.shuffle(texts)
    return [(k, t, None, draw.choice([None, "a", "b", "b", "b"]), None, "clash", 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    expected = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == expected
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())


def _shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(found[i].n_shingles == len(s) and found[i].kept == (component[i] == i) for i, s in sets.items())


def test_near_pairs_among_documents_that_share_a_passage(spark):
    draw = random.Random(8)
    word = lambda: f"w{draw.randrange(10**9)}"
    passage = [word() for _ in range(400)]
    texts = []
    for _ in range(200):
        both = [word() for _ in range(26)]
        texts += [" ".join([*passage, *both, *(word() for _ in range(54))]) for _ in range(2)]
    sets = [_shingles(t) for t in texts]
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert similar == {(k, k + 1) for k in range(0, len(texts), 2)}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()} == {k: k - k % 2 for k in range(len(texts))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(5, 40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in near_dedup.components(links).collect()} == dict.fromkeys(range(5, 41), 5) | {100: 100, 101: 100}


def _targets(sizes, weights):
    """Share by weight, cap, and share the excess again until nothing is above its cap."""
    target, free, rest = {}, dict(weights), float(sum(sizes.values()))
    while free:
        level = rest / sum(free.values())
        over = [s for s, w in free.items() if level * w > 3 * sizes[s]]
        if not over:
            return target | {s: level * w for s, w in free.items()}
        for s in over:
            target[s] = 3.0 * sizes[s]
            rest -= target[s]
            del free[s]
    return target


def test_targets_share_the_excess_again(spark):
    sizes = {"a": 10, "b": 4000, "c": 900, "d": 2, "é": 700, None: 50}
    weights = dict(zip(["a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1], strict=True))
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_mix.source_targets(table).collect()}
    assert found == pytest.approx(_targets(sizes, weights))


def test_mix_meets_its_targets(spark):
    draw = random.Random(5)
    rows = [(k, " ".join(["w"] * draw.randint(1, 40)), draw.choice("aaaaaabc")) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = defaultdict(int), {}
    first = source_mix.mix_sources(docs).collect()
    for r in first:
        assert r.size == len(rows[r.doc_id][1].split()) and 0 <= r.taken <= 3 * r.size
        taken[rows[r.doc_id][2]] += r.taken
        target[rows[r.doc_id][2]] = r.target
    assert taken == pytest.approx(target, rel=0.02)
    assert sorted(first) == sorted(source_mix.mix_sources(docs.repartition(5)).collect())
    assert source_mix.mixed_documents(docs).count() == sum(r.copies for r in first)


def test_packed_pieces_give_the_documents_back(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 128, 4).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append((p.start, p.length, bytes(p.ids)))
        windows[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(ids for _, _, ids in sorted(whole[doc_id])) == b"".join(i.to_bytes(4, "little") for i in ids)
    fill = []
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        fill.append(end)
    assert max(fill) == 128 and sum(f < 128 for f in fill) <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for table in (exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), source_mix.mix_sources(none), packing.pack_documents(none, ranks)):
        assert table.count() == 0


def test_digest_of_the_job(spark, small):
    row = exact_dedup.exact_duplicates_job(spark, small).orderBy("doc_id").first()
    text = spark.read.parquet(os.path.join(small, "documents.parquet")).where(f"doc_id = {row.doc_id}").first().text
    assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_job_keeps_rows_without_an_id_and_repeated_ids(spark, workdir):
    rows = [(None, "a"), (5, "a"), (7, "b"), (7, "c"), (None, "d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(workdir, "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(None, 5, 2, True, sha("a")), (5, 5, 2, True, sha("a")), (7, 7, 1, True, sha("b")), (7, 7, 1, True, sha("c")), (None, None, 1, True, sha("d"))]
    assert sorted(map(tuple, exact_dedup.exact_duplicates_job(spark, workdir).collect()), key=str) == sorted(expected, key=str)


def test_dropping_copies_loses_no_text(spark):
    rows = [(1, "a"), (2, "a"), (1, "only"), (7, "b"), (7, "b"), (7, "c"), (None, "d"), (None, "d"), (None, "a"), (None, None), (3, "")]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(2, "a"), (1, "only"), (7, "b"), (7, "c"), (None, "d"), (3, "")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)


def test_mix_takes_rows_without_an_id_and_repeated_ids_one_by_one(spark):
    rows = [(None if k % 3 else 5, f"w{k} " * (1 + k % 7), "a" if k % 2 else "b", k) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        assert tuple(r) == rows[r.copies]
        words[r.source] += len(r.text.split())
    sizes = {s: sum(len(t.split()) for _, t, source, _ in rows if source == s) for s in "ab"}
    assert words == pytest.approx(_targets(sizes, {"a": 5, "b": 2}), rel=0.03)
