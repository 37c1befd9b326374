"""Ranked search against the same ranking in SQL and against plain calculations."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from tidemark.llm import lexical_search


def ranking(docs, items, most=50):
    """All documents scored one by one."""
    fold = str.maketrans(lexical_search.UPPER, lexical_search.LOWER)
    counts = [(i, Counter(re.findall(lexical_search.TERM, (t or "").translate(fold)))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n, words = len(counts), sum(c.total() for _, c in counts)
    spread = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 50 + 50 * c.total() * n // words
            terms = [t for t in set(re.findall(lexical_search.TERM, (text or "").translate(fold))) if t in c]
            parts = [math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms]
            scores.append((-sum(parts), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)}
    return out


@pytest.mark.parametrize("segment", [900, 1 << 25])
def test_search_finds_what_scoring_every_document_finds(spark, segment):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "ÀB", "x_y", "a-b"]
    weights = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " .,- ", "W1 w1\x00W1", texts[0], texts[0], "w3 " * 70_000, "w59"]
    docs = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(None, "w59 w59", "clash", 1)]
    items = [(k, " ".join(draw.choices(words, k=6))) for k in range(12)] + [(50, None), (51, "?"), (52, "unknown"), (53, "w0 w1 W1 w59")]
    rows = spark.createDataFrame(docs, "doc_id long, text string, term string, segment int").repartition(3)
    queries = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    found = {tuple(r) for r in lexical_search.search(lexical_search.build_index(rows, segment, 4), queries, 7, 12).collect()}
    assert found == ranking([d[:2] for d in docs], items, 7)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), queries).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), queries.limit(0)).count() == 0


def test_search_equals_sql(spark, small):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(small, name)}.parquet')")
    found = {tuple(r) for r in lexical_search.ranked_documents_job(spark, small).collect()}
    assert found == set(con.execute(lexical_search.RANKING_SQL).fetchall())
    assert found
