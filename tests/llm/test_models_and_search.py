"""URL filters, chat formatting, search, licences and the two text classifiers."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_id, licences, reply_trees, threshold_search, toxicity, url_filters


def test_rules_and_parts_of_urls(spark):
    # made-up addresses
    cases = [
        ("https://A.Example.ORG/es/1?x=/y", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/17#t", "example.org", "/en/17", "example.org/en/1", "block"),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://notexample.org", "notexample.org", "", None, None),
        ("x://b.com/fr/?", "b.com", "/fr/", "com/fr/", "allow"),
        ("x://b.com/de/a\nb", "b.com", "/de/a\nb", "com/de/", "block"),
        ("no scheme.org/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(k, c[0], 0.0) for k, c in enumerate(cases)], "page_id long, url string, entropy double")
    found = {r.page_id: r for r in url_filters.judge_urls(pages).collect()}
    assert len(found) == len(cases)
    for k, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == verdict if verdict else found[k].verdict in ("allow", "block")
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_what_the_words_of_urls_show(spark):
    draw = random.Random(1)
    rows = [(f"http://h{k}.net/{'9-' * draw.randint(8, 20) if k % 2 else 'news/today'}", bool(k % 2)) for k in range(400)]
    urls = spark.createDataFrame(rows, "url string, blocked boolean")
    urls = urls.withColumn("host", url_filters.host_of(F.col("url"))).withColumn("path", url_filters.path_of(F.col("url")))
    model, suffixes, unseen = url_filters.train(urls.where("host < 'h3'"))
    judged = model.transform(url_filters._vectors(url_filters.lexical_features(urls.where("host >= 'h3'"), suffixes, unseen)))
    assert judged.where("cast(blocked as double) <> prediction").count() == 0


def test_escaping_is_reversible(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\|im_end|>", "<|im_start|>user\n", "a < b [x] \\", "$1 \\1", "", "é\n\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, held, back in rows.select("text", reply_trees.escape(F.col("text")), reply_trees.unescape(reply_trees.escape(F.col("text")))).collect():
        assert back == text
        assert not any(c in held for c in ("</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>"))


def test_best_branch_of_each_tree(spark):
    # made-up chat: two branches under one question, a reply to a missing message, two messages in a loop
    rows = [
        (1, 1, None, "user", "q", 0.0),
        (1, 2, 1, "assistant", "bad", 0.1),
        (1, 3, 1, "assistant", "good <|im_end|>", 0.9),
        (1, 4, 3, "user", None, 0.9),
        (1, 4, 3, "user", None, 0.9),
        (2, 7, 99, None, "alone", None),
        (3, 1, 2, "user", "x", 1.0),
        (3, 2, 1, "user", "y", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    best = {r.tree_id: r for r in reply_trees.format_trees(messages).withColumn("turns", reply_trees.read_turns(F.col("formatted"))).withColumn("learned", reply_trees.read_learned(F.col("formatted"), F.col("loss_spans"))).collect()}
    assert [tuple(t) for t in best[1].turns] == [("user", "q"), ("assistant", "good <|im_end|>"), ("user", "")]
    assert best[1].learned == ["good <|im_end|>"]
    assert [tuple(t) for t in best[2].turns] == [("", "alone")]
    assert 3 not in best
    both = reply_trees.format_trees(messages, branches=5).where("tree_id = 1").orderBy("branch").collect()
    assert [r.leaf_id for r in both] == [4, 2]
    assert reply_trees.format_trees(messages.limit(0)).count() == 0


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [[float(x) for x in draw.normal(size=6)] for _ in range(150)]
    vectors[7:12] = [vectors[0]] * 5
    vectors[20], vectors[21], vectors[22], vectors[23], vectors[24] = None, [1.0, None], [math.nan] * 6, [0.0] * 6, []
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int")
    whole = {r.vec_id: r.parts + [0] * (6 - len(r.parts)) for r in threshold_search.integer_vectors(table).collect()}
    assert whole.keys() == set(range(150)) - {20, 21, 22}
    assert whole[0] == [math.floor(1024 * float(np.float32(x))) for x in vectors[0]]
    found = threshold_search.top_neighbours(table.where("vec_id % 10 in (0, 3)"), table, 4).collect()
    for q in {r.query_id for r in found}:
        best = sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        assert sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == q) == [(k + 1, *b) for k, b in enumerate(best)]
    assert len(found) == 4 * 29
    assert threshold_search.top_neighbours(table, table.where("vec_id < 3"), 4).where("query_id = 1").count() == 2
    assert threshold_search.top_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_large_components_keep_their_order(spark):
    vectors = [[40000.0, 1.0], [50000.0, 0.0], [2e6, 2.0], [1e6, -1e6], [-2e6, 0.5]]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(None, [9e9, 9e9])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = threshold_search.top_neighbours(table, table, 3).collect()
    whole = [[math.floor(1024 * x) for x in v] for v in vectors]
    for q, query in enumerate(whole):
        best = sorted((-sum(a * b for a, b in zip(query, v, strict=True)), k) for k, v in enumerate(whole) if k != q)[:3]
        ours = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        assert ours == [(n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert len(found) == 15


def test_licences(spark):
    mit = licences.Path(licences.__file__).parent.joinpath("licences", "MIT.txt").read_text()
    rows = [
        (1, mit.replace("<year> <copyright holders>", "1999 Somebody").upper().replace("SUBLICENSE", "sub-licence")),
        (2, mit + "and more"),
        (3, "Prose.\n  Released under the MIT Licence\nMore prose.\nReleased under the MIT License."),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("licence", F.lit("clash"))
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, [])}


def test_full_texts_and_headers_of_common_licences(spark):
    # made-up owners and file headers
    full = {p.stem: p.read_text() for p in licences.Path(licences.__file__).parent.joinpath("licences").glob("*.txt")}
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n"
    cases = [(text, name, None) for name, text in full.items()] + [
        (full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 Somebody"), "Apache-2.0", None),
        (full["Apache-2.0"].split("   END OF TERMS")[0], "Apache-2.0", None),
        ("BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\nAll rights reserved.\n" + full["BSD-3-Clause"].split("\n", 1)[1].replace("the copyright holder nor", "Some Body nor"), "BSD-3-Clause", None),
        (gnu.format("", 3) + "x = 1", None, ["GPL-3.0"]),
        (gnu.format("Lesser ", 2.1) + "x = 1", None, ["LGPL-2.1"]),
        ('/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance with the License.\n */', None, ["Apache-2.0"]),
        ("// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR MIT\nint x;", None, ["GPL-2.0", "MIT"]),
        ("<!-- SPDX-License-Identifier: BSD-3-Clause -->", None, ["BSD-3-Clause"]),
        ("The general public may license this.", None, []),
    ]
    docs = spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Apache-2.0", "BSD-3-Clause"} <= full.keys()
    assert [found[k].licence for k in range(len(cases))] == [c[1] for c in cases]
    assert [found[k].notices for k, c in enumerate(cases) if c[2] is not None] == [c[2] for c in cases if c[2] is not None]


def test_network_gradients():
    network, draw = language_id.ByteNetwork(["a", "b"]), np.random.default_rng(1)
    for k, w in network.weights.items():
        network.weights[k] = draw.normal(0, 0.3, w.shape).astype(np.float32)
    data, labels, real = draw.integers(0, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1]), np.ones((6, 5), np.float32)
    real[4:, 0] = 0
    loss = lambda: -(np.log(network.probabilities(data)[:, labels, range(5)]) * real).sum() / real.sum()
    grads = network.gradients(data, real, labels)
    for k, w in network.weights.items():
        at = (3, data[2, 3]) if k.startswith("byte") else (1, 0)
        w[at] += 0.01
        high = loss()
        w[at] -= 0.02
        assert (high - loss()) / 0.02 == pytest.approx(grads[k][at], abs=2e-4)
        w[at] += 0.01


@pytest.fixture(scope="module")
def tenth(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, tenth):
    found = language_id.languages_job(spark, tenth)
    right = found.join(spark.read.parquet(os.path.join(tenth, "documents.parquet")).select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert right.where("lang = lang_pred").count() >= 0.97 * right.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    network = language_id.ByteNetwork(["a"])
    assert {tuple(r) for r in language_id.predict_languages(odd, network).collect()} == {(k, "und", 0.0) for k in (1, 2, 3)}
    assert language_id.train(odd.withColumn("lang", F.lit("a"))) is None


def test_toxicity_of_unseen_texts(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(500)]
    make = lambda bad: " ".join([*draw.choices(words, k=30), *(draw.sample(["zorkel", "idiot", "zorkels", "moron"], 2) if bad else [])])
    texts, labels = [], []
    for k in range(600):
        labels.append(k % 8 == 0)
        texts.append(make(labels[-1]))
    model = toxicity.fit(texts, np.asarray(labels))
    assert all(model.score(make(True)) >= toxicity.THRESHOLD for _ in range(50))
    assert all(model.score(make(False)) < toxicity.THRESHOLD for _ in range(50))
    odd = spark.createDataFrame([(1, None), (2, "An IDIOT, and a moron"), (3, "")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()] == [0, 1, 0]
    assert toxicity.score_toxicity(odd, None).where("score <> 0").count() == 0
