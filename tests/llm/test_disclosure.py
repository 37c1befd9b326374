"""Personal data: spans against the plain patterns, and terms that give entities away."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from tidemark.llm import disclosure

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    """The patterns as they are written, each match then checked by itself."""
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
            ok = [True, max(map(int, re.findall("[0-9]+", m[0]))) <= 255 if kind == 1 else True, 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15]
            if ok[kind]:
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize("alphabet", ["a@.b_", "1.250", "0123456789 -", "+1 (5).-", "a1@.-+ é"])
def test_spans_are_those_of_the_plain_patterns(alphabet):
    draw = random.Random(alphabet)
    texts = ["".join(draw.choices(alphabet, k=draw.randint(0, 60))) for _ in range(3000)]
    for text in texts:
        assert disclosure.entity_spans(text) == plain_spans(text), text


def test_long_runs_without_a_match():
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "1." * 10**5, "+" * 10**6, "a." * 10**5 + "@", "+1" + " " * 10**6, "a@" + "b" * 10**6):
        disclosure.entity_spans(text)


def test_terms_that_give_an_entity_away(spark):
    # made-up people, addresses and numbers
    draw = random.Random(2)
    plain = [f"common{k}" for k in range(40)]

    def filler(n):
        return " ".join(draw.choices(plain, k=n))

    texts = [f"{filler(12)} Zoltana writes from zoltana.q@mail.example.com {filler(12)} and zoltana signs" for _ in range(6)]
    texts += [f"{filler(12)} call Quentiro at +1 (555) 010-4477 today {filler(12)}"] * 9  # copies: one surrounding
    texts += [filler(30) + " writes from today call" for _ in range(60)]
    texts += [None, "", "Zoltana alone", "8.8.8.8 and 4111 1111 1111 1111", f"{'word ' * 60_000} a@b.example"]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(None, texts[0], None, None), (0, "other text", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, spans int").repartition(3)
    found = disclosure.sanitise(docs).collect()
    assert len(found) == len(rows)
    by_text = {(r.doc_id, r.text): r for r in found}
    for doc_id, text, *_ in rows:
        whole = text or ""
        entities = [(disclosure.KINDS[k], a, b) for a, b, k in plain_spans(whole)]
        hidden = [("term", *m.span()) for m in re.finditer("[Zz]oltana(?![.])", whole)] if "zoltana.q@" in whole else []
        spans = sorted([*entities, *hidden], key=lambda s: s[1])
        out, at = "", 0
        for kind, a, b in spans:
            out, at = out + whole[at:a] + ("" if kind == "term" else f"<{kind}>"), b
        row = by_text[doc_id, out + whole[at:]]
        assert [tuple(s) for s in row.spans] == spans
    assert disclosure.sanitise(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_and_digests_of_all_documents(spark, data_root, name):
    folder = os.path.join(data_root, name)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    found = disclosure.personal_data_job(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        spans = plain_spans(texts[r.doc_id] or "")
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for *_, k in spans) for kind in range(4))
        listed = ",".join(f"{disclosure.KINDS[k]}:{a}:{b}" for a, b, k in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("term:")) == listed
