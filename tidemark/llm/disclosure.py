"""Personal data in texts: entities by their form, and the terms near them that give them away."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import LOWER, TERM, UPPER, documents, maybe_in, sieve, stored, term_lists, text_slices

#: Kinds of entities, in the order in which spans of one start are listed; ``term`` is a word that reveals an entity.
ENTITIES = ("email", "ip", "card", "phone")
KINDS = (*ENTITIES, "term")
#: Terms on each side of an entity that may give it away, and the characters in which they are looked for.
NEAR_TERMS, NEAR_CHARS = 10, 200
#: Different surroundings in which an entity and a term have to be seen together.  Copies of one text share theirs.
SURROUNDINGS = 3
#: Shares of an entity's information from which on a term is replaced by its general kind, and removed.
GENERALISE, REMOVE = 0.7, 0.9

#: Fewest characters of a term that may give an entity away.
TERM_CHARS = 3
#: Different terms that a task counts before it passes the counts on.
COUNTED_TERMS = 500_000

SANITISED = "doc_id long, spans array<struct<kind: string, start: long, end: long>>, text string"

_FOLD = str.maketrans(UPPER, LOWER)
_TERM = re.compile(f"{TERM[:-1]}{{{TERM_CHARS},}}")
# Patterns start only where a run of their first characters starts and never give characters back, so that
# a long run without a match costs one look.
_LOCAL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@)")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; one may start where the one before it ends."""
    done = 0
    for local in _LOCAL.finditer(text) if "@" in text else ():
        start, domain = max(local.start(), done), _DOMAIN.match(text, local.end())
        if domain and start < local.end():
            done = domain.end()
            yield start, done


def _is_card(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entity_spans(text: str) -> list[Span]:
    """``(start, end, kind number)`` of every email address, IP address, card and phone number, in order."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    spans += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(*m.span(), 2) for m in _CARD.finditer(text) if _is_card(_NO_DIGIT.sub("", m[0]))]
    spans += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _number(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def _near(text: str, start: int, end: int) -> list[str]:
    """The terms on both sides of a span; words cut off by the search range do not count."""
    low, high = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
    before = [m[0] for m in _TERM.finditer(text, low, start) if m.start() > low or low == 0]
    after = [m[0] for m in _TERM.finditer(text, end, high) if m.end() < high or high == len(text)]
    return [t.translate(_FOLD) for t in (*before[-NEAR_TERMS:], *after[:NEAR_TERMS])]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each entity of a document once with each term near it; the entity alone has a null term, a term near any entity a null entity."""
    for batch in text_slices(batches):
        rows = []
        for doc_id, text, digest in zip(*(batch.column(k) for k in range(3)), strict=True):
            whole, met = text.as_py() or "", {}
            for start, end, kind in entity_spans(whole):
                value = whole[start:end].translate(_FOLD) if kind == 0 else _NO_DIGIT.sub(" " if kind == 1 else "", whole[start:end])
                entity, terms = _number(f"{kind} {value}"), _near(whole, start, end)
                surroundings = _number(" ".join(terms))
                for pair in ((entity, None), *((e, t) for t in terms for e in (entity, None))):
                    met.setdefault(pair, surroundings)
            rows += [(doc_id.as_py(), digest.as_py(), entity, term, s) for (entity, term), s in met.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "digest", "entity", "term", "surroundings"])


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's documents each term is."""

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"term": pa.array(spread, pa.binary()).cast(pa.string()), "n": pa.array(spread.values(), pa.int64())})

    spread: Counter[bytes] = Counter()
    for batch in text_slices(batches, 0):
        for text in batch.column(0).cast(pa.large_binary()):
            spread.update(set().union(*term_lists(text.as_py() or b"")))
        if len(spread) >= COUNTED_TERMS:
            yield counted()
            spread.clear()
    yield counted()


def revealing_terms(docs: DataFrame, meetings: DataFrame, least: float = GENERALISE) -> DataFrame:
    """``entity, term, share``: the terms that give away at least the share ``least`` of an entity's information.

    With N documents, of which an entity is in n_e, a term in n_t and both are
    close in n, the entity holds ``ln(N / n_e)`` and the term reveals
    ``ln(n N / (n_e n_t))`` of it.  Pairs seen in fewer than three surroundings
    say nothing.  The documents with a term near any entity bound n_t from below,
    which settles common words before the whole texts are searched for the rest.
    """
    places = meetings.groupBy("entity", "term", "surroundings").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(places.groupBy("entity", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("places")))
    entities = counts.where("term is null").select("entity", F.col("n").alias("n_entity"))
    near = counts.where("entity is null").select("term", F.col("n").alias("n_near"))
    total = F.lit(docs.where("text is not null").count())

    def share(n_term: str) -> Column:
        revealed = F.ln(F.col("n") * total / (F.col("n_entity") * F.col(n_term)))
        return F.try_divide(revealed, F.ln(total / F.col("n_entity")))

    often = counts.where(F.col("entity").isNotNull() & F.col("term").isNotNull() & (F.col("places") >= SURROUNDINGS))
    pairs = stored(often.join(entities, "entity").join(near, "term").where(share("n_near") >= least))
    terms = pairs.select("term").distinct()
    counted = docs.select("text").mapInArrow(_spread, "term string, n long")
    spread = maybe_in(counted, sieve(terms, ["term"]), ["term"]).groupBy("term").agg(F.sum("n").alias("n_term"))
    return pairs.join(spread, "term").select("entity", "term", share("n_term").alias("share")).where(F.col("share") >= least)


def _general(word: str) -> str:
    """What kind of word it is, in place of the word."""
    return "<number>" if any(c.isdigit() for c in word) else "<name>" if word[0].isupper() else "<word>"


def _sanitised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in text_slices(batches):
        listed, texts = [], []
        for text, terms in zip(batch.column(1), batch.column(2), strict=True):
            whole, shares = text.as_py() or "", {t["term"]: t["share"] for t in terms.as_py() or ()}
            spans = entity_spans(whole)
            if shares:
                covered = bytearray(len(whole))
                for a, b, _ in spans:
                    covered[a:b] = b"x" * (b - a)
                words = (m.span() for m in _TERM.finditer(whole) if m[0].translate(_FOLD) in shares)
                spans = sorted([*spans, *((a, b, 4) for a, b in words if not any(covered[a:b]))], key=lambda s: (s[0], s[2]))
            parts, at = [], 0
            for a, b, kind in spans:
                if a >= at:
                    word = whole[a:b]
                    removed = kind == 4 and shares[word.translate(_FOLD)] >= REMOVE
                    parts += [whole[at:a], "" if removed else _general(word) if kind == 4 else f"<{KINDS[kind]}>"]
                at = max(at, b)
            listed.append([(KINDS[kind], a, b) for a, b, kind in spans])
            texts.append("".join([*parts, whole[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(listed, kind_type), pa.array(texts, pa.string())], ["doc_id", "spans", "text"])


def sanitise(docs: DataFrame) -> DataFrame:
    """``doc_id, spans, text``: personal data of each document, and its text without them.

    Email addresses, IP addresses, card and phone numbers are found by their form
    and replaced by their kind.  The corpus tells which terms near an entity give
    it away (:func:`revealing_terms`), such as the name of an address's owner.
    In the documents where a term stands near that entity, all its occurrences
    are spans of kind ``term``: from a share of 0.7 on they are replaced by a
    general word, from 0.9 on removed.  Spans count characters; ``end`` is
    exclusive.

    Null texts are empty; every row gives one row, repeated and unnamed ones too.
    Texts move only if they may hold a revealing term.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("digest"))
    meetings = stored(rows.mapInArrow(_meetings, "doc_id long, digest long, entity long, term string, surroundings long"))
    revealing = stored(revealing_terms(rows, meetings))
    keys = ["entity", "term"]
    known = maybe_in(meetings, sieve(revealing, keys), keys).join(revealing, keys)
    terms = F.collect_list(F.struct("term", "share")).alias("terms")
    flagged = stored(
        known.groupBy(F.col("doc_id").alias("of"), F.col("digest").alias("having"), "term").agg(F.max("share").alias("share")).groupBy("of", "having").agg(terms)
    )
    slots = sieve(flagged.withColumnRenamed("having", "digest"), ["digest"])
    same = rows["doc_id"].eqNullSafe(flagged["of"]) & (rows["digest"] == flagged["having"])
    changed = maybe_in(rows, slots, ["digest"]).join(flagged, same, "left").select("doc_id", "text", "terms")
    others = maybe_in(rows, slots, ["digest"], "left_anti").select("doc_id", "text", F.lit(None).cast(flagged.schema["terms"].dataType).alias("terms"))
    return others.union(changed).mapInArrow(_sanitised, SANITISED)


def listed_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: counts by kind, a digest of the entities' spans, and all spans."""
    found = sanitise(documents(spark, folder))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ENTITIES]
    entities = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed_spans(entities), 256).alias("base_sha256"), listed_spans(F.col("spans")).alias("spans"))
