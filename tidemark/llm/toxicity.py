"""Toxicity scores by weak supervision: voters, a label model over their votes, and a linear classifier."""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language_id import held_out
from tidemark.llm.shared import documents

#: Most labelled documents that are learned from: those whose ids hash lowest.
SAMPLE_DOCS = 6000
#: Least share of a voter's documents that is toxic, and documents that a feature has to occur in.
LEAST_PRECISION, LEAST_DOCS = 0.8, 5
#: Most lexicon voters, and most features of the classifier.
VOTERS, FEATURES = 400, 5000
#: Standard deviations by which a feature's toxic share has to differ from that of all documents.
LEAST_APART = 5
#: Pull of the classifier's weights towards 0.
L2 = 3e-5
#: Lengths of the word beginnings that count as entries of their own, written with a final ``*``.
STEMS = (4, 5, 6)
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

#: Plain insults in four languages.  Each is a voter wherever most of the documents that have it are toxic.
INSULTS = (
    "asshole bastard clown cretin disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic scum stupid trash worthless "
    "abschaum arschloch blöd dumm dummkopf idioten trottel versager widerlich "
    "abruti connard crétin débile imbécile minable ordure pauvre raté stupide "
    "asqueroso basura estúpido gilipollas idiota imbécil inútil payaso perdedor tonto"
).split()

_WORDS = re.compile(r"[^\W\d_]+")
#: Marks of a heated text: capitals throughout, runs of exclamation marks, masked swear words.
PATTERNS = {
    "<capitals>": re.compile(r"(?:\b[A-Z]{3,}\b\W+){6}"),
    "<exclaims>": re.compile(r"!{3}"),
    "<masked>": re.compile(r"\b[A-Za-z][*#@$%]{2,}[A-Za-z]*\b"),
}


def entries(text: str) -> set[str]:
    """The words, word beginnings and patterns that occur in ``text``."""
    found = {name for name, pattern in PATTERNS.items() if pattern.search(text)}
    for w in set(_WORDS.findall(text.lower())):
        found.add(w)
        found.update(f"{w[:n]}*" for n in STEMS if len(w) >= n)
    return found


def lexicon(docs: list[set[str]], toxic: np.ndarray) -> list[str]:
    """The voters: words, word beginnings and patterns that occur almost only in toxic documents.

    An entry needs so many toxic documents that chance would hardly produce one
    such entry among all those seen; known insults need one.  Copies must not add up to that, so
    documents whose three least word hashes agree count once.  Of the forms of one
    word, the one stays that finds most toxic documents and fewest others.
    """
    seen, bad, families = Counter(), Counter(), set()
    for found, label in zip(docs, toxic, strict=True):
        family = tuple(heapq.nsmallest(3, (zlib.crc32(e.encode()) for e in found if e[-1] != "*")))
        if (family, label) in families:
            continue
        families.add((family, label))
        seen.update(found)
        if label:
            bad.update(found)
    share = min(0.5, max(toxic.mean(), 1e-3))
    least = math.log(100 * (len(seen) + 1)) / math.log(1 / share)
    good = [e for e, n in bad.items() if (n >= least or e in INSULTS) and n / seen[e] >= LEAST_PRECISION]
    chosen: list[str] = []
    for e in sorted(good, key=lambda e: (4 * seen[e] - 5 * bad[e], len(e), e)):
        stem = e.rstrip("*")
        if len(chosen) < VOTERS and not any(stem.startswith(v.rstrip("*")) or v.startswith(stem) for v in chosen):
            chosen.append(e)
    return chosen


def label_model(votes: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each document is toxic, given which voters call it so (documents, voters).

    The class is hidden.  Expectation maximisation estimates from the votes
    alone how often each voter is right, and how strongly voters go together
    beyond what the classes explain; those share their evidence.  A document
    that no voter names gets what such documents deserve on average.
    """
    named = votes.any(axis=1)
    belief, floor = np.where(named, 0.95, 0.01), 3 / math.sqrt(len(votes))
    odds = lambda p: np.log(np.clip(p, 1e-3, 1 - 1e-3) / (1 - np.clip(p, 1e-3, 1 - 1e-3)))
    for _ in range(rounds):
        right = (belief @ votes) / votes.sum(axis=0)
        fires = np.stack([(b @ votes) / max(b.sum(), 1e-9) for b in (belief, 1 - belief)])
        left = votes - np.outer(belief, fires[0]) - np.outer(1 - belief, fires[1])
        spread = np.sqrt((left * left).sum(axis=0)) + 1e-9
        together = np.maximum(0, left.T @ left / np.outer(spread, spread) - floor).sum(axis=0)
        prior = odds(belief.mean())
        evidence = votes @ ((odds(right) - prior) / np.maximum(1, together))
        belief = np.where(named, 1 / (1 + np.exp(-np.clip(prior + evidence, -30, 30))), belief[~named].mean() if (~named).any() else 0)
    return belief


class ToxicityModel:
    """A linear classifier over entries; ``weights`` maps an entry to its weight."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        #: Words whose first letters are not among these have no weight in any form.
        self.heads = {e.rstrip("*")[: min(STEMS)] for e in weights}

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic; the whole text counts."""
        found = {name for name, pattern in PATTERNS.items() if name in self.weights and pattern.search(text)}
        for w in set(_WORDS.findall(text.lower())):
            if w[: min(STEMS)] in self.heads:
                found.add(w)
                found.update(f"{w[:n]}*" for n in STEMS if len(w) >= n)
        total = self.bias + sum(self.weights.get(e, 0.0) for e in sorted(found))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Find voters in labelled texts, model their votes, and train the classifier on the modelled labels."""
    docs = [entries(t) for t in texts]
    names = {e: k for k, e in enumerate(lexicon(docs, toxic))}
    votes = np.zeros((len(docs), len(names)))
    for k, found in enumerate(docs):
        votes[k, [names[e] for e in found & names.keys()]] = 1
    belief = label_model(votes) if names else np.zeros(len(docs))

    mass, seen = Counter(), Counter()
    for found, b in zip(docs, belief, strict=True):
        seen.update(found)
        if b > 0.01:
            for e in found:
                mass[e] += b
    share = min(max(belief.mean(), 1e-6), 1 - 1e-6)
    apart = {e: abs(mass[e] - n * share) / math.sqrt(n * share * (1 - share)) for e, n in seen.items() if n >= LEAST_DOCS}
    features = {e: k for k, e in enumerate(sorted((e for e, z in apart.items() if z >= LEAST_APART), key=lambda e: (-apart[e], e))[:FEATURES])}
    rows = np.asarray([k for k, f in enumerate(docs) for _ in f & features.keys()], int)
    cols = np.asarray([features[e] for f in docs for e in f & features.keys()], int)
    weights, bias = np.zeros(len(features)), 0.0
    mean, square = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, 301):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, weights[cols], len(docs)), -30, 30)))
        error = (guess - belief) / len(docs)
        grad = np.append(np.bincount(cols, error[rows], len(features)) + L2 * weights, error.sum())
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel({e: float(weights[k]) for e, k in features.items() if abs(weights[k]) > 0.01}, float(bias))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from at most ``SAMPLE_DOCS`` rows of ``labels (doc_id, toxic)`` and their texts; None without any."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values("doc_id")
    return fit(list(rows["text"]), rows["toxic"].to_numpy() > 0)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; a null text counts as empty.

    Without a model every score is 0.
    """

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") if model else 0.0 for t in text], dtype=float)

    return docs.select("doc_id", score("text").alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of three quarters of them."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    model = train(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
