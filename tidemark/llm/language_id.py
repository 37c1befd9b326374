"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import documents

#: Bytes of a window; the network starts afresh in each.
WINDOW = 64
#: Hidden units of each direction.
HIDDEN = 8
#: Most training documents of a language, and characters of the excerpts that each gives.
SAMPLE_DOCS, EXCERPT, EXCERPTS = 400, 200, 3
#: Training steps, windows of a step, and step size.
STEPS, BATCH, RATE = 260, 256, 0.02
#: Answer for texts without a letter.
UNDETERMINED = "und"
#: Least pooled probability of a document that the corpus keeps.  Four equal languages would each get 0.25.
LEAST_SCORE = 0.3

_GROUP = 2048


class ByteNetwork:
    """Weights of both directions and of the label layer; arrays are laid out (units, windows)."""

    def __init__(self, languages: list[str], seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"label": np.zeros((len(languages), 2 * HIDDEN), np.float32), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("ahead", "back"):
            self.weights[f"byte_{way}"] = draw.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
            self.weights[f"state_{way}"] = draw.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def _read(self, data: np.ndarray, way: str, out: np.ndarray, keep: list | None = None) -> None:
        """Fill ``out`` (steps, units, windows) with the states over ``data`` (steps, windows), read ahead or back.

        Rows of the weights are update, reset and new state.  The first two
        pass ``tanh``, scaled to a gate between 0 and 1.  Arrays are reused from
        step to step; ``keep`` gets copies of what training needs.
        """
        table, inner, h = self.weights[f"byte_{way}"], self.weights[f"state_{way}"], HIDDEN
        state = np.zeros((h, data.shape[1]), np.float32)
        seen, past = np.empty((2, 3 * h, data.shape[1]), np.float32)
        gates, new, inner_new = seen[: 2 * h], seen[2 * h :], past[2 * h :]
        for t in range(len(data)) if way == "ahead" else reversed(range(len(data))):
            table.take(data[t], axis=1, out=seen, mode="clip")
            np.matmul(inner, state, out=past)
            gates += past[: 2 * h]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            if keep is not None:
                keep.append([t, state, gates.copy(), inner_new.copy()])
            inner_new *= gates[h:]
            new += inner_new
            np.tanh(new, out=new)
            if keep is not None:
                keep[-1].append(new.copy())
            np.subtract(state, new, out=out[t])
            state = out[t]
            state *= gates[:h]
            state += new

    def probabilities(self, data: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Label probabilities (steps, languages, windows) of every position."""
        data = data.astype(np.intp)
        states = np.empty((len(data), 2 * HIDDEN, data.shape[1]), np.float32)
        for way, part in (("ahead", states[:, :HIDDEN]), ("back", states[:, HIDDEN:])):
            self._read(data, way, part, None if keep is None else keep.setdefault(way, []))
        if keep is not None:
            keep["states"] = states
        odds = self.weights["label"] @ states
        odds += self.weights["bias"]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def gradients(self, data: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over real positions, back through time."""
        keep: dict = {}
        error = self.probabilities(data, keep)
        error[:, labels, np.arange(data.shape[1])] -= 1
        error *= (real / real.sum())[:, None]
        states, h = keep["states"], HIDDEN
        grads = {"label": np.einsum("slw,suw->lu", error, states, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
        down = self.weights["label"].T @ error
        for way, rows in (("ahead", down[:, :h]), ("back", down[:, h:])):
            inner = self.weights[f"state_{way}"]
            inner_grad, later = np.zeros_like(inner), np.zeros((h, data.shape[1]), np.float32)
            inputs = np.empty((len(data), data.shape[1], 3 * h), np.float32)
            for t, state, gates, past, new in reversed(keep[way]):
                whole = rows[t] + later
                to_new = whole * (1 - gates[:h]) * (1 - new * new)
                to_gates = np.concatenate([whole * (state - new), to_new * past]) * 2 * gates * (1 - gates)
                seen = np.concatenate([to_gates, to_new])
                inputs[t] = seen.T
                seen = np.concatenate([to_gates, to_new * gates[h:]])
                inner_grad += seen @ state.T
                later = whole * gates[:h] + inner.T @ seen
            byte_grad = np.zeros((256, 3 * h), np.float32)
            order = np.argsort(data, axis=None, kind="stable")
            which, first = np.unique(data.ravel()[order], return_index=True)
            byte_grad[which] = np.add.reduceat(inputs.reshape(-1, 3 * h)[order], first, axis=0)
            grads |= {f"state_{way}": inner_grad, f"byte_{way}": byte_grad.T}
        return grads

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 7) -> None:
        """Adam over random windows; each language is drawn equally often."""
        draw = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, STEPS + 1):
            chosen = [int(draw.choice(by_label[k])) for k in draw.integers(0, len(by_label), BATCH)]
            data = np.zeros((BATCH, WINDOW), np.uint8)
            real = np.zeros((BATCH, WINDOW), np.float32)
            for i, k in enumerate(chosen):
                at = int(draw.integers(0, max(1, len(texts[k]) - 8)))
                piece = texts[k][at : at + WINDOW]
                data[i, : len(piece)], real[i, : len(piece)] = np.frombuffer(piece, np.uint8), 1
            rate = RATE * (1 - step / (STEPS + 1))
            for k, g in self.gradients(data.T, real.T, labels[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all bytes of each text (texts, languages); texts must not be empty."""
        lengths = np.asarray([len(t) for t in texts])
        counts = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        data = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
        filled = np.minimum(WINDOW, np.repeat(lengths, counts) - WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)))
        for text, at in zip(texts, (np.cumsum(counts) - counts) * WINDOW, strict=True):
            data[at : at + len(text)] = np.frombuffer(text, np.uint8)
        windows, total = data.reshape(-1, WINDOW), np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(windows), _GROUP):
            part = np.ascontiguousarray(windows[at : at + _GROUP].T)
            real = np.arange(WINDOW)[:, None] < filled[at : at + _GROUP]
            sums = np.einsum("slw,sw->lw", self.probabilities(part), real.astype(np.float32))
            for k, row in enumerate(sums):
                total[:, k] += np.bincount(owner[at : at + _GROUP], row, len(texts))
        return total / lengths[:, None]


def train(labelled: DataFrame) -> ByteNetwork | None:
    """A network for the languages of ``labelled (doc_id, text, lang)``, or None if there is no labelled text.

    It learns from excerpts of at most ``SAMPLE_DOCS`` documents of each
    language, the ones whose ids hash lowest.
    """
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id")))
    parts = [
        F.substr("text", (F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(F.lit(1), F.length("text") - EXCERPT)) + 1).cast("int"), F.lit(EXCERPT))
        for k in range(EXCERPTS)
    ]
    usable = labelled.where("lang is not null").where(has_letter(F.col("text")))
    excerpts = usable.select("doc_id", "lang", F.concat_ws("\n", *parts).alias("text")).withColumn("_order", order)
    rows = excerpts.where(F.col("_order") <= SAMPLE_DOCS).select("doc_id", "lang", "text").toPandas().sort_values(["lang", "doc_id"])
    if rows.empty:
        return None
    network = ByteNetwork(sorted(rows["lang"].unique()))
    network.fit([t.encode() for t in rows["text"]], np.searchsorted(network.languages, rows["lang"]))
    return network


def has_letter(text: Column) -> Column:
    """Whether ``text`` has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _language_of(network: ByteNetwork | None):
    """A function of (text, has_letter) that gives the language and its score; ``text`` is read whole."""

    @F.pandas_udf("lang_pred string, score double")
    def language(text: pd.Series, letters: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(text))}, dtype=object)
        some = np.flatnonzero(letters) if network else []
        for at in range(0, len(some), 500):
            chosen = some[at : at + 500]
            pooled = network.pooled([t.encode() for t in text.iloc[chosen]])
            out.iloc[chosen, 0] = np.asarray(network.languages, object)[pooled.argmax(axis=1)]
            out.iloc[chosen, 1] = np.minimum(1, pooled.max(axis=1))
        return out.astype({"score": float})

    return language(F.col("text"), has_letter(F.col("text")))


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    The network labels every byte of the whole text; the score is the mean
    probability of the winning language.  A null text, or one without a letter,
    is ``und`` with score 0, as is everything if ``network`` is None.
    """
    return docs.select("doc_id", _language_of(network).alias("found")).select("doc_id", "found.*")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = documents(spark, folder)
    network = train(docs.where(~held_out()))
    return predict_languages(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text has no letter or no clear language."""
    network = train(docs.where(~held_out()))
    return docs.where(_language_of(network)["score"] >= LEAST_SCORE)
