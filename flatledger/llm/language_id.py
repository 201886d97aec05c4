"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed character
n-grams.  It's trained with follow-the-regularised-leader, whose L1 part keeps
most weights at zero and whose L2 part keeps the others small, and its scores are
calibrated by a temperature fitted on documents held back from training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatledger.shipping import ship_package

FEATURE_BITS = 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: Letters, and signs such as `½` and `²` that are none.
LETTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole text, lower-cased, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    total = np.zeros(1 << FEATURE_BITS, dtype=np.int64)
    mixed = np.zeros(len(codes), dtype=np.uint64)
    for n in ORDERS:
        if len(codes) < n:
            break
        mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        total += np.bincount((mixed >> np.uint64(64 - FEATURE_BITS)).view(np.int64), minlength=len(total))
        mixed ^= mixed >> np.uint64(32)
    seen = np.flatnonzero(total)
    return seen, total[seen]


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many documents there are, and how many hold each feature.  `texts`: column text."""
    ship_package()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                holds[ngram_counts(text.as_py())[0]] += 1
                holds[-1] += 1
        at = np.flatnonzero(holds)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holds[at])], names=["feature", "n"])

    counts = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.int64)
    # One row per feature.
    for r in texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        counts[r["feature"]] = r["n"]
    return int(counts[-1]), counts[:-1]


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return weigh(*ngram_counts(text), self.idf)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; `und` with 0 for a text without letters."""
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0
        at, x = self.features(text)
        p = softmax((x @ self.weights[at] + self.bias) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def weigh(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF weights of length 1."""
    x = counts * idf[at]
    return at, x / max(float(np.sqrt(x @ x)), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.02,
    epochs: int = 4,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature and class, and biases, by FTRL-proximal steps.

    `z` adds up gradients and `n` their squares.  A weight is zero while its |z|
    stays below `l1`; otherwise it's the minimum of the linearised past losses plus
    the penalties.  The bias is feature -1 and has no penalty.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros((size + 1, n_classes)), np.zeros((size + 1, n_classes))
    penalty = np.full((size + 1, 1), l1)
    penalty[-1] = 0.0

    def solve(at: np.ndarray | slice) -> np.ndarray:
        over = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -over / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x, label = rows[i]
            at, x = np.append(at, size), np.append(x, 1.0)
            w = solve(at)
            p = softmax(x @ w)
            p[label] -= 1.0
            g = x[:, None] * p
            squared = g * g
            z[at] += g - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    w = solve(slice(None))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 121), key=loss))


def _lowest_hashes(labelled: DataFrame, n: int) -> DataFrame:
    """The `n` rows of each language whose ids hash lowest.

    Each task first drops hashes above a limit that lets some more than `n` rows of a
    language pass, so a language with very many rows sends no more than a small one.
    The margin is twelve standard deviations: that fewer pass will not happen.
    """
    sizes = labelled.groupBy("lang").count().select(F.col("lang").alias("of"), F.col("count").alias("size"))
    place = F.shiftrightunsigned(F.xxhash64("id"), 1) / float(1 << 63)
    # One row per language, as the model has columns.
    passed = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(place * F.col("size") <= n + 12 * n**0.5 + 50)
    order = F.row_number().over(Window.partitionBy("lang").orderBy(place, "id"))
    return passed.select("id", "lang", order.alias("nth")).where(F.col("nth") <= n)


def train(labelled: DataFrame, max_per_language: int = 1500) -> Model:
    """Fit a model on `labelled`, with columns id, text and lang.

    N-gram statistics come from all rows.  The regression sees at most
    `max_per_language` documents of each language, chosen by a hash of their ids;
    a fifth of these only sets the temperature.  Rows with null text or language
    are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    n_docs, holds = document_frequencies(labelled.select("text"))
    idf = np.log((1 + n_docs) / (1 + holds)) + 0.05
    chosen = _lowest_hashes(labelled.select("id", "lang"), max_per_language)
    sample = labelled.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi")
    ship_package()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [ngram_counts(t.as_py()) for t in batch.column(1)]
            arrays = [pa.array([r[i].astype(np.int32) for r in rows], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *arrays], names=["id", "lang", "at", "n"])

    sample = sample.select(F.col("id").cast("string"), "text", "lang").mapInArrow(
        features, "id string, lang string, at array<int>, n array<int>"
    )
    got = sample.toArrow().sort_by("id")
    languages = sorted(set(got["lang"].to_pylist()))
    rows = [
        (*weigh(np.asarray(at.values), np.asarray(n.values), idf), languages.index(lang.as_py()))
        for lang, at, n in zip(got["lang"], got["at"], got["n"])
    ]
    if not rows:
        return Model([], idf, np.zeros((0, 0)), np.zeros(0))
    kept_back = rows[::5] if len(rows) >= 50 else []
    learned = [r for i, r in enumerate(rows) if i % 5] if kept_back else rows
    weights, bias = train_ftrl(learned, len(languages))
    scores = np.array([x @ weights[at] + bias for at, x, _ in kept_back])
    temperature = fit_temperature(scores, np.array([label for *_, label in kept_back], dtype=int))
    return Model(languages, idf, weights.astype(np.float32), bias.astype(np.float32), temperature)


def identify(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred and score (0 to 1).

    A null text, or one without a letter, is `und` with score 0.  Repeated rows each
    get their row.
    """
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(id: Column) -> Column:
    """The fifth of all documents that no model learns from."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0
