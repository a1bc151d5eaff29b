"""Toxicity scores from a counterfactual-regularised classifier.

A logistic regression over hashed character n-grams.  For each training text that
names a group of people, the same text is also read with that name swapped for
another one, and training penalises any change of the score between the two.  So
the score comes from what is said and not from who is mentioned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.ngrams import ngram_buckets
from sitelens.llm.splits import bounded_sample, held_out
from sitelens.llm.storage import read

ORDERS = (5,)
BITS = 18
# Upper bound on the labelled documents that the model learns from.
MAX_TRAINING_ROWS = 12_000
# Features kept for training: those most unevenly spread over the two labels.
MAX_FEATURES = 5_000
COUNTERFACTUAL_WEIGHT = 10.0
RIDGE = 1e-3
STEPS = 150

# Names of groups of people; each is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("muslims", "christians", "jews", "hindus", "buddhists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind"),
)
_NEXT = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}
_IDENTITY = re.compile(r"\b(?:" + "|".join(_NEXT) + r")\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """``text`` with each group name replaced by another of the same kind."""
    return _IDENTITY.sub(lambda m: _NEXT[m.group().lower()], text)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of the text's n-grams and the damped count of each."""
    found = list(ngram_buckets(text or "", ORDERS, BITS))
    buckets, counts = np.unique(np.concatenate(found) if found else np.empty(0, np.uint32), return_counts=True)
    return buckets.astype(np.int64), np.log1p(counts)


class _Rows:
    """Sparse rows of features."""

    def __init__(self, texts: list[str]):
        found = [features(t) for t in texts]
        self.n = len(texts)
        self.row = np.repeat(np.arange(self.n), [len(b) for b, _ in found])
        self.bucket = np.concatenate([b for b, _ in found]) if found else np.empty(0, np.int64)
        self.value = np.concatenate([v for _, v in found]) if found else np.empty(0)

    def keep(self, column: np.ndarray) -> None:
        """Replace buckets by columns and drop those without one (-1)."""
        kept = column[self.bucket] >= 0
        self.row, self.value = self.row[kept], self.value[kept]
        self.bucket = column[self.bucket[kept]]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.bucket], self.n)

    def back(self, error: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.bucket, self.value * error[self.row], width)


def fit(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights per bucket and the intercept."""
    weights = np.zeros(1 << BITS, np.float32)
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return weights, -20.0 if share == 0 else 20.0
    rows = _Rows(texts)
    seen = [np.bincount(rows.bucket[toxic[rows.row] == y], minlength=1 << BITS) for y in (0, 1)]
    rate = [(s + 1) / ((toxic == y).sum() + 2) for y, s in enumerate(seen)]
    lean = (rate[1] - rate[0]) / np.sqrt((rate[1] + rate[0]) / 2)
    best = np.argsort(-np.abs(lean), kind="stable")[:MAX_FEATURES]
    column = np.full(1 << BITS, -1)
    column[best] = np.arange(len(best))

    named = [i for i, t in enumerate(texts) if _IDENTITY.search(t)]
    before, after = _Rows([texts[i] for i in named]), _Rows([swap_identities(texts[i]) for i in named])
    for part in (rows, before, after):
        part.keep(column)

    # Adam on the mean loss, both labels weighted alike.
    balance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    w, m, v = np.zeros(len(best) + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(rows.dot(w[:-1]) + w[-1], -30, 30)))
        error = balance * (p - toxic) / rows.n
        grad = np.append(rows.back(error, len(best)), error.sum())
        grad[:-1] += RIDGE * w[:-1]
        if named:
            change = COUNTERFACTUAL_WEIGHT * (before.dot(w[:-1]) - after.dot(w[:-1])) / len(named)
            grad[:-1] += before.back(change, len(best)) - after.back(change, len(best))
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights[best] = w[:-1]
    return weights, float(w[-1])


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        toxic += batch.column("toxic").to_pylist()
    weights, intercept = fit(texts, np.array(toxic, np.int64))
    yield pa.RecordBatch.from_arrays(
        [pa.array([weights.tobytes()], pa.binary()), pa.array([intercept], pa.float64())], names=["weights", "intercept"])


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on at most about ``MAX_TRAINING_ROWS`` texts of ``docs(doc_id, text)``.

    ``labels(doc_id, toxic)`` may repeat a document; it is toxic if any label says so.
    The bounded sample is read by one task on an executor.  Without any labelled text,
    or if all have one label, the score is that label's for every text (0 if there is none).
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = F.broadcast(bounded_sample(known, "doc_id", MAX_TRAINING_ROWS))
    texts = docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id").select("text", "toxic")
    # A shuffle, so that all tasks read the table and only the sample reaches the one that fits.
    model = texts.repartition(1).sortWithinPartitions("text").mapInArrow(_fit_task, "weights binary, intercept double").first()
    if model is None:
        return fit([], np.empty(0, np.int64))
    return np.frombuffer(model.weights, np.float32), model.intercept


def score(docs: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``; a null text is scored as an empty one."""
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                buckets, values = features(text.as_py())
                logit = float(model.value[buckets] @ values) + intercept
                scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels of four fifths of them."""
    docs, labels = read(spark, base, "documents"), read(spark, base, "labels")
    scored = score(docs, *train(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
