"""Language identification by multinomial naive Bayes over character n-grams.

The model is one matrix of log probabilities, a row per hashed n-gram and a column
per language.  Its size depends on the number of languages only, so it is broadcast;
scoring a batch of texts gathers matrix rows and sums them per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.ngrams import ngram_buckets
from sitelens.llm.splits import bounded_sample, held_out
from sitelens.llm.storage import read

ORDERS = (2, 3)
BITS = 16
SMOOTHING = 0.5
# Upper bound on the labelled documents that the model learns from.
MAX_TRAINING_ROWS = 20_000
UNKNOWN = "und"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of n-gram counts per language and batch."""
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            total = counts.setdefault(lang.as_py(), np.zeros(1 << BITS, np.int64))
            for buckets in ngram_buckets(text.as_py(), ORDERS, BITS):
                total += np.bincount(buckets, minlength=1 << BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
            names=["lang", "counts"])


def _add_up(group: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(1 << BITS, np.int64)
    for counts in group["counts"]:
        total += np.frombuffer(counts, np.int64)
    return pd.DataFrame({"lang": group["lang"][:1], "counts": [total.tobytes()]})


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities learned from ``labelled(doc_id, text, lang)``.

    Rows without text or language are ignored.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counted = (
        bounded_sample(rows, "doc_id", MAX_TRAINING_ROWS).select("text", "lang")
        .mapInArrow(_count, "lang string, counts binary")
        .groupBy("lang").applyInPandas(_add_up, "lang string, counts binary").orderBy("lang").collect()
    )
    if not counted:
        return [], np.zeros((1 << BITS, 0), np.float32)
    counts = np.stack([np.frombuffer(row.counts, np.int64) for row in counted], axis=1) + SMOOTHING
    return [row.lang for row in counted], np.log(counts / counts.sum(axis=0)).astype(np.float32)


def score_text(text: str | None, matrix: np.ndarray) -> tuple[int, float] | None:
    """Column of the likeliest language and its posterior, or none without letters."""
    if not matrix.shape[1] or not text or not any(map(str.isalpha, text)):
        return None
    total = np.zeros(matrix.shape[1])
    for buckets in ngram_buckets(text, ORDERS, BITS):
        total += matrix[buckets].sum(axis=0, dtype=np.float64)
    best = int(total.argmax())
    return best, float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """All columns of ``docs`` in ``doc``, with ``lang_pred`` and ``score``.

    ``docs`` needs a column ``text``; ``labelled`` has ``doc_id, text, lang``.  Texts
    that are null or have no letter, and all texts if nothing could be learned, get
    ``und`` with score 0.  Equal likelihoods go to the language first in the alphabet.
    """
    languages, matrix = train(labelled)
    model = docs.sparkSession.sparkContext.broadcast(matrix)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [score_text(text, model.value) for text in texts]
            yield pd.DataFrame({
                "lang_pred": [UNKNOWN if f is None else languages[f[0]] for f in found],
                "score": [0.0 if f is None else f[1] for f in found],
            })

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return docs.select(F.struct("*").alias("doc")).select("doc", guess("doc.text").alias("guess")).select("doc", "guess.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from the labels of four fifths."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang")
    labelled = docs.where(F.col("doc_id").isNotNull() & ~held_out())
    return identify(docs.select("doc_id", "text"), labelled).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")
