"""In how many documents each word occurs, over a whole table."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w{3,}")
# Words counted in memory before a task hands over its counts.
_FLUSH = 500_000


def _rows(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update({w.lower() for w in set(WORD.findall(text.as_py() or ""))})
            if len(counts) > _FLUSH:
                yield _rows(counts)
                counts.clear()
    yield _rows(counts)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``word, n_docs`` for every word of three or more characters in ``docs(text)``."""
    return (
        docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_docs"))
    )
