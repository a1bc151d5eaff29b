"""TF-IDF keywords of documents and description choice by keyword weight.

Documents are rows (doc, text).  Terms are maximal runs of Unicode letters,
lower-cased, of at least three characters and not a function word of any
language.  Term counts are computed per document, document frequencies per
term with map-side partial counts; the join of the two is on ``term``, where
very common terms form hot keys that adaptive execution splits (skew join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

TERM_PATTERN = r"\p{L}+"
MIN_TERM_CHARS = 3


def terms(text: Column) -> Column:
    """Lower-cased letter runs of a text, in order (stop words not yet removed)."""
    found = F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), F.lower)
    return F.filter(found, lambda t: F.length(t) >= MIN_TERM_CHARS)


def _content_terms(df: DataFrame, doc: str, text: str, stopwords: DataFrame) -> DataFrame:
    """Rows (doc, term) for each term occurrence that is not a function word.

    The stop-word table is fixed in size (a few hundred words), so it is
    broadcast for the anti-join.
    """
    stop = F.broadcast(stopwords.select(F.lower("word").alias("term")).distinct())
    return df.select(doc, F.explode(terms(F.col(text))).alias("term")).join(stop, "term", "left_anti")


def tfidf(docs: DataFrame, stopwords: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """Rows (doc, term, tf, df, score) with score = tf * ln(N / df)."""
    occurrences = _content_terms(docs, doc, text, stopwords)
    tf = occurrences.groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return (
        tf.join(df, "term")
        .crossJoin(F.broadcast(n_docs))
        .select(doc, "term", "tf", "df", (F.col("tf") * F.log(F.col("n_docs") / F.col("df"))).alias("score"))
    )


def top_terms(scores: DataFrame, k: int = 5, doc: str = "doc") -> DataFrame:
    """The ``k`` highest-scoring terms per document, ties to the first term in
    code-point order; zero scores are left out.  The rank filter is planned as
    a per-partition group limit before the window."""
    w = Window.partitionBy(doc).orderBy(F.col("score").desc(), F.col("term"))
    return (
        scores.where(F.col("score") > 0)
        .withColumn("term_rank", F.row_number().over(w))
        .where(F.col("term_rank") <= k)
        .select(doc, F.col("term_rank").cast("int").alias("term_rank"), "term", "score")
    )


def rank_candidates(candidates: DataFrame, scores: DataFrame, stopwords: DataFrame, doc: str = "doc") -> DataFrame:
    """Best candidate text per document by the mean TF-IDF of its distinct terms.

    ``candidates`` has (doc, pos, text); ``scores`` is :func:`tfidf` output.
    A candidate without content terms scores 0; ties go to the earliest pos.
    Returns (doc, text, score) for documents with at least one candidate.
    """
    stop = F.broadcast(stopwords.select(F.lower("word").alias("term")).distinct())
    tokens = (
        candidates.select(doc, "pos", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
        .join(stop, "term", "left_anti")
    )
    weighted = (
        tokens.join(scores.select(doc, "term", "score"), [doc, "term"], "left")
        .groupBy(doc, "pos")
        .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    )
    scored = candidates.join(weighted, [doc, "pos"], "left").select(
        doc, "pos", "text", F.coalesce("score", F.lit(0.0)).alias("score")
    )
    best = scored.groupBy(doc).agg(F.min(F.struct((-F.col("score")).alias("neg"), "pos", "text")).alias("b"))
    return best.select(doc, F.col("b.text").alias("text"), (-F.col("b.neg")).alias("score"))
