"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, base)``, the documents that the stage before it kept and the
folder of the input tables, and returns a DataFrame that is stored as Parquet before the next
stage reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import bpe, decontamination, languages, line_dedup, minhash
from sitelens.llm.storage import Scratch, read


def identify_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters and fill in missing languages, if any can be learned."""
    known = F.col("lang_pred") != languages.UNKNOWN
    found = languages.identify(docs, docs).where(known | F.col("doc.text").rlike(r"\p{L}"))
    return found.select(
        F.col("doc").withField("lang", F.coalesce("doc.lang", F.when(known, F.col("lang_pred")))).alias("doc")).select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which nothing is left."""
    found = line_dedup.remove_repeated_lines(docs).where((F.col("removed") == 0) | (F.trim("doc.text") != ""))
    return found.select(
        F.col("doc").withField("n_chars", F.length("doc.text").cast("long")).alias("doc")).select("doc.*")


def _same_row(docs: DataFrame, found: DataFrame) -> Column:
    """Whether a row of ``docs`` has the id, or lack of one, and the text of one of ``found(found_id, found_hash)``."""
    return docs["doc_id"].cast("long").eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the first by id, or by text if none has an id."""
    scratch = Scratch(spark, "near-duplicates")
    members = scratch.save(
        minhash.near_duplicates(docs).where("component is not null")
        .groupBy("component", F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
        .agg(F.count("*").alias("n")), "members")
    row = F.struct(F.isnull("found_id").alias("no_id"), "found_id", "found_hash")
    first = members.groupBy("component").agg(F.min(row).alias("first"))
    members = members.join(first, "component").withColumn("is_first", row.eqNullSafe(F.col("first")))
    # The first of a group stays as it is, unless the whole row is repeated.
    found = scratch.save(members.where("not is_first or n > 1").select("found_id", "found_hash", "is_first"), "found")
    repeated = docs.join(found.where("is_first"), _same_row(docs, found), "left_semi")
    once = repeated.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("hash")).dropDuplicates(["doc_id", "hash"])
    return docs.join(found, _same_row(docs, found), "left_anti").unionByName(once.select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    leaks = decontamination.find_leaks(docs, read(spark, base, "benchmark")).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    found = Scratch(spark, "leaks").save(leaks, "found")
    return docs.join(found, _same_row(docs, found), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; the result has ``doc_id, ids``."""
    scratch, docs = Scratch(spark, "corpus"), read(spark, base, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, base), name)
    return docs
