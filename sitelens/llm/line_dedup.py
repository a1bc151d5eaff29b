"""Remove lines that repeat earlier lines, by an exact set-similarity join.

A line is the set of its words.  Two lines match if their sets have a Jaccard similarity
of 0.8 or more.  Words are ordered by rarity, so two matching lines must share one of their
few rarest words (the prefix); only such pairs are looked at, and the positions of the shared
word, the lengths of the lines and a 128-bit summary of each rule out most of those.  What is
left is verified on the full sets.

Of equal sets, only the first line takes part in the join.  A line goes if its set occurred
before or matches a set that did.  That holds for lines of any length but empty ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.exprs import let
from sitelens.llm.storage import Scratch, read

# Similarity 0.8 as a fraction, to compare whole numbers.
NUMERATOR, DENOMINATOR = 4, 5
# Lines that share a rare word with more sets than this meet one of them before all others.
CROWD = 64
# The join of all rare words runs in so many parts, one after the other, to use less disk at a time.
PARTS = 4
# Word counts are kept per hash bucket: a table of fixed size, for any vocabulary.
RARITY_BITS = 16
_HASH_BITS = 63 - RARITY_BITS


def line_words(line: Column) -> Column:
    """Lower-case words of a line, repeated ones and empty strings included."""
    for space in "\t\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.split(F.lower(line), " ")


def _bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit((1 << RARITY_BITS) - 1)).cast("int")


def _rarity(docs: DataFrame) -> Column:
    """Array with the rank of each hash bucket, the rarest first, from all words of ``docs``."""
    text = F.replace("text", F.lit("\n"), F.lit(" "))
    counts = (
        docs.select(F.explode(line_words(text)).alias("word"))
        .groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().collect()
    )
    n = dict(counts)
    ranks = [0] * (1 << RARITY_BITS)
    for rank, bucket in enumerate(sorted(range(len(ranks)), key=lambda b: (n.get(b, 0), b))):
        ranks[bucket] = rank
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def _word_set(line: Column, rarity: Column) -> Column:
    """Distinct words as numbers in order of rarity: the rank, then bits of the hash."""
    def number(word: Column) -> Column:
        word_hash = F.xxhash64(word)
        return F.shiftleft(F.get(rarity, _bucket(word_hash)), _HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(word_hash, 64 - _HASH_BITS))

    return F.sort_array(F.array_distinct(F.transform(F.array_remove(line_words(line), ""), number)))


def _parity(words: Column) -> Column:
    """128 bits as two numbers, each bit telling whether an odd number of words fell on it.

    A word that only one of two sets has flips one bit, so the sets differ in at least as
    many words as their parities differ in bits.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def half(which: int) -> Column:
        own = F.filter(words, lambda w: w.bitwiseAND(F.lit(64)) == 64 * which)
        return F.aggregate(own, none, lambda bits, w: bits.bitwiseXOR(
            F.call_function("shiftleft", one, w.bitwiseAND(F.lit(63)).cast("int"))))

    return F.struct(half(0).alias("low"), half(1).alias("high"))


def _pairs(left: DataFrame, right: DataFrame, wanted: Column) -> DataFrame:
    """Pairs ``a, b`` of sets that share a rare word and pass all filters, the earlier set first."""
    x = left.toDF(*[c if c == "word" else f"{c}_x" for c in left.columns])
    y = right.toDF(*[c if c == "word" else f"{c}_y" for c in right.columns])
    # The smallest intersection that gives two sets of these sizes the similarity.
    least_shared = F.expr(f"ceil((n_x + n_y) * {NUMERATOR} / {NUMERATOR + DENOMINATOR})")
    return (
        x.join(y, "word").where(wanted)
        .where(f"least(n_x, n_y) * {DENOMINATOR} >= greatest(n_x, n_y) * {NUMERATOR}")
        .where(F.expr("least(n_x - at_x, n_y - at_y)") >= least_shared)
        .where(F.expr("n_x + n_y - bit_count(parity_x.low ^ parity_y.low) - bit_count(parity_x.high ^ parity_y.high)") >= 2 * least_shared)
        .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")).distinct()
    )


def _later(pairs: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` of the later set of each pair whose full sets, read again from ``docs``, reach the similarity."""
    pairs = scratch.save(pairs, "pairs")
    wanted = scratch.save(
        pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        .groupBy(F.col("id.doc_id").alias("found_id"), F.col("id.text_hash").alias("found_hash"))
        .agg(F.collect_list("id").alias("wanted")),
        "wanted",
    )
    content = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")))
    full = scratch.save(
        content.select(F.explode(let(F.split("text", "\n"), lambda all_lines: F.transform(
            "wanted", lambda id: F.struct(id.alias("id"), F.get(all_lines, id["line"]).alias("content"))))).alias("l"))
        .select("l.id", F.array_distinct(F.transform(
            F.array_remove(line_words(F.col("l.content")), ""), lambda w: F.xxhash64(w))).alias("words"))
        .dropDuplicates(["id"]),
        "full",
    )

    def side(end: str) -> DataFrame:
        return full.select(F.col("id").alias(end), F.col("words").alias(f"words_{end}"))

    # shared / (all - shared) >= similarity, with one look at the shared words.
    shared, total = F.size(F.array_intersect("words_a", "words_b")), F.size("words_a") + F.size("words_b")
    later = scratch.save(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(shared * (NUMERATOR + DENOMINATOR) >= total * NUMERATOR).select(F.col("b").alias("id")).distinct(),
        "later",
    )
    for table in (pairs, wanted, full):
        scratch.drop(table)
    return later


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, lines``: the numbers (from 0) of the lines to remove.

    Takes ``docs(doc_id, text)``; lines are ordered by ``doc_id`` (null first), then
    ``text_hash`` (``xxhash64(text)``), then place.  Rows that repeat a whole row have the same
    key, so they lose the same lines.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    rarity = _rarity(docs)
    prefix = F.size("words") - F.ceil(F.size("words") * NUMERATOR / DENOMINATOR) + 1
    place = F.struct("doc_id", "text_hash", "line")
    tokenised = scratch.save(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                    F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select("doc_id", "text_hash", "line", F.explode(F.array(_word_set(F.col("content"), rarity))).alias("words"))
        .where(F.size("words") > 0)
        .select("doc_id", "text_hash", "line", F.size("words").alias("n"), F.xxhash64("words").alias("key"),
                F.hash("words").alias("key2"), _parity(F.col("words")).alias("parity"),
                F.slice("words", 1, prefix.cast("int")).alias("prefix")),
        "tokenised",
    )
    # A set is named by the place of its first line.
    sets = scratch.save(
        tokenised.groupBy("key", "key2")
        .agg(F.min(place).alias("id"), F.count("*").alias("copies"), F.first("n").alias("n"),
             F.first("parity").alias("parity"), F.first("prefix").alias("prefix")),
        "sets",
    )
    lines = scratch.save(tokenised.select("doc_id", "text_hash", "line", "key", "key2"), "lines")
    scratch.drop(tokenised)

    # Where many sets share a rare word, each first meets only the earliest of them.  That settles
    # most lines of a large group of copies; two settled lines need no comparison later.
    # Sets of fewer than NUMERATOR words match equal ones only.
    rare = sets.where(F.col("n") >= NUMERATOR).select("id", "n", "parity", F.posexplode("prefix").alias("at", "word"))
    crowded = scratch.save(rare.groupBy("word").count().where(F.col("count") > CROWD).select("word"), "crowded")
    earliest = scratch.save(
        rare.join(crowded, "word").groupBy("word").agg(F.min(F.struct("id", "n", "parity", "at")).alias("e")).select("e.*", "word"), "earliest")
    settled = _later(_pairs(rare, earliest, F.col("id_x") != F.col("id_y")), docs, scratch)

    marked = sets.where(F.col("n") >= NUMERATOR).join(settled.withColumn("late", F.lit(True)), "id", "left")
    rare = marked.select("id", "n", "parity", F.posexplode("prefix").alias("at", "word"), "late")
    unsettled_later = (F.col("id_x") < F.col("id_y")) & F.col("late_y").isNull()
    parts = [rare.where(F.pmod("word", F.lit(PARTS)) == part) for part in range(PARTS)]
    pairs = [scratch.save(_pairs(part, part, unsettled_later), "part") for part in parts]
    others = _later(reduce(DataFrame.union, pairs).distinct(), docs, scratch)
    for table in (crowded, earliest, *pairs):
        scratch.drop(table)
    late = settled.union(others).withColumn("late", F.lit(True))
    repeated = scratch.save(
        sets.join(late, "id", "left").where("late or copies > 1")
        .select("key", "key2", "id", F.coalesce("late", F.lit(False)).alias("late")),
        "repeated",
    )
    return scratch.finish(
        lines.join(repeated, ["key", "key2"]).where(F.col("late") | ~place.eqNullSafe(F.col("id")))
        .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines")),
        "repeated-lines",
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in ``doc``, with the lines removed from its ``text``, and ``removed``.

    ``docs`` needs ``doc_id`` and ``text``; ``removed`` is the number of lines that went.  A null
    text stays null; a text may end up empty.
    """
    found = repeated_lines(docs).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash")).join(
        found, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")),
        "left")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return whole.select(
        F.col("doc").withField("text", text).alias("doc"), F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("removed"))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All ``documents`` without lines that repeat earlier ones."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc.doc_id", "doc.text", "removed")
