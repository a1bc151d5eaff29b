"""Benchmark questions in training documents, also with changed numbers and names.

Texts become templates: numbers, names and units turn into typed placeholders.  Windows
of five template words are hashed and joined with those of the benchmark.  A document
that has at least 80 % of an item's windows is a candidate.  It is aligned with the item in
each place that fits, and the words behind the placeholders are compared: a re-parameterised
question replaces each value by one value throughout, an unrelated text with the same template
does not.

A capital at the start of a sentence may start a name or not, so windows are compared under both
readings.  Where the words differ, only those that the corpus hardly ever has in small letters
count as names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.exprs import let
from sitelens.llm.storage import Scratch, read

WINDOW_WORDS = 5
COVERAGE = 0.8

UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles", "mg", "g", "kg", "ton", "tons",
    "pound", "pounds", "ml", "l", "liter", "liters", "litre", "litres", "second", "seconds", "minute", "minutes",
    "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro",
    "euros", "cent", "cents", "percent", "kmh", "mph",
)
# A capital after a word and a space, not after the end of a sentence, starts a name.  Small
# letters must follow it, so that text in capitals has no names.
_NAME = r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;] )"
# Any other capital before small letters starts a sentence, a line or a quotation.
_START = r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}\x01])"
_MARK, _START_MARK = "\u0001", "\u0002"
# Share of a word's occurrences in small letters from which it is no name.
SMALL_LETTERS = 0.1


def words(text: Column) -> Column:
    """Lower-case words of ``text``; names and words that start a sentence carry a mark in front."""
    marked = F.lower(F.regexp_replace(F.regexp_replace(text, _NAME, _MARK), _START, _START_MARK))
    return F.array_remove(F.split(marked, rf"[^\p{{L}}\p{{N}}{_MARK}{_START_MARK}]+"), "")


def _bare(word: Column) -> Column:
    return F.ltrim(word, F.lit(_MARK + _START_MARK))


def _placeholder(word: Column) -> Column:
    """The typed placeholder for a number, name or unit; null for other words."""
    return (
        F.when(word.between("0", ":"), "0").when(word.startswith(_MARK), _MARK).when(word.isin(*UNITS), "unit")
    )


def windows(text_words: Column) -> Column:
    """``at, window``: place and hash of each window of five template words; shorter texts are one window.

    Windows with words that start a sentence occur twice: with these words, and with names for them.
    """
    return let(text_words, lambda found: let(
        F.greatest(F.lit(1), F.size(found) - WINDOW_WORDS + 1), lambda last: _windows(found, last)))


def _windows(found: Column, last: Column) -> Column:
    def plain(word: Column) -> Column:
        return F.xxhash64(F.coalesce(_placeholder(word), word))

    def with_names(h: Column) -> Column:
        return F.zip_with(found, h, lambda w, x: F.when(w.startswith(_START_MARK), F.xxhash64(F.lit(_MARK))).otherwise(x))

    def window(h: Column, i: Column) -> Column:
        return F.struct((i - 1).alias("at"), F.xxhash64(F.slice(h, i, WINDOW_WORDS)).alias("window"))

    starts = F.filter(F.transform(found, lambda w, i: F.when(w.startswith(_START_MARK), i + 1)), lambda i: i.isNotNull())
    around = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(
        F.least(last, F.greatest(F.lit(1), i - WINDOW_WORDS + 1)), F.least(last, i)))))
    hashes = F.transform(found, lambda w: F.when(w.startswith(_START_MARK), plain(_bare(w))).otherwise(plain(w)))
    return F.when(F.size(found) > 0, let(hashes, lambda h: F.concat(
        F.transform(F.sequence(F.lit(1), last), lambda i: window(h, i)),
        let(with_names(h), lambda n: F.transform(around, lambda i: window(n, i))))))


def _pairs(item: Column, doc: Column, shift: Column) -> Column:
    """Each word of the item with its place and the document's word ``shift`` words later."""
    return F.transform(item, lambda w, i: F.struct(
        w.alias("word"), _bare(w).alias("item"), _bare(F.get(doc, i + shift)).alias("doc"), i.alias("at")))


def _inside(at: Column, matched: Column) -> Column:
    return F.exists(matched, lambda m: (at >= m) & (at < m + WINDOW_WORDS))


def _same_values(pairs: Column, matched: Column, common: Column) -> Column:
    """Whether each value of the item has one value in the document; two may have the same.

    Looks at the numbers, names and units inside the ``matched`` windows of the item.
    """
    values = let(matched, lambda at: F.filter(pairs, lambda p: (
        _placeholder(p["word"]).isNotNull() | (p["word"].startswith(_START_MARK) & ~F.array_contains(common, p["item"]))
    ) & _inside(p["at"], at)))
    return let(values, lambda v: F.size(F.array_distinct(F.transform(v, lambda x: F.struct(x["item"], x["doc"]))))
               == F.size(F.array_distinct(F.transform(v, lambda x: x["item"]))))


def _common_words(starts: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``starts(word)`` that ``texts(text)`` has in small letters more than hardly ever."""
    found = texts.select(F.explode(F.split("text", r"[^\p{L}\p{N}]+")).alias("found"))
    small = F.avg((F.col("found") == F.col("word")).cast("int"))
    return (
        found.join(starts, F.lower("found") == F.col("word")).groupBy("word").agg(small.alias("small"))
        .where(F.col("small") >= SMALL_LETTERS).select("word")
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain a benchmark item, with its text or with other values.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` and returns
    ``doc_id, text_hash, item_id, coverage`` for each document and item in it, where
    ``text_hash`` is ``xxhash64(text)`` and tells repeated ids apart.  Null texts and texts
    without words match nothing.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    items = benchmark.select("item_id", words(F.col("text")).alias("item_words")).distinct().withColumn(
        "item", F.xxhash64("item_id", "item_words"))
    # Stored and narrow, so that its size is known and a benchmark is broadcast only if it is small.
    # Both readings of a place have the ``name`` of its first one, so they count once.
    known = items.select("item", F.inline(windows(F.col("item_words")))).groupBy("item", "at").agg(
        F.collect_set("window").alias("readings"))
    known = scratch.save(
        known.select("item", F.col("at").alias("item_at"), F.xxhash64(F.sort_array("readings")).alias("name"),
                     F.explode("readings").alias("window")), "item-windows")
    sizes = known.groupBy("item").agg(F.countDistinct("name").alias("n_windows"))
    items = scratch.save(items.join(sizes, "item"), "items")

    text_hash = F.xxhash64("text").alias("text_hash")
    found = (
        docs.select("doc_id", text_hash, F.explode(F.transform(
            windows(words(F.col("text"))), lambda w: w["window"])).alias("window"))
        .join(scratch.save(known.select("item", "name", "window").distinct(), "distinct-windows"), "window")
        .groupBy("doc_id", "text_hash", "item").agg(F.countDistinct("name").alias("n_found"))
    )
    candidates = scratch.save(
        found.join(items, "item").where(F.col("n_found") / F.col("n_windows") >= COVERAGE)
        .select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "item"),
        "candidates")

    same_text = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    texts = scratch.save(
        docs.select("doc_id", "text", text_hash).join(candidates, same_text)
        .select("doc_id", "text_hash", "item", words(F.col("text")).alias("doc_words")),
        "texts")
    # Each place where windows of the item line up with the document.
    places = (
        texts.select("doc_id", "text_hash", "item", F.inline(windows(F.col("doc_words"))))
        .withColumnRenamed("at", "doc_at").join(known, ["item", "window"])
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"),
                 F.col("item").alias("found_item"), (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set(F.struct("item_at", "name")).alias("matched"))
    )
    aligned = scratch.save(
        texts.join(places, same_text & (F.col("item") == F.col("found_item"))).join(items, "item")
        .select("doc_id", "text_hash", "item", "item_id", "n_windows", "matched",
                _pairs(F.col("item_words"), F.col("doc_words"), F.col("shift")).alias("pairs")),
        "aligned")

    # Words that start a sentence of the item and differ in a document: names, or other common words.
    replaced = F.filter("pairs", lambda p: p["word"].startswith(_START_MARK) & (p["item"] != p["doc"])
                        & _inside(p["at"], F.col("matched.item_at")))
    starts = scratch.save(aligned.select(F.explode(replaced).alias("p")).select(F.col("p.item").alias("word")).distinct(), "starts")
    common = scratch.save(
        _common_words(starts, docs.select("text").union(benchmark.select("text"))), "common")
    by_item = (
        items.select("item", F.explode(F.transform("item_words", _bare)).alias("word")).join(common, "word")
        .groupBy("item").agg(F.collect_set("word").alias("common"))
    )
    other = F.filter("pairs", lambda p: p["word"].startswith(_START_MARK) & ~p["item"].eqNullSafe(p["doc"])
                     & F.array_contains("common", p["item"]))
    matched = let(other, lambda o: F.filter("matched", lambda m: ~F.exists(
        o, lambda p: (p["at"] >= m["item_at"]) & (p["at"] < m["item_at"] + WINDOW_WORDS))))
    checked = (
        aligned.join(by_item, "item", "left").withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
        .withColumn("matched", matched)
        .select("doc_id", "text_hash", "item", "item_id", "n_windows", "matched", F.size("matched").alias("n"),
                _same_values(F.col("pairs"), F.col("matched.item_at"), F.col("common")).alias("same"))
        .groupBy("doc_id", "text_hash", "item", "item_id", "n_windows")
        .agg(F.max("n").alias("most"), F.max(F.when(F.col("same"), F.col("n"))).alias("most_same"),
             F.size(F.array_distinct(F.flatten(F.collect_list("matched.name")))).alias("n_found"))
    )
    # Enough windows in one place, or else the most, must have the same values.
    coverage = F.col("n_found") / F.col("n_windows")
    return (
        checked.where((coverage >= COVERAGE) & (F.col("most_same") >= F.least(F.col("most"), F.col("n_windows") * COVERAGE)))
        .select("doc_id", "text_hash", "item_id", coverage.alias("coverage")).distinct()
    )


def leaked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each of the ``documents`` that holds items of ``benchmark``, with their ids."""
    leaks = find_leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))
    return leaks.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
