"""Finding names of a large dictionary in short texts.

A name can only stand where its first words stand.  Texts and names are therefore joined on up to
three words in a row, and only the few pairs that meet are compared as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.exprs import let
from sitelens.functions.markup import collapse_space

KEY_WORDS = 3
_WORD = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _keys(text: Column) -> Column:
    """Every run of one to ``KEY_WORDS`` words, and an empty key for names without any word."""
    def of_length(words: Column, n: int) -> Column:
        return F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, n), " "))

    def runs(words: Column) -> Column:
        return F.array_distinct(F.concat(F.array(F.lit("")), *(of_length(words, n) for n in range(1, KEY_WORDS + 1))))

    return let(_words(text), runs)


def longest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``id, owner`` of the longest name in the texts of each id.

    ``texts`` has ``id, text``, any number of texts for an id; ``names`` has ``name, owner``.  Case
    is ignored, runs of white space count as one space, and no letter or digit may touch a name.
    Ids without a name are left out.  ``owner`` is null if the longest names have several owners.
    """
    name = collapse_space(F.col("name"))
    known = (
        names.select(F.lower(name).alias("name"), F.length(name).alias("length"), "owner").where("length > 0")
        .groupBy("name").agg(F.max("length").alias("length"), F.min("owner").alias("low"), F.max("owner").alias("high"))
        .withColumn("key", F.array_join(F.slice(_words(F.col("name")), 1, KEY_WORDS), " "))
    )
    text = F.lower(collapse_space(F.col("text")))
    places = texts.select("id", text.alias("text")).distinct().select("id", "text", F.explode(_keys(F.col("text"))).alias("key"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    found = places.join(known, "key").where(F.col("text").contains(F.col("name")) & F.regexp_like("text", alone))
    longest = found.groupBy("id", "length").agg(F.min("low").alias("low"), F.max("high").alias("high")).groupBy("id").agg(
        F.max(F.struct("length", "low", "high")).alias("best"))
    return longest.select("id", F.when(F.col("best.low") == F.col("best.high"), F.col("best.low")).alias("owner"))
