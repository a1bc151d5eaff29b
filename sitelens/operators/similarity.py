"""Near-duplicate pages by MinHash locality-sensitive hashing.

Each page's text becomes the set of its 5-token shingles, each shingle a 64-bit number.  Pages with
equal sets are compared once, under the first of their URLs.  A MinHash signature of ``bands * rows``
values is cut into bands; sets that agree on every value of some band become candidate pairs (a join
on the band's key).  Candidates are verified with the exact Jaccard index of their sets, so no pair
below the threshold is reported and the similarity is exact.

With 20 bands of 5 rows a pair of similarity 0.9 becomes a candidate with
probability 1 - (1 - 0.9^5)^20 > 0.9999999, while a pair of similarity 0.3
does so with probability below 0.05, which keeps verification cheap.

Only the result lists all pairs among many copies of one article, as every such pair belongs in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_TOKENS = 5
BANDS = 20
ROWS_PER_BAND = 5
# An odd number, to turn a sequence of 64-bit numbers into one.
_STEP = np.uint64(0x9E3779B97F4A7C15)


def token_numbers(text: Column) -> Column:
    """A 64-bit number for each lower-case token of a text, in order."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), lambda token: F.xxhash64(token))


def _shingles(tokens: np.ndarray, k: int = SHINGLE_TOKENS) -> np.ndarray:
    """Distinct ``k``-token shingles as ascending numbers, from the numbers of at least ``k`` tokens."""
    tokens = tokens.astype(np.int64).view(np.uint64)
    numbers = np.zeros(len(tokens) - k + 1, dtype=np.uint64)
    for at in range(k):
        numbers = numbers * _STEP + tokens[at:at + len(numbers)]
    return np.unique(numbers.view(np.int64))


def _with_signatures(bands: int, rows: int, seed: int):
    """Function from batches of ``url, tokens`` to ``url, sh, keys``: the shingles and one number per band."""
    random = np.random.default_rng(seed)
    factors, offsets = random.integers(0, 1 << 64, (2, bands, rows, 1), dtype=np.uint64)
    factors |= np.uint64(1)

    def keys(shingles: np.ndarray) -> np.ndarray:
        numbers = shingles.view(np.uint64)
        least = np.array([(f * numbers + o).min(axis=1) for f, o in zip(factors, offsets)])
        key = np.zeros(bands, dtype=np.uint64)
        for row in range(rows):
            key = key * _STEP + least[:, row]
        return key.view(np.int64)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            sets = [_shingles(tokens) for tokens in pages["tokens"]]
            yield pd.DataFrame({"url": pages["url"], "sh": sets, "keys": [keys(shingles) for shingles in sets]})

    return add


def near_duplicate_pairs(
    texts: DataFrame, threshold: float = 0.7, bands: int = BANDS, rows: int = ROWS_PER_BAND, seed: int = 7,
) -> DataFrame:
    """Pairs (url_a < url_b) whose shingle sets have Jaccard >= ``threshold``.

    ``texts`` has (url, text), each url once.  Pages with fewer than five tokens are left out.
    """
    long_enough = F.filter(F.array(token_numbers(F.col("text"))), lambda tokens: F.size(tokens) >= SHINGLE_TOKENS)
    pages = texts.select("url", F.explode(long_enough).alias("tokens")).mapInPandas(
        _with_signatures(bands, rows, seed), "url string, sh array<bigint>, keys array<bigint>").checkpoint()
    content = pages.select("url", F.xxhash64("sh").alias("key"), F.hash("sh").alias("key2"))
    first = content.groupBy("key", "key2").agg(F.min("url").alias("first"), F.count("*").alias("copies"))
    members = content.join(first, ["key", "key2"]).select("first", "url", "copies").checkpoint()
    sets = pages.join(members.where("url = first").select("url"), "url", "left_semi")

    keys = sets.select("url", F.posexplode("keys").alias("band", "key"))
    a, b = keys.withColumnRenamed("url", "first_a"), keys.withColumnRenamed("url", "first_b")
    candidates = a.join(b, ["band", "key"]).where("first_a < first_b").select("first_a", "first_b").distinct()
    shared = F.size(F.array_intersect("sh_a", "sh_b"))
    similar = (
        candidates.join(sets.select(F.col("url").alias("first_a"), F.col("sh").alias("sh_a")), "first_a").join(sets.select(F.col("url").alias("first_b"), F.col("sh").alias("sh_b")), "first_b")
        .select("first_a", "first_b", F.size("sh_a").alias("a"), F.size("sh_b").alias("b"), F.explode(F.array(shared)).alias("shared"))
        .select("first_a", "first_b", (F.col("shared") / (F.col("a") + F.col("b") - F.col("shared"))).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    copied = members.where("url = first and copies > 1").select(
        F.col("first").alias("first_a"), F.col("first").alias("first_b"), F.lit(1.0).alias("similarity"))
    return (
        similar.unionByName(copied)
        .join(members.select(F.col("first").alias("first_a"), F.col("url").alias("a")), "first_a")
        .join(members.select(F.col("first").alias("first_b"), F.col("url").alias("b")), "first_b")
        .where("first_a < first_b or a < b")
        .select(F.least("a", "b").alias("url_a"), F.greatest("a", "b").alias("url_b"), "similarity")
    )
