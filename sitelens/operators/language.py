"""Page language by counting function words, and English-version candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens: maximal runs of Unicode letters and combining marks.
TOKEN_PATTERN = r"[\p{L}\p{M}]+"


def tokens(text):
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def page_language(texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Language of each text: the language whose function words occur most.

    ``texts`` has a unique ``url``, ``text``, and any columns to carry along.  Tokens are joined
    to the stop-word table, which has a fixed size (a few hundred words) and is broadcast, then
    counted per (url, language).  Other tokens count for no language, which keeps texts without
    function words in the one pass.  Ties go to the alphabetically first code; no evidence
    gives ``und`` with score 0.
    """
    words = F.broadcast(stopwords.select(F.lower("word").alias("token"), "lang").distinct())
    kept = [c for c in texts.columns if c != "text"]
    return (
        texts.select(*kept, F.explode_outer(tokens(F.col("text"))).alias("token"))
        .join(words, "token", "left")
        .groupBy(*kept, "lang").agg(F.count("lang").alias("score"))
        .groupBy(*kept).agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("lang"))).alias("b"))
        .select(*kept, F.coalesce("b.lang", F.lit("und")).alias("lang"), (-F.col("b.neg")).alias("score"))
    )


def english_variants(sites: DataFrame) -> DataFrame:
    """Two candidate URLs of an English version for each given site.

    ``sites`` has ``website``.  Variant 1 swaps a final ``.xx`` ending (a dot
    and 2-5 non-space characters) for ``.en``; variant 2 appends ``en``.
    """
    v1 = F.regexp_replace(F.col("website"), r"\.\S{2,5}$", ".en")
    v2 = F.concat(F.col("website"), F.lit("en"))
    return sites.select(
        "website",
        F.inline(F.array(
            F.struct(F.lit(1).alias("variant"), v1.alias("url")),
            F.struct(F.lit(2).alias("variant"), v2.alias("url")),
        )),
    )
