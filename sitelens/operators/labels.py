"""Human labels on crawled pages: consensus and rule-quality measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.rules import CATEGORY_KEYWORDS
from sitelens.operators.links import link_categories
from sitelens.sources.seeds import trim_unicode


def label_consensus(labels: DataFrame) -> DataFrame:
    """One agreed label per (url, kind): the most frequent value, ties to the
    first in code-point order, with the number of votes and the agreement.

    Values are compared trimmed and lower-cased.  Counting per value first and
    then per page keeps both aggregations partial (map-side combined), so a
    page with very many labels does not gather them in one task.
    """
    per_value = (
        labels.select("url", "kind", F.lower(trim_unicode(F.col("value"))).alias("value"))
        .groupBy("url", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_value.groupBy("url", "kind")
        .agg(
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("best"),
            F.sum("n").alias("votes"),
        )
        .select(
            "url", "kind", F.col("best.value").alias("value"), F.col("votes").cast("bigint").alias("votes"),
            (-F.col("best.neg") / F.col("votes")).cast("double").alias("agreement"),
        )
    )


def language_accuracy(consensus: DataFrame, languages: DataFrame) -> DataFrame:
    """Per labelled language: pages, correct and accuracy of ``languages``
    (url, lang) against the consensus language labels; ``und`` is wrong."""
    labelled = consensus.where(F.col("kind") == "language").select("url", F.col("value").alias("label"))
    return (
        labelled.join(languages.select("url", "lang"), "url")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("lang") == F.col("label")).alias("correct"))
        .select("label", "pages", "correct", (F.col("correct") / F.col("pages")).alias("accuracy"))
    )


def link_label_quality(consensus: DataFrame) -> DataFrame:
    """Precision and recall of the keyword link categories, applied to each
    labelled URL itself, against the consensus page-type labels."""
    typed = consensus.where(F.col("kind") == "page_type").select(
        F.col("value").alias("label"), link_categories(F.col("url")).alias("cats")
    )
    counts = []
    for cat in CATEGORY_KEYWORDS:
        hit = F.array_contains("cats", cat)
        is_label = F.col("label") == cat
        counts += [
            F.count_if(is_label & hit).alias(f"{cat}_tp"),
            F.count_if(~is_label & hit).alias(f"{cat}_fp"),
            F.count_if(is_label & ~hit).alias(f"{cat}_fn"),
        ]
    totals = typed.agg(*counts)
    rows = F.array(*[
        F.struct(F.lit(cat).alias("category"), F.col(f"{cat}_tp").alias("tp"),
                 F.col(f"{cat}_fp").alias("fp"), F.col(f"{cat}_fn").alias("fn"))
        for cat in CATEGORY_KEYWORDS
    ])

    def ratio(num: str, other: str):
        den = F.col(num) + F.col(other)
        return F.when(den > 0, F.col(num) / den)

    return totals.select(F.inline(rows)).select(
        "category", "tp", "fp", "fn", ratio("tp", "fp").alias("precision"), ratio("tp", "fn").alias("recall")
    )


# The consensus stated in SQL over the raw labels.
PAGE_LABEL_CONSENSUS_SQL = r"""
WITH cleaned AS (
  SELECT url, kind, lower(regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS value
  FROM page_labels),
counted AS (
  SELECT url, kind, value, count(*) AS n FROM cleaned GROUP BY url, kind, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url, kind ORDER BY n DESC, value) AS rk,
         sum(n) OVER (PARTITION BY url, kind) AS votes
  FROM counted)
SELECT url, kind, value, CAST(votes AS BIGINT) AS votes, n / votes AS agreement
FROM ranked WHERE rk = 1
"""
