"""Classifiers trained on the human page labels, and the snapshot comparison query.

Each ``*_model`` function returns (model, holdout, rows to score), so that the
held-out quality can be measured next to the predictions; the query functions
``(spark, base) -> DataFrame`` return the predictions only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.operators import classify, labels
from sitelens.plans.site_profiles import PROFILE_COLUMNS, SitePlan
from sitelens.sources import crawl, seeds
from sitelens.sources.tables import Tables

PAGE_TYPES = ("home", "contact", "legal", "about", "other")


def _consensus(t: Tables, kind: str) -> DataFrame:
    return labels.label_consensus(t.page_labels).where(F.col("kind") == kind).select("url", F.col("value").alias("label"))


def _page_texts(t: Tables, urls: DataFrame | None = None) -> DataFrame:
    """Texts of all loaded pages, or of those in ``urls(url)`` without cleaning any other page."""
    rows = t.crawl_pages if urls is None else t.crawl_pages.join(urls, "url", "left_semi")
    pages = crawl.loaded_pages(rows)
    return pages.select("url", "host", markup.visible_text("html").alias("text"))


def page_language_model(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Language classifier over page words, trained on consensus language labels."""
    t = Tables(spark, base)
    known = _consensus(t, "language")

    def tokens(texts: DataFrame) -> DataFrame:
        return texts.where(F.col("text") != "").select("url", classify.word_tokens(F.col("text")).alias("tokens"))

    texts = tokens(_page_texts(t))
    labelled = tokens(_page_texts(t, known.select("url"))).join(known, "url").withColumn("id", F.col("url"))
    train, holdout = classify.split_labelled(labelled)
    return classify.fit_classifier(train, method="bayes"), holdout, texts


def learned_page_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of every loaded page with text, from the trained classifier."""
    model, _, texts = page_language_model(spark, base)
    return classify.predict(model, texts).select("url", F.col("predicted").alias("lang"))


def _site_hosts(t: Tables) -> DataFrame:
    """Hosts of valid site seeds and of their ``.en`` variants."""
    valid = seeds.valid_sites(t.company_sites)
    variant = F.regexp_replace(F.col("host"), r"\.[^.]{2,5}$", ".en")
    return valid.select(F.explode(F.array("host", variant)).alias("host")).distinct()


def page_type_model(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Page-type classifier over the URL path tokens of each page.

    The path carries the type in every language (kontakt, impressum,
    datenschutz, qui-nous-sommes, ...) and the depth marker tells homepages
    apart; adding the page words as features lowered held-out macro F1
    (0.80 against 0.88), as body text is dominated by shared site templates.
    """
    t = Tables(spark, base)
    pages = crawl.loaded_pages(t.crawl_pages).select("url", "host").join(_site_hosts(t), "host", "left_semi")
    rows = pages.select("url", classify.url_tokens(F.col("url")).alias("tokens"))
    labelled = rows.join(_consensus(t, "page_type").where(F.col("label").isin(*PAGE_TYPES)), "url").withColumn("id", F.col("url"))
    train, holdout = classify.split_labelled(labelled)
    return classify.fit_classifier(train), holdout, rows


def learned_page_type(spark: SparkSession, base: str) -> DataFrame:
    """Page type and its probability for every loaded page of a company site."""
    model, _, rows = page_type_model(spark, base)
    return classify.predict(model, rows).select(
        "url", F.col("predicted").alias("page_type"), F.col("probability").cast("double").alias("probability")
    )


def site_sector_model(spark: SparkSession, base: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Sector classifier over homepage content words, trained on labelled homepages.

    Function words of every language are removed first (``StopWordsRemover``
    with the stop-word table, which has a fixed size, so its words are read
    once into the model), leaving the sector vocabulary to the features.
    """
    from pyspark.ml.feature import StopWordsRemover

    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)
    function_words = [r.w for r in t.stopwords.select(F.lower("word").alias("w")).distinct().collect()]
    words = classify.word_tokens(markup.visible_text("html"))
    homes = plan.home_pages.select("website", F.filter(words, lambda w: F.length(w) >= 3).alias("words"))
    remover = StopWordsRemover(inputCol="words", outputCol="tokens", stopWords=function_words, caseSensitive=True)
    homes = remover.transform(homes).drop("words")
    labelled = homes.join(_consensus(t, "sector").withColumnRenamed("url", "website"), "website").withColumn(
        "id", F.col("website")
    )
    train, holdout = classify.split_labelled(labelled)
    return classify.fit_classifier(train), holdout, homes


def learned_site_sector(spark: SparkSession, base: str) -> DataFrame:
    """Business sector of each company site with a loaded homepage."""
    model, _, homes = site_sector_model(spark, base)
    return classify.predict(model, homes).select("website", F.col("predicted").alias("sector"))


# -- profile changes between two points of the crawl -----------------------------

def _snapshot_profiles(t: Tables, until: dt.datetime) -> DataFrame:
    return SitePlan(t.company_sites, t.crawl_pages.where(F.col("fetched_at") <= until), t.stopwords).profiles


def profile_changes(spark: SparkSession, base: str, t1: dt.datetime | None = None, t2: dt.datetime | None = None) -> DataFrame:
    """Profiles that differ between crawl snapshots at ``t1`` and ``t2``.

    By default ``t2`` is the latest fetch and ``t1`` the middle of the fetch
    time range (two values reach the driver).
    """
    t = Tables(spark, base)
    if t1 is None or t2 is None:
        lo, hi = t.crawl_pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        t1 = t1 or lo + (hi - lo) / 2
        t2 = t2 or hi
    fields = [c for c in PROFILE_COLUMNS if c != "listing_id"]
    old = _snapshot_profiles(t, t1).select("listing_id", F.struct(*fields).alias("o"))
    new = _snapshot_profiles(t, t2).select("listing_id", F.struct(*fields).alias("n"))
    both = old.join(new, "listing_id", "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in fields
    ]))
    change = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        "listing_id",
        change.alias("change"),
        differing.alias("fields"),
        F.col("o.emails").alias("old_emails"),
        F.col("n.emails").alias("new_emails"),
        F.col("o.phone_numbers").alias("old_phone_numbers"),
        F.col("n.phone_numbers").alias("new_phone_numbers"),
    ).where((F.col("change") != "changed") | (F.size("fields") > 0))
