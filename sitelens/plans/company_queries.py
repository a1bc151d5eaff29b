"""Queries that combine both jobs or look across the whole crawl.

Each function is ``(spark, base) -> DataFrame`` with ``base`` the folder of
the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.operators import graphs, keywords, labels, language, neighbours, similarity, text
from sitelens.plans.site_profiles import SitePlan
from sitelens.plans.funding_rounds import RoundsPlan
from sitelens.session import ensure_checkpoint_dir
from sitelens.sources import crawl, seeds
from sitelens.sources.tables import Tables


def _site_plan(spark: SparkSession, base: str) -> SitePlan:
    t = Tables(spark, base)
    return SitePlan(t.company_sites, t.crawl_pages, t.stopwords)


def _clean_client(c):
    trimmed = seeds.trim_unicode(c)
    return F.when(trimmed != "", trimmed)


def company_facts(spark: SparkSession, base: str) -> DataFrame:
    """Per client: contacts of its sites joined with its latest funding round.

    Profiles and rounds are stored first, as several steps read them and each would read the pages again.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)
    rounds = RoundsPlan(t.news_links, t.crawl_pages).rounds
    site_clients = seeds.scan_sites(t.company_sites).select("listing_id", _clean_client(F.col("client_id")).alias("client_id"))
    profiles = plan.profiles.join(site_clients, "listing_id").where(F.col("client_id").isNotNull()).checkpoint()
    empty = F.array().cast("array<string>")

    first_site = profiles.groupBy("client_id").agg(
        F.min_by(F.struct("website", "candidate_description"), F.col("listing_id")).alias("first")
    )
    emails = profiles.select("client_id", F.explode("emails").alias("v")).groupBy("client_id").agg(
        F.array_sort(F.collect_set("v")).alias("emails")
    )
    phones = profiles.select("client_id", F.explode("phone_numbers").alias("v")).groupBy("client_id").agg(
        F.array_sort(F.collect_set("v")).alias("phone_numbers")
    )
    r = rounds.select(_clean_client(F.col("client_id")).alias("client_id"), "news_url", "link_id", "funding", "date") \
        .where(F.col("client_id").isNotNull()).checkpoint()
    latest = r.groupBy("client_id").agg(
        F.count_distinct("news_url").alias("articles"),
        F.max_by(
            F.struct("funding", "date"),
            F.when(F.col("date").isNotNull(), F.struct("date", (-F.col("link_id")).alias("neg_link"))),
        ).alias("latest"),
    )
    clients = profiles.select("client_id").unionByName(r.select("client_id")).distinct()
    return (
        clients.join(first_site, "client_id", "left")
        .join(emails, "client_id", "left")
        .join(phones, "client_id", "left")
        .join(latest, "client_id", "left")
        .select(
            "client_id",
            F.col("first.website").alias("website"),
            F.col("first.candidate_description").alias("candidate_description"),
            F.coalesce("emails", empty).alias("emails"),
            F.coalesce("phone_numbers", empty).alias("phone_numbers"),
            F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
            F.when(F.col("latest.date").isNotNull(), F.col("latest.funding")).alias("latest_funding"),
            F.col("latest.date").alias("latest_date"),
        )
    )


def _homepage_docs(plan: SitePlan) -> DataFrame:
    """(website, text) of each distinct seeded site's loaded homepage."""
    return plan.home_pages.select("website", markup.visible_text("html").alias("text"))


def description_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Top five TF-IDF keywords of each site's homepage."""
    plan = _site_plan(spark, base)
    scores = keywords.tfidf(_homepage_docs(plan), plan.stopwords, doc="website")
    return keywords.top_terms(scores, 5, doc="website")


def ranked_description(spark: SparkSession, base: str) -> DataFrame:
    """Site description: the homepage heading whose words weigh most by TF-IDF."""
    plan = _site_plan(spark, base)
    scores = keywords.tfidf(_homepage_docs(plan), plan.stopwords, doc="website")
    candidates = text.descriptive_headings(text.page_elements(plan.home_pages.withColumnRenamed("website", "url")))
    best = keywords.rank_candidates(
        candidates.select(F.col("url").alias("website"), "pos", "text"), scores, plan.stopwords, doc="website"
    )
    return plan.sites.join(best, "website", "left").select(
        "website", F.col("text").alias("description"), F.col("score").cast("double").alias("score")
    )


def similar_sites(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each site the ``k`` others whose homepage text is most alike."""
    ensure_checkpoint_dir(spark)
    plan = _site_plan(spark, base)
    docs = _homepage_docs(plan).checkpoint()
    scores = keywords.tfidf(docs, plan.stopwords, doc="website").where("score > 0").withColumnRenamed("website", "doc").checkpoint()
    # Mirrored homepages are compared once, under the first of their websites.
    version = docs.select("website", F.sha2("text", 256).alias("version"))
    first = version.groupBy("version").agg(F.min("website").alias("doc"))
    weighed = scores.select("doc", F.lit(True).alias("weighed")).distinct()
    members = version.join(first, "version").join(weighed, "doc", "left").select("doc", F.col("website").alias("copy"), "weighed").checkpoint()
    similar = neighbours.most_similar(scores.join(first, "doc", "left_semi"), k)
    return neighbours.with_copies(similar, members, k).select(
        F.col("doc").alias("website"), F.col("rank").cast("int").alias("site_rank"), F.col("other").alias("similar_site"), "similarity")


def shared_contact_groups(spark: SparkSession, base: str, max_sites: int = 20) -> DataFrame:
    """Connected groups of sites that share an e-mail address or phone number."""
    ensure_checkpoint_dir(spark)
    profiles = _site_plan(spark, base).profiles
    sites = profiles.select("website").distinct()
    values = profiles.select("website", F.explode(F.concat("emails", "phone_numbers")).alias("value"))
    return graphs.shared_contact_groups(sites, values, max_sites)


def near_duplicate_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of loaded pages whose 5-token shingle sets have Jaccard >= 0.7."""
    ensure_checkpoint_dir(spark)
    pages = crawl.loaded_pages(Tables(spark, base).crawl_pages)
    texts = pages.select("url", markup.visible_text("html").alias("text"))
    return similarity.near_duplicate_pairs(texts)


# -- human labels ---------------------------------------------------------------

def page_label_consensus(spark: SparkSession, base: str) -> DataFrame:
    """One agreed label per page and label kind."""
    return labels.label_consensus(Tables(spark, base).page_labels)


def language_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the function-word language rule against human labels."""
    t = Tables(spark, base)
    pages = crawl.loaded_pages(t.crawl_pages)
    texts = pages.select("url", markup.visible_text("html").alias("text"))
    langs = language.page_language(texts, t.stopwords)
    return labels.language_accuracy(labels.label_consensus(t.page_labels), langs)


def link_label_quality(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the keyword link categories against page types."""
    return labels.link_label_quality(labels.label_consensus(Tables(spark, base).page_labels))
