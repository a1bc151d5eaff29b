"""Queries that steer the crawl or look back over all its fetches.

Each function is ``(spark, base) -> DataFrame`` with ``base`` the folder of the input tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.operators import contacts
from sitelens.operators.ranking import number_in_groups
from sitelens.plans.site_profiles import SitePlan
from sitelens.session import ensure_checkpoint_dir
from sitelens.sources import seeds
from sitelens.sources.tables import Tables

MAX_AGE_DAYS = 90
# Reasons to fetch a page, most urgent first.
REASONS = ("new", "failed", "stale")


def recrawl_plan(spark: SparkSession, base: str, now: datetime | None = None, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Pages that the jobs need and lack or have only in an old version, paced by host.

    ``delay_s`` is when to fetch a page, in seconds after the start of the run: each host is asked
    once a second, for new pages first, then for failed and for old ones, the oldest try first.
    ``now`` is the time of the latest fetch by default.
    """
    ensure_checkpoint_dir(spark)
    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)
    needed = (
        plan.seeds.select(F.col("website").alias("url"))
        .union(seeds.valid_news(t.news_links).select("news_url"))
        .union(plan.variants.select("url"))
        .union(plan.frontier.select("url"))
        .distinct()
    )
    tries = t.crawl_pages.groupBy("url").agg(
        F.max("fetched_at").alias("last_try"), F.max(F.when(F.col("html").isNotNull(), F.col("fetched_at"))).alias("loaded_at"))
    clock = t.crawl_pages.agg(F.coalesce(F.lit(now).cast("timestamp"), F.max("fetched_at")).alias("now"))
    old = F.col("loaded_at") < F.col("now") - F.make_dt_interval(F.lit(max_age_days))
    urgency = F.when(F.isnull("last_try"), 0).when(F.isnull("loaded_at"), 1).when(old, 2)
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    due = (
        needed.join(tries, "url", "left").crossJoin(F.broadcast(clock))
        .select("url", host.alias("host"), urgency.alias("urgency"), "last_try").where("urgency is not null")
    )
    paced = number_in_groups(due, "host", [F.col("urgency"), F.col("last_try"), F.col("url")], "delay_s")
    reason = F.element_at(F.array(*map(F.lit, REASONS)), F.col("urgency") + 1).alias("reason")
    return paced.select("url", "host", reason, "last_try", "delay_s")


def contact_history(spark: SparkSession, base: str) -> DataFrame:
    """When each e-mail address and phone number was first and last seen on a host.

    A page that didn't change between fetches has the same HTML, so contacts are extracted once
    per distinct HTML and joined back to the fetches that delivered it.
    """
    loaded = Tables(spark, base).crawl_pages.where("html is not null").withColumn("version", F.sha2("html", 256))
    fetches = loaded.select("fetch_id", "url", "host", "fetched_at", "version").distinct()
    # One row per page and version, so that a version with many fetches is joined once.
    shown = fetches.groupBy("host", "url", "version").agg(
        F.min("fetched_at").alias("first_seen"), F.max(F.struct("fetched_at", "fetch_id")).alias("last"), F.count("*").alias("fetches"))
    shown = shown.withColumn("current", F.col("last") == F.max("last").over(Window.partitionBy("url")))
    emails = F.filter(contacts.emails_in("html"), lambda e: contacts.email_allowed(e))
    phones = contacts.valid_phones_in(markup.visible_text("html", contacts.PHONE_TEXT_SEP))
    kinds = F.array(
        F.struct(F.lit("email").alias("kind"), F.array_distinct(emails).alias("found")),
        F.struct(F.lit("phone").alias("kind"), F.array_distinct(phones).alias("found")))
    facts = (
        loaded.groupBy("version").agg(F.any_value("html").alias("html"))
        .select("version", F.inline(kinds)).select("version", "kind", F.explode("found").alias("value"))
    )
    by_page = shown.join(facts, "version").groupBy("host", "kind", "value", "url").agg(
        F.min("first_seen").alias("first_seen"), F.max("last.fetched_at").alias("last_seen"),
        F.sum("fetches").alias("fetches"), F.bool_or("current").alias("current"))
    return by_page.groupBy("host", "kind", "value").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("fetches").alias("fetches"),
        F.count("*").alias("pages"), F.bool_or("current").alias("current"))


def page_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each page's visible text, with the time span in which it was shown.

    Text is extracted once per distinct HTML, and versions are told apart by a digest of the text.
    """
    ensure_checkpoint_dir(spark)
    loaded = Tables(spark, base).crawl_pages.where("html is not null").withColumn("html_key", F.sha2("html", 256))
    texts = (
        loaded.groupBy("html_key").agg(F.any_value("html").alias("html"))
        .select("html_key", F.explode(F.array(markup.visible_text("html"))).alias("text"))
        .select("html_key", "text", F.sha2("text", 256).alias("text_key")).checkpoint()
    )
    fetches = loaded.select("fetch_id", "url", "fetched_at", "html_key").distinct().join(texts.drop("text"), "html_key")
    in_order = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    starts = F.coalesce(F.col("text_key") != F.lag("text_key").over(in_order), F.lit(True)).cast("int")
    runs = fetches.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_order).cast("int"))
    versions = runs.groupBy("url", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"), F.min("html_key").alias("html_key"))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.withColumn("valid_to", following).join(texts, "html_key").select(
        "url", "version", "text", "valid_from", "valid_to", "fetches")
