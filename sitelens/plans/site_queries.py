"""Queries over the crawl and the site seeds, each ``(spark, base) -> DataFrame``.

``base`` is the folder that holds the input tables.  Each function builds a
lazy plan; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.functions.exprs import with_facts
from sitelens.operators import contacts, language, links, text
from sitelens.operators import dates as date_ops
from sitelens.operators import money as money_ops
from sitelens.plans.site_profiles import SitePlan, sections_of
from sitelens.sources import crawl, seeds, sinks
from sitelens.sources.tables import Tables


def site_plan(spark: SparkSession, base: str) -> SitePlan:
    t = Tables(spark, base)
    return SitePlan(t.company_sites, t.crawl_pages, t.stopwords)


def loaded_pages(spark: SparkSession, base: str) -> DataFrame:
    return crawl.loaded_pages(Tables(spark, base).crawl_pages)


# -- snapshot and seeds -------------------------------------------------------

def latest_pages(spark: SparkSession, base: str) -> DataFrame:
    """Crawl snapshot: the current version of each fetched URL."""
    return crawl.latest_pages(Tables(spark, base).crawl_pages)


def ok_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages that may contribute links: status 200 with html."""
    return crawl.ok_pages(latest_pages(spark, base))


def scan_sites(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Company seeds with normalised website, host and validity.

    Invalid rows are written with their raw value to the folder ``quarantine``, by default a new one.
    """
    sites = Tables(spark, base).company_sites
    sinks.write_quarantine(spark, seeds.site_quarantine(sites), quarantine)
    return seeds.scan_sites(sites)


def scan_news(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """News seeds with trimmed URL, cleaned client id and validity; invalid rows as in :func:`scan_sites`."""
    news = Tables(spark, base).news_links
    sinks.write_quarantine(spark, seeds.news_quarantine(news), quarantine)
    return seeds.scan_news(news)


def dedup_seeds(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised websites with the seed rows listing them."""
    return seeds.dedup_seeds(Tables(spark, base).company_sites)


def seed_pages(spark: SparkSession, base: str) -> DataFrame:
    """Valid site seeds whose homepage loads, with the page's status and size."""
    return site_plan(spark, base).seed_pages


# -- page text and elements ---------------------------------------------------

def page_text(spark: SparkSession, base: str, sep: str = " ") -> DataFrame:
    """Visible text of each loaded page."""
    return text.page_text(loaded_pages(spark, base), sep)


def page_elements(spark: SparkSession, base: str) -> DataFrame:
    """Title, heading and time elements in document order."""
    return text.page_elements(loaded_pages(spark, base))


def descriptive_headings(spark: SparkSession, base: str) -> DataFrame:
    """Headings with at least three words."""
    return text.descriptive_headings(page_elements(spark, base))


def page_description(spark: SparkSession, base: str) -> DataFrame:
    """First descriptive heading of each loaded page."""
    return text.page_description(loaded_pages(spark, base))


def page_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of each loaded page by function-word counts."""
    return language.page_language(page_text(spark, base), Tables(spark, base).stopwords)


def host_languages(spark: SparkSession, base: str) -> DataFrame:
    """Number of loaded pages per host and language."""
    pages = loaded_pages(spark, base)
    texts = pages.select("url", "host", markup.visible_text("html").alias("text"))
    langs = language.page_language(texts, Tables(spark, base).stopwords)
    return langs.groupBy("host", "lang").agg(F.count(F.lit(1)).alias("pages"))


# -- links --------------------------------------------------------------------

def extract_links(spark: SparkSession, base: str) -> DataFrame:
    """Every href value of every loaded page in order."""
    return links.extract_links(loaded_pages(spark, base))


def internal_links(spark: SparkSession, base: str) -> DataFrame:
    """Links that stay on the page's own site by the prefix rule."""
    return links.internal_links(extract_links(spark, base))


def drop_asset_links(spark: SparkSession, base: str) -> DataFrame:
    """Internal links that are not asset files."""
    return links.drop_asset_links(internal_links(spark, base))


def resolve_links(spark: SparkSession, base: str) -> DataFrame:
    """Subpage links made absolute against their page's origin."""
    return links.resolve_links(drop_asset_links(spark, base))


def english_variants(spark: SparkSession, base: str) -> DataFrame:
    """Two English-version candidates of each non-English site."""
    return site_plan(spark, base).variants


def discover_subpages(spark: SparkSession, base: str) -> DataFrame:
    """Depth-one subpage links of each site's homepage and English variants."""
    return site_plan(spark, base).subpage_links


def merge_variant_links(spark: SparkSession, base: str) -> DataFrame:
    """Homepage links followed by the variants' links, numbered per site."""
    ordered = F.array_sort(F.collect_list(F.struct("variant", "pos", "link")))
    return (
        discover_subpages(spark, base)
        .groupBy("website")
        .agg(ordered.alias("links"))
        .select("website", F.posexplode("links").alias("seq", "l"))
        .select("website", F.col("seq").cast("int").alias("seq"), "l.variant", "l.link")
    )


def classify_links(spark: SparkSession, base: str) -> DataFrame:
    """Discovered links labelled contact, legal or about."""
    return links.classify_links(discover_subpages(spark, base)).select(
        "website", "variant", "pos", "link", "category"
    )


def dedup_near_links(spark: SparkSession, base: str) -> DataFrame:
    """Greedy near-duplicate removal of each site's links."""
    return links.walk_site_links(discover_subpages(spark, base), near=True, anchors=False)


def dedup_anchor_links(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeats and ``X/#fragment`` after a kept ``X`` removed."""
    return links.walk_site_links(discover_subpages(spark, base), near=False, anchors=True)


def site_sections(spark: SparkSession, base: str) -> DataFrame:
    """Per site, the contact, legal and about pages in link order."""
    return site_plan(spark, base).site_facts.select("website", "contact_pages", "legal_pages", "about_us_pages")


def crawl_frontier(spark: SparkSession, base: str) -> DataFrame:
    """Per site, the pages searched for contacts."""
    return site_plan(spark, base).frontier


def frontier_pages(spark: SparkSession, base: str) -> DataFrame:
    """Frontier pages that load."""
    return site_plan(spark, base).frontier_pages


# -- contacts -----------------------------------------------------------------

def extract_emails(spark: SparkSession, base: str) -> DataFrame:
    """E-mail addresses in the raw HTML of every loaded page."""
    return contacts.extract_emails(loaded_pages(spark, base))


def filter_emails(spark: SparkSession, base: str) -> DataFrame:
    """Found addresses without a blocked fragment."""
    return contacts.filter_emails(extract_emails(spark, base))


def extract_phones(spark: SparkSession, base: str) -> DataFrame:
    """Phone candidates in the visible text of every loaded page."""
    return contacts.extract_phones(page_text(spark, base, contacts.PHONE_TEXT_SEP))


def normalize_phones(spark: SparkSession, base: str) -> DataFrame:
    """Phone candidates reduced to digits and plus signs."""
    return contacts.normalize_phones(extract_phones(spark, base))


def filter_phones(spark: SparkSession, base: str) -> DataFrame:
    """Normalised phone candidates with 7 to 14 digits."""
    return contacts.filter_phones(normalize_phones(spark, base))


def prefer_international(spark: SparkSession, base: str) -> DataFrame:
    """Per site, international numbers only when the site has any."""
    plan = site_plan(spark, base)
    rows = plan.page_contacts.select("website", "url", F.explode("phones").alias("value"))
    return contacts.prefer_international(rows)


def site_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Union of e-mails and phone numbers over each site's searched pages."""
    return site_plan(spark, base).site_contacts


def distinct_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Exact repeats of a mention within a page collapsed: first pos and count."""
    html, between = "html", "\u0001"
    # The text is cleaned once; its two separators are put in afterwards.
    pages = with_facts(loaded_pages(spark, base), ["url", html], F.struct(markup.visible_text(html, between).alias("nodes")))
    body = F.replace("nodes", F.lit(between), F.lit(" "))
    phone_text = F.replace("nodes", F.lit(between), F.lit(contacts.PHONE_TEXT_SEP))
    kinds = F.array(
        F.struct(F.lit("link").alias("kind"), markup.hrefs(html).alias("values")),
        F.struct(F.lit("email").alias("kind"), contacts.emails_in(html).alias("values")),
        F.struct(F.lit("phone").alias("kind"),
                 F.transform(contacts.phone_candidates(phone_text), contacts.normalize_phone).alias("values")),
        F.struct(F.lit("money").alias("kind"), money_ops.money_in(body).alias("values")),
        F.struct(F.lit("date").alias("kind"), date_ops.dates_in(body).alias("values")),
    )
    return (
        pages.select("url", F.inline(kinds))
        .select("url", "kind", F.posexplode("values").alias("pos", "value"))
        .groupBy("url", "kind", "value")
        .agg(F.min("pos").cast("int").alias("pos"), F.count(F.lit(1)).alias("n"))
    )


# -- the job and its side tables ----------------------------------------------

def site_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Job 1: one contact profile per listed site whose homepage loads."""
    return site_plan(spark, base).profiles


def missing_pages(spark: SparkSession, base: str) -> DataFrame:
    """Seed and subpage URLs that could not be loaded, with the reason."""
    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)
    site_urls = plan.seeds.select(F.lit("site").alias("kind"), F.col("website").alias("ref"), F.col("website").alias("url"))
    news_urls = seeds.valid_news(t.news_links).select(
        F.lit("news").alias("kind"), F.col("news_url").alias("ref"), F.col("news_url").alias("url")
    )
    sub_urls = plan.frontier.where(~F.col("is_home")).select(F.lit("subpage").alias("kind"), F.col("website").alias("ref"), "url")
    urls = site_urls.unionByName(news_urls).unionByName(sub_urls).distinct()
    return plan.unloaded(urls).select("kind", "ref", "url", "reason", "error")


def crawl_rejects(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """One row per seed row that gives no output, with the reason.

    The rows are written to the folder ``quarantine``, by default a new one, and read from there.
    """
    t = Tables(spark, base)
    fetches = crawl.fetch_states(t.crawl_pages).select("url", "loaded")
    found = seeds.normalize_website(F.col("website"))
    sites = t.company_sites.select(
        F.lit("sites").alias("source"), F.col("listing_id").alias("id"), F.col("website").alias("raw"), found.alias("found")
    ).select("source", "id", "raw", "found.valid", F.col("found.website").alias("url"))
    news = t.news_links.select(
        F.lit("news").alias("source"), F.col("link_id").alias("id"), F.col("news_url").alias("raw"),
        seeds.valid_news_url(F.col("news_url")).alias("valid"), seeds.trim_unicode(F.col("news_url")).alias("url"))
    rows = sites.unionByName(news).join(fetches, "url", "left")
    reason = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("loaded").isNull(), F.lit("not_crawled"))
        .when(~F.col("loaded"), F.lit("failed"))
    )
    rejects = rows.select("source", "id", "raw", reason.alias("reason")).where(F.col("reason").isNotNull())
    return sinks.write_quarantine(spark, rejects, quarantine)


def site_contact_pages_missing(spark: SparkSession, base: str) -> DataFrame:
    """Contact, legal and about pages that a site links to but that were never fetched."""
    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)
    linked = plan.labelled.where(F.size("categories") > 0)
    unseen = linked.join(t.crawl_pages.select(F.col("url").alias("link")), "link", "left_anti")
    return sections_of(unseen, F.count_distinct("link").alias("missing"))


def profile_coverage(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of how complete the site profiles are."""
    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)
    p = plan.profiles
    seed_counts = seeds.scan_sites(t.company_sites).agg(
        F.count(F.lit(1)).alias("seeds"), F.count_if("valid").alias("valid_seeds")
    )
    prof = p.agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct("website").alias("sites"),
        F.count_if(F.size("emails") > 0).alias("with_emails"),
        F.count_if(F.size("phone_numbers") > 0).alias("with_phones"),
        F.count_if(F.col("candidate_description").isNotNull()).alias("with_description"),
        F.count_if(F.size("contact_pages") > 0).alias("with_contact"),
        F.count_if(F.size("legal_pages") > 0).alias("with_legal"),
        F.count_if(F.size("about_us_pages") > 0).alias("with_about"),
    )
    return seed_counts.crossJoin(prof).select(
        "seeds", "valid_seeds", "profiles", "sites", "with_emails", "with_phones", "with_description",
        "with_contact", "with_legal", "with_about", (F.col("valid_seeds") - F.col("profiles")).alias("missing"),
    )


def contact_index(spark: SparkSession, base: str) -> DataFrame:
    """From each e-mail address or phone number to the sites listing it."""
    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)
    prof = plan.profiles.join(plan.seeds.select("listing_id", "client_id"), "listing_id")
    kv = prof.select(
        "website", "client_id",
        F.inline(F.concat(
            F.transform("emails", lambda v: F.struct(F.lit("email").alias("kind"), v.alias("value"))),
            F.transform("phone_numbers", lambda v: F.struct(F.lit("phone").alias("kind"), v.alias("value"))),
        )),
    )
    return kv.groupBy("kind", "value").agg(
        F.array_sort(F.collect_set("website")).alias("websites"),
        F.array_sort(F.collect_set("client_id")).alias("clients"),
        F.count_distinct("website").alias("n"),
    )


def approx_email_domains(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct addresses and pages per e-mail domain (HyperLogLog)."""
    found = filter_emails(spark, base)
    return (
        found.select("url", "value", F.substring_index("value", "@", -1).alias("domain"))
        .groupBy("domain")
        .agg(
            F.approx_count_distinct("value", 0.01).cast("double").alias("addresses"),
            F.approx_count_distinct("url", 0.01).cast("double").alias("pages"),
        )
    )


# Seeds whose homepage loads, in SQL over the raw tables.
SEED_PAGES_SQL = """
SELECT s.listing_id, s.website, p.status, p.fetch_id, length(p.html) AS html_chars
FROM (""" + seeds.SCAN_SITES_SQL + """) s
JOIN (""" + crawl.LATEST_PAGES_SQL + """) p ON p.url = s.website
WHERE s.valid AND p.html IS NOT NULL
"""
