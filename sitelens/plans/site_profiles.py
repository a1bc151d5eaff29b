"""Job 1: one contact profile per listed company site whose homepage loads.

Stages and their exchanges:

1. Snapshot: ``crawl_pages`` restricted to the hosts of the seeded sites and
   of their English variants (every page the job reads lives there, so news
   hosts are skipped), aggregated on ``url`` (the only shuffle of HTML).
   Every later join with the snapshot is on ``url``; the snapshot side keeps
   its partitioning, so only the small side (seeds, bases, frontier) moves,
   or is broadcast when adaptive execution measures it small enough.
2. Homepages: valid seeds joined to loaded pages; language and description
   are computed on the joined rows (only homepages are read).
3. Subpage links: the homepage and, for non-English sites, two English
   variants; per base page an array expression extracts, filters and resolves
   links without a shuffle.
4. Walk: links grouped by ``website`` and folded in order (bounded by the
   links of three pages), then classified.
5. Frontier: first links, categorised links and the homepage; joined to the
   snapshot on ``url``; contacts are extracted on the joined rows and reduced
   to compact arrays before the per-site aggregation.
6. Profiles: per seed row, the site facts joined on ``website``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.functions.rules import FRONTIER_CAP
from sitelens.operators import contacts, language, links, text
from sitelens.sources import crawl, seeds

PROFILE_COLUMNS = [
    "listing_id", "website", "emails", "phone_numbers", "candidate_description",
    "contact_pages", "legal_pages", "about_us_pages",
]


def _sorted_distinct(values):
    return F.array_sort(F.array_distinct(values))


class SitePlan:
    """Lazily built DataFrames of the site-profile job over one snapshot."""

    def __init__(self, company_sites: DataFrame, crawl_pages: DataFrame, stopwords: DataFrame,
                 cap: int = FRONTIER_CAP):
        self.company_sites = company_sites
        self.crawl_pages = crawl_pages
        self.stopwords = stopwords
        self.cap = cap

    # -- snapshot and seeds ---------------------------------------------------
    def loaded_pages(self, urls: DataFrame) -> DataFrame:
        """Snapshot rows of the pages at ``urls`` (``url``) that loaded."""
        fetches = crawl.latest_fetches(self.crawl_pages.join(urls.select("url").distinct(), "url", "left_semi"))
        return fetches.where("loaded").select(*crawl.SNAPSHOT_COLUMNS)

    @cached_property
    def first_urls(self) -> DataFrame:
        """The URLs that each seed leads to by itself: its homepage and English variants."""
        home = self.seeds.select("website", F.col("website").alias("url"))
        return home.unionByName(language.english_variants(self.seeds.select("website")).select("website", "url"))

    @cached_property
    def loaded(self) -> DataFrame:
        """Loaded homepages and English variants."""
        return self.loaded_pages(self.first_urls)

    @cached_property
    def seeds(self) -> DataFrame:
        return seeds.valid_sites(self.company_sites)

    @cached_property
    def seed_pages(self) -> DataFrame:
        """Valid seed rows whose homepage loads: listing_id, website, status, fetch_id, html_chars."""
        pages = self.loaded.select(
            F.col("url").alias("website"), "status", "fetch_id", F.length("html").alias("html_chars")
        )
        return self.seeds.join(pages, "website").select("listing_id", "website", "status", "fetch_id", "html_chars")

    @cached_property
    def sites(self) -> DataFrame:
        return self.seed_pages.select("website").distinct()

    @cached_property
    def home_pages(self) -> DataFrame:
        """Loaded homepage of each site: website, status, html."""
        return self.loaded.join(self.sites, self.loaded["url"] == self.sites["website"], "left_semi").select(
            F.col("url").alias("website"), "status", "html"
        )

    @cached_property
    def home_facts(self) -> DataFrame:
        """website, lang, candidate_description of each site's homepage."""
        homes = self.home_pages.select(
            "website",
            markup.visible_text("html").alias("text"),
            text.first_description("html").alias("candidate_description"),
        )
        lang = language.page_language(homes.select(F.col("website").alias("url"), "text"), self.stopwords)
        return homes.join(lang.withColumnRenamed("url", "website"), "website").select(
            "website", "lang", "candidate_description"
        )

    # -- link discovery -------------------------------------------------------
    @cached_property
    def variants(self) -> DataFrame:
        non_english = self.home_facts.where(F.col("lang") != "en").select("website")
        return language.english_variants(non_english)

    @cached_property
    def bases(self) -> DataFrame:
        home = self.sites.select("website", F.lit(0).alias("variant"), F.col("website").alias("base_url"))
        return home.unionByName(self.variants.withColumnRenamed("url", "base_url"))

    @cached_property
    def subpage_links(self) -> DataFrame:
        """website, variant, base_url, pos, link of every kept link per base."""
        ok = self.loaded.where(F.col("status") == 200).select(F.col("url").alias("base_url"), "html")
        return (
            self.bases.join(ok, "base_url")
            .select("website", "variant", "base_url",
                    F.posexplode(links.base_links("html", "base_url")).alias("pos", "link"))
            .withColumn("pos", F.col("pos").cast("int"))
        )

    @cached_property
    def kept_links(self) -> DataFrame:
        """Links kept by the near-duplicate and anchor walk: website, pos, link."""
        return links.walk_site_links(self.subpage_links)

    @cached_property
    def labelled(self) -> DataFrame:
        """Kept links with their categories as an array."""
        return self.kept_links.withColumn("categories", links.link_categories(F.col("link")))

    @cached_property
    def sections(self) -> DataFrame:
        return sections_of(self.labelled)

    @cached_property
    def frontier(self) -> DataFrame:
        """website, url, in_cap, categorised, is_home."""
        from_links = self.labelled.select(
            "website",
            F.col("link").alias("url"),
            (F.col("pos") < self.cap).alias("in_cap"),
            (F.size("categories") > 0).alias("categorised"),
            F.lit(False).alias("is_home"),
        ).where("in_cap OR categorised")
        home = self.sites.select(
            "website", F.col("website").alias("url"), F.lit(False).alias("in_cap"),
            F.lit(False).alias("categorised"), F.lit(True).alias("is_home"),
        )
        return from_links.unionByName(home).groupBy("website", "url").agg(
            F.bool_or("in_cap").alias("in_cap"),
            F.bool_or("categorised").alias("categorised"),
            F.bool_or("is_home").alias("is_home"),
        )

    @cached_property
    def frontier_joined(self) -> DataFrame:
        return self.frontier.select("website", "url").join(self.loaded_pages(self.frontier), "url")

    @cached_property
    def frontier_pages(self) -> DataFrame:
        return self.frontier_joined.select("website", "url", "status", "fetch_id")

    @cached_property
    def page_contacts(self) -> DataFrame:
        """website, url, emails (filtered), phones (normalised, valid length)."""
        return self.frontier_joined.select(
            "website",
            "url",
            F.filter(contacts.emails_in("html"), lambda e: contacts.email_allowed(e)).alias("emails"),
            contacts.valid_phones_in(markup.visible_text("html", contacts.PHONE_TEXT_SEP)).alias("phones"),
        )

    @cached_property
    def site_contacts(self) -> DataFrame:
        per_site = self.page_contacts.groupBy("website").agg(
            F.flatten(F.collect_list(F.array_distinct("emails"))).alias("emails"),
            F.flatten(F.collect_list(F.array_distinct("phones"))).alias("phones"),
        )
        return self.sites.join(per_site, "website", "left").select(
            "website",
            _sorted_distinct(F.coalesce("emails", F.array().cast("array<string>"))).alias("emails"),
            _sorted_distinct(
                contacts.prefer_international_array(F.coalesce("phones", F.array().cast("array<string>")))
            ).alias("phone_numbers"),
        )

    @cached_property
    def site_facts(self) -> DataFrame:
        empty = F.array().cast("array<string>")
        return (
            self.sites.join(self.home_facts, "website", "left")
            .join(self.site_contacts, "website", "left")
            .join(self.sections, "website", "left")
            .select(
                "website",
                F.coalesce("emails", empty).alias("emails"),
                F.coalesce("phone_numbers", empty).alias("phone_numbers"),
                "candidate_description",
                F.coalesce("contact_pages", empty).alias("contact_pages"),
                F.coalesce("legal_pages", empty).alias("legal_pages"),
                F.coalesce("about_us_pages", empty).alias("about_us_pages"),
            )
        )

    @cached_property
    def profiles(self) -> DataFrame:
        return self.seed_pages.select("listing_id", "website").join(self.site_facts, "website").select(*PROFILE_COLUMNS)

    # -- rejects ---------------------------------------------------------------
    def unloaded(self, urls: DataFrame) -> DataFrame:
        """Rows of ``urls`` (with ``url``) that have no loaded page, with reason and error."""
        return unloaded(urls, self.crawl_pages)


def sections_of(links: DataFrame, *more: Column) -> DataFrame:
    """Contact, legal and about pages per site, in link order, from rows website, pos, link, categories."""
    def pages_of(cat: str) -> Column:
        found = F.collect_list(F.when(F.array_contains("categories", cat), F.struct("pos", "link")))
        return F.transform(F.array_sort(found), lambda s: s["link"])

    return links.groupBy("website").agg(
        pages_of("contact").alias("contact_pages"),
        pages_of("legal").alias("legal_pages"),
        pages_of("about").alias("about_us_pages"),
        *more,
    )


def unloaded(urls: DataFrame, crawl_pages: DataFrame) -> DataFrame:
    """Rows of ``urls`` (with ``url``) without a loaded page: reason
    ``not_crawled`` (no fetch at all) or ``failed``, and the chosen fetch's error."""
    f = crawl.fetch_states(crawl_pages)
    return (
        urls.join(f, "url", "left")
        .where(F.col("loaded").isNull() | ~F.col("loaded"))
        .withColumn("reason", F.when(F.col("loaded").isNull(), F.lit("not_crawled")).otherwise(F.lit("failed")))
        .withColumn("error", F.when(F.col("reason") == "failed", F.col("error")))
        .drop("loaded")
    )
