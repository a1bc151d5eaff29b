"""Job 2: one funding amount and date per listed news article whose page loads.

Plan: the fetches of the distinct valid article URLs are aggregated to their snapshot, the per-page facts (amount with its tier, date
with its tier) are computed once per distinct page as row-local array
expressions, and the compact facts are joined back to every seed row.  HTML
is never shuffled after the snapshot; repeated seed rows only repeat the small
fact rows.  A hot news host does not skew anything, because every step is
keyed by the article URL.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.functions.exprs import with_facts
from sitelens.operators import dates, money
from sitelens.sources import crawl, seeds

ROUND_COLUMNS = ["link_id", "client_id", "news_url", "funding", "funding_source", "date", "date_source"]


def page_round_facts(pages: DataFrame) -> DataFrame:
    """Per loaded page: url, funding (number words not converted), funding_source, date, date_source."""
    with_parts = pages.select(
        "url",
        markup.elements("html").alias("elements"),
        markup.visible_text("html").alias("text"),
    )
    f = money.funding_of("elements", "text")
    d = dates.article_date_of("elements", "text")
    facts = F.struct(
        f["funding"].alias("funding"), f["funding_source"].alias("funding_source"),
        d["date"].alias("date"), d["date_source"].alias("date_source"),
    )
    return with_facts(with_parts, ["url"], facts)


class RoundsPlan:
    """Lazily built DataFrames of the funding-round job over one snapshot."""

    def __init__(self, news_links: DataFrame, crawl_pages: DataFrame):
        self.news_links = news_links
        self.crawl_pages = crawl_pages

    @cached_property
    def seeds(self) -> DataFrame:
        return seeds.valid_news(self.news_links)

    @cached_property
    def article_pages(self) -> DataFrame:
        """Loaded pages listed by at least one valid seed; only their fetches are aggregated."""
        urls = self.seeds.select(F.col("news_url").alias("url")).distinct()
        return crawl.loaded_pages(self.crawl_pages.join(urls, "url", "left_semi"))

    @cached_property
    def page_facts(self) -> DataFrame:
        return page_round_facts(self.article_pages)

    @cached_property
    def rounds(self) -> DataFrame:
        facts = self.page_facts.withColumn(
            "funding", money.number_words_to_digits(F.col("funding"))
        ).withColumnRenamed("url", "news_url")
        return self.seeds.join(facts, "news_url").select(*ROUND_COLUMNS)
