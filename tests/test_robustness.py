"""Long and unusual pages, part-file tables and interrupted runs.  All pages are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitelens.functions import markup, patterns
from sitelens.functions.dates import parse_date
from sitelens.plans.site_profiles import SitePlan
from sitelens.sources.tables import COMPANY_SITES, CRAWL_PAGES

NOW = dt.datetime(2026, 5, 1)


def evaluate(spark, value, text: str):
    return spark.createDataFrame([(text,)], "t string").select(value).first()[0]


def matches(spark, pattern: str, text: str) -> list[str]:
    return evaluate(spark, F.regexp_extract_all("t", F.lit(pattern), F.lit(0)), text)


def test_long_runs_are_read_in_one_go(spark):
    assert len(matches(spark, patterns.phone_pattern(), " 555" * 50_000)) == 1
    assert matches(spark, patterns.MONEY, "1" + ",3" * 50_000 + " x") == []
    assert matches(spark, patterns.MONEY_ENTITY, "1" + ",3" * 50_000 + " million")[0].endswith(",3 million")
    assert matches(spark, patterns.EMAIL, "a" * 200_000 + " me@acme.test") == ["me@acme.test"]


def test_quoted_tag_end_is_not_text(spark):
    assert evaluate(spark, markup.visible_text("t"), '<p title="a>b">Hello</p>') == "Hello"
    assert evaluate(spark, markup.visible_text("t"), "<p title=don't>It's</p> fine") == "It's fine"


def test_nested_elements_are_found(spark):
    found = evaluate(spark, markup.elements("t"), '<h1>News <time datetime="2021-03-15">today</time></h1>')
    assert [(e.tag, e.text) for e in found] == [("h1", "News today"), ("time", "today")]


def test_links_come_from_tags_only(spark):
    assert evaluate(spark, markup.hrefs("t"), """<p>write href="/x"</p><a class="b" href='/y'>y</a>""") == ["/y"]


@pytest.mark.parametrize("text", ["the 3rd of March 2021", "March 15"])
def test_partial_dates_are_refused(spark, text):
    assert evaluate(spark, parse_date(F.col("t")), text) is None


def _site(spark):
    """A site whose contact page lies on another host that starts with the same letters."""
    pages = {
        "https://acme.en/": '<html><h2>Acme makes solar panels for homes</h2><a href="https://acme.energy/contact">Contact</a>',
        "https://acme.en": '<html><h2>Acme makes solar panels for homes</h2><a href="https://acme.energy/contact">Contact</a>',
        "https://acme.energy/contact": "<p>mail us: hello@acme.test</p>",
    }
    rows = [(i, url, url.split("/")[2], 200, html, NOW, NOW, None) for i, (url, html) in enumerate(pages.items())]
    sites = spark.createDataFrame([(1, "7", "Acme", "https://acme.en", "DE", NOW)], COMPANY_SITES)
    return sites, spark.createDataFrame(rows, CRAWL_PAGES), spark.createDataFrame([("en", "for")], "lang string, word string")


def test_pages_on_other_hosts_count(spark):
    plan = SitePlan(*_site(spark))
    links = [r.url for r in plan.frontier.collect()]
    read = [r.url for r in plan.frontier_pages.collect()]
    assert sorted(links) == sorted(read)
