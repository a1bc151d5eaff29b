"""Tables that are updated in place, quarantine folders, and reports over articles and page versions;
all rows written here are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from pyspark.sql import types as T

from sitelens.operators.dates import agreement_with_urls
from sitelens.operators.events import confirmations
from sitelens.plans import crawl_queries, round_queries, site_queries
from conftest import rows

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])


def files_in(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(path) for name in names}


def test_invalid_seeds_are_kept_in_quarantine(spark, odd, tmp_path):
    bad = [r.listing_id for r in site_queries.scan_sites(spark, odd, f"{tmp_path}/sites").where("not valid").collect()]
    stored = spark.read.parquet(f"{tmp_path}/sites")
    raw = {(r.listing_id, r.website) for r in spark.read.parquet(f"{odd}/company_sites.parquet").collect()}
    assert Counter(r.id for r in stored.collect()) == Counter(bad) and len(bad) > 0
    assert {(r.id, r.raw) for r in stored.collect()} <= raw
    rejects = site_queries.crawl_rejects(spark, odd, f"{tmp_path}/rejects")
    assert rejects.count() == spark.read.parquet(f"{tmp_path}/rejects").count() > 0


def test_confirmations_equal_all_pairs(spark):
    rng = random.Random(4)
    worth = {"$5 million": (5e6, "USD"), "$5,000,000": (5e6, "USD"), "€5 million": (5e6, "EUR"), "5 million": (5e6, None), "$7 million": (7e6, "USD")}
    start = dt.datetime(2026, 1, 1, 12)
    data = [(rng.choice("ab"), f"u{i}", rng.choice(list(worth)), start + dt.timedelta(days=rng.randint(0, 120))) for i in range(150)]
    found = confirmations(spark.createDataFrame(data + data[:20], "client_id string, news_url string, funding string, date timestamp_ntz"))
    expected = {}
    for client, url, funding, date in data:
        near = [worth[f] for c, u, f, d in data if c == client and u != url and abs((d - date).days) <= 30]
        amount, currency = worth[funding]
        agree = sum(a == amount and (c == currency or c is None or currency is None) for a, c in near)
        expected[url] = (agree, len(near) - agree)
    assert {r.news_url: (r.confirming, r.contradicting) for r in found.collect()} == expected and found.count() == len(data)


def test_dates_named_by_urls(spark):
    day = dt.datetime(2021, 3, 5)
    urls = ["https://n.test/2021/03/x", "https://n.test/a/2020/2021/03", "https://n.test/2021/04/05/2021/03/?q", "https://n.test/2020/03/x",
            "https://n.test/2021-03/x", "https://n.test/2021/3/x", "https://n.test/x?/2021/03/", "https://2021/03x/2021/13/"]
    data = [(u, day, "pattern") for u in urls] + [("https://n.test/2021/03/y", None, None)]
    found = agreement_with_urls(spark.createDataFrame(data, "news_url string, date timestamp_ntz, date_source string"))
    assert rows(found) == [("none", 1, 0, 0, 0.0), ("pattern", 4, 3, 2, 0.5)]


def test_totals_by_currency_and_sector_add_up(spark, sf001):
    events = defaultdict(lambda: [0, 0.0])
    in_all = {}
    for r in round_queries.sector_funding(spark, sf001).collect():
        assert 0 < r.clients <= r.events
        if r.year is None:
            in_all[r.sector, r.currency] = [r.events, round(r.total)]
        else:
            events[r.sector, r.currency][0] += r.events
            events[r.sector, r.currency][1] += r.total
    assert in_all == {k: [n, round(total)] for k, (n, total) in events.items()} and len({s for s, _ in in_all}) > 2
    rounds = round_queries.funding_rounds(spark, sf001)
    amounts = {r.funding: r for r in round_queries.amount_values(rounds).collect()}
    once = {r.news_url: (amounts[r.funding], r.date) for r in rounds.where("funding is not null").collect()}
    expected = Counter((a.currency, date and date.year) for a, date in once.values() if a.amount is not None)
    assert {(r.currency, r.year): r.articles for r in round_queries.funding_currency_totals(spark, sf001).collect()} == expected


def test_page_versions_follow_the_text(spark, tmp_path):
    day = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    a, same, b = "<p>old</p>", "<div>old</div>", "<p>new</p>"
    fetches = [(1, "u", a, day[0]), (1, "u", a, day[0]), (2, "u", None, day[1]), (3, "u", same, day[2]), (4, "u", b, day[3]),
               (5, "u", a, day[4]), (6, "u", "", day[5]), (8, "v", b, day[1]), (7, "v", a, day[1])]
    schema = "fetch_id long, url string, host string, status int, html string, fetched_at timestamp, ingested_at timestamp, error string"
    spark.createDataFrame([(i, u, "h", 200, h, t, t, None) for i, u, h, t in fetches], schema).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    assert sorted(map(tuple, crawl_queries.page_versions(spark, str(tmp_path)).collect()), key=lambda r: r[:2]) == [
        ("u", 1, "old", day[0], day[3], 2), ("u", 2, "new", day[3], day[4], 1), ("u", 3, "old", day[4], day[5], 1), ("u", 4, "", day[5], None, 1),
        ("v", 1, "old", day[1], day[1], 1), ("v", 2, "new", day[1], None, 1)]


def test_missing_contact_pages_were_never_fetched(spark, odd):
    known = {(r.ref, r.url) for r in site_queries.missing_pages(spark, odd).where("kind = 'subpage' and reason = 'not_crawled'").collect()}
    sections = {r.website: r for r in site_queries.site_sections(spark, odd).collect()}
    found = {r.website: r for r in site_queries.site_contact_pages_missing(spark, odd).collect()}
    for website, r in sections.items():
        lists = [[u for u in r[c] if (website, u) in known] for c in ("contact_pages", "legal_pages", "about_us_pages")]
        distinct = len({u for pages in lists for u in pages})
        assert (found[website].missing if website in found else 0) == distinct
        assert not distinct or [list(found[website][i]) for i in (1, 2, 3)] == lists
    assert found
