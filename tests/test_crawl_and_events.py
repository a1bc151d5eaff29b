"""Fetch plan, contact history, funding events, names in headlines and similar sites, each against
a plain computation; all rows are made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from sitelens.operators.events import funding_events
from sitelens.operators.names import longest_names
from sitelens.operators.ranking import number_in_groups
from sitelens.plans import crawl_queries, site_queries
from conftest import rows


def test_numbers_in_groups_over_many_ranges(spark):
    rng = random.Random(1)
    data = [("hot" if rng.random() < 0.7 else rng.choice("abc"), rng.randint(0, 50), i) for i in range(4000)] + [(None, 1, -1), (None, 1, -2)]
    found = number_in_groups(spark.createDataFrame(data, "host string, a int, b long"), "host", [F.col("a"), F.col("b")], "n")
    groups = defaultdict(list)
    for row in sorted(data, key=lambda r: r[1:]):
        groups[row[0]].append(row)
    assert {tuple(r) for r in found.collect()} == {(*row, n) for found in groups.values() for n, row in enumerate(found)}


def test_recrawl_plan_paces_each_host(spark, odd):
    plan = crawl_queries.recrawl_plan(spark, odd).collect()
    crawl = defaultdict(list)
    for r in spark.read.parquet(f"{odd}/crawl_pages.parquet").select("url", "fetched_at", F.col("html").isNotNull().alias("ok")).collect():
        crawl[r.url].append((r.fetched_at, r.ok))
    now = max(t for tries in crawl.values() for t, _ in tries)
    by_host = defaultdict(list)
    for r in plan:
        tries = crawl.get(r.url, [])
        loaded = [t for t, ok in tries if ok]
        reason = "new" if not tries else "failed" if not loaded else "stale"
        assert reason == r.reason and r.last_try == max((t for t, _ in tries), default=None)
        assert reason != "stale" or now - max(loaded) > dt.timedelta(days=90)
        by_host[r.host].append((["new", "failed", "stale"].index(reason), r.last_try or now, r.url.encode(), r.delay_s))
    assert len({r.url for r in plan}) == len(plan) > 100
    for found in by_host.values():
        assert [r[3] for r in sorted(found)] == list(range(len(found)))


def test_contact_history_equals_extraction_from_every_fetch(spark, tmp_path):
    day = [dt.datetime(2026, 1, d) for d in range(1, 9)]
    a, b = "<p>me@acme.test Tel: 030 1234567</p>", "<p>you@acme.test me@acme.test</p>"
    fetches = [(1, "u", "h", 200, a, day[1]), (1, "u", "h", 200, a, day[1]), (2, "u", "h", 200, b, day[3]), (3, "u", "h", None, None, day[5]),
               (4, "v", "h", 200, a, day[0]), (5, "v", "h", 404, "", day[6]), (6, "w", "other", 200, a, day[2])]
    schema = "fetch_id long, url string, host string, status int, html string, fetched_at timestamp, ingested_at timestamp, error string"
    spark.createDataFrame([(*f, f[5], None) for f in fetches], schema).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    assert rows(crawl_queries.contact_history(spark, str(tmp_path))) == [
        ("h", "email", "me@acme.test", day[0], day[3], 3, 2, True), ("h", "email", "you@acme.test", day[3], day[3], 1, 1, True),
        ("h", "phone", "0301234567", day[0], day[1], 2, 2, False),
        ("other", "email", "me@acme.test", day[2], day[2], 1, 1, True), ("other", "phone", "0301234567", day[2], day[2], 1, 1, True)]


def test_contact_history_ends_with_the_current_contacts(spark, odd):
    current = {r.value for r in crawl_queries.contact_history(spark, odd).where("current and kind = 'email'").collect()}
    assert current == {r.value for r in site_queries.filter_emails(spark, odd).select("value").distinct().collect()}


def test_events_are_cut_at_gaps(spark):
    def article(client, url, funding, day):
        return client, url, funding, dt.datetime(2026, 1, 1) + dt.timedelta(days=day, hours=day % 24)

    data = [article("c", "b", "$1.1 million", 0), article("c", "a", "$1,100,000", 0), article("c", "d", "$1.1 million", 30), article("c", "e", "$1.1 million", 61),
            article("c", "f", "1.1 million", 1), article("x", "a", "$1.1 million", 2), article("x", "g", None, 2), article(None, "h", "$5 million", 2)]
    frame = spark.createDataFrame(data + data[:3], "client_id string, news_url string, funding string, date timestamp_ntz")
    found = [(r.client_id, r.lead_url, r.currency, r.articles, r.news_urls, (r.last_day - r.first_day).days) for r in funding_events(frame).collect()]
    assert sorted(found, key=str) == sorted([
        ("c", "a", "USD", 3, ["a", "b", "d"], 30), ("c", "e", "USD", 1, ["e"], 0), ("c", "f", None, 1, ["f"], 0), ("x", "a", "USD", 1, ["a"], 0)], key=str)


def test_longest_names_equal_a_search_for_every_name(spark):
    rng = random.Random(5)
    parts = ["Bada", "bada", "Labs", "Q&A", "&", "Zoë", "A.B.", "1st", "\\E", "(x)"]
    names = [(rng.choice(["", " "]) + rng.choice([" ", "  "]).join(rng.choices(parts, k=rng.randint(1, 4))), f"c{rng.randint(0, 9)}") for _ in range(60)]
    texts = [(i % 90, rng.choice(["", "x", "- "]) + " ".join(rng.choices(parts + ["and", "Badas"], k=rng.randint(0, 7)))) for i in range(150)]
    found = {r.id: r.owner for r in longest_names(
        spark.createDataFrame(texts, "id int, text string"), spark.createDataFrame(names + [("  ", "c1"), (None, "c1")], "name string, owner string")).collect()}
    expected = {}
    for i in range(90):
        hits = defaultdict(set)
        for name, owner in names:
            name = " ".join(name.split())
            if any(re.search(rf"(?<![^\W_]){re.escape(name)}(?![^\W_])", text, re.I) for of, text in texts if of == i):
                hits[len(name)].add(owner)
        if hits:
            owners = hits[max(hits)]
            expected[i] = owners.pop() if len(owners) == 1 else None
    assert found == expected
