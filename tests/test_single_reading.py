"""Costly steps run once for each row, and stored tables have few files."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from sitelens.operators import events, similarity
from sitelens.plans import company_queries


def test_confirmations_read_each_article_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    day = dt.datetime(2024, 5, 1)
    rows = [("c1", f"https://news.test/{i}", "$5 million" if i % 2 else "$6 million", day) for i in range(6)]
    rounds = spark.createDataFrame(rows, "client_id string, news_url string, funding string, date timestamp_ntz")
    found = events.confirmations(rounds.withColumn("funding", counted("funding")))
    assert {(r.confirming, r.contradicting) for r in found.collect()} == {(2, 3)}
    assert read.value == len(rows)


def test_company_facts_join_stored_profiles_and_rounds(spark, odd):
    facts = company_queries.company_facts(spark, odd)
    assert not [name for name in facts.inputFiles() if "crawl_pages" in name]


def test_copies_of_a_page_are_not_compared_with_each_other(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)
    intersect = F.array_intersect

    @F.udf("array<bigint>")
    def counted(shingles):
        compared.add(1)
        return shingles

    monkeypatch.setattr(F, "array_intersect", lambda a, b: intersect(counted(a), b))
    words = [f"w{i}" for i in range(200)]
    texts = [(f"https://{i:02}.test/", " ".join(words)) for i in range(20)] + [("https://near.test/", " ".join(words[:-1]))]
    pairs = similarity.near_duplicate_pairs(spark.createDataFrame(texts, "url string, text string")).collect()
    assert len({(r.url_a, r.url_b) for r in pairs}) == len(pairs) == 21 * 20 / 2
    assert all(r.url_a < r.url_b and r.similarity == (195 / 196 if "near" in r.url_b else 1) for r in pairs)
    assert compared.value == 1
