"""Money phrases, funding tiers, number words and date parsing."""

import datetime as dt

from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.functions.dates import parse_date
from sitelens.operators import dates, money


def values(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("r")).first()["r"]


def test_money_phrases(spark):
    assert values(spark, money.money_in, "$2,000,000 raised") == ["$2,000,000"]
    assert values(spark, money.money_in, "EUR 5 million and $5M and 2 billion") == ["eur 5 million"]
    assert values(spark, money.money_in, "5 million users") == ["5 million"]
    assert values(spark, lambda c: money.money_in(c, require_currency=True), "5 million users") == []
    assert values(spark, money.money_in, "$9 million and $2 million") == ["$9 million", "$2 million"]

    assert values(spark, money.money_in, "In 2021,$5 million was raised") == ["$5 million"]
    assert values(spark, money.money_in, "In 2021,five million users; A1,300 million") == ["five million", "300 million"]


def test_money_entities_are_wider(spark):
    assert values(spark, money.money_entities_in, "got $5M then 2 billion euros") == ["$5m", "2 billion euros"]


def test_vote(spark):
    def vote(ms):
        return spark.createDataFrame([(ms,)], "m array<string>").select(money.vote_of(F.col("m")).alias("v")).first()["v"]

    assert vote(["b", "a", "a"]).value == "a"
    assert vote(["b", "b", "a", "a", "c"]).value == "b"
    assert vote(["a", "b"]) is None
    assert vote(["a", "a"]) is None


def test_funding_tiers(spark):
    pages = [
        ("h", "<title>Raised $3 million</title><p>and $13 million</p>"),
        ("v", "<title>News</title><p>got €13 million then €3 million and €3 million</p>"),
        ("b", "<title></title><p>£3 million then £13 million</p>"),
        ("n", "<p>nothing</p>"),
    ]
    df = spark.createDataFrame(pages, "url string, html string").select(
        "url", money.funding_of(markup.elements(F.col("html")), markup.visible_text(F.col("html"))).alias("f")
    )
    got = {r.url: (r.f.funding, r.f.funding_source) for r in df.collect()}
    assert got == {"h": ("$3 million", "headline"), "v": ("€3 million", "vote"), "b": ("£3 million", "body"), "n": (None, None)}


def test_number_words(spark):
    assert values(spark, money.number_words_to_digits, "nine million") == "9 million"
    assert values(spark, money.number_words_to_digits, "five million eur") == "5 million eur"
    assert values(spark, money.number_words_to_digits, "often") == "often"


def test_date_shapes(spark):
    assert values(spark, dates.dates_in, "on 2021-03-15 and 3rd March 2021, 3rd of March 2021; March 2021") == [
        "2021-03-15", "3rd March 2021", "3rd of March 2021"]


def test_parse_dates(spark):
    cases = {
        "3/4/98": dt.datetime(1998, 3, 4), "15/3/2021": dt.datetime(2021, 3, 15), "2/31/2021": None,
        "3rd of March 2021": dt.datetime(2021, 3, 3), "March 3, 1998": dt.datetime(1998, 3, 3),
        "2021-03-15T10:20:30+02:00": dt.datetime(2021, 3, 15, 10, 20, 30), "March 1998": dt.datetime(1998, 3, 1),
        "recently": None, "March 3": None, "3/4/198": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", parse_date(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_article_date_tiers(spark):
    pages = [
        ("t", "<time>March 3, 1998</time><p>2001-01-01</p>"),
        ("a", '<time datetime="1998-03-03">today</time>'),
        ("p", "<time>recently</time><p>Published 1998-03-03</p>"),
        ("e", "<p>In March 1998 we</p>"),
        ("n", "<p>none</p>"),
    ]
    df = spark.createDataFrame(pages, "url string, html string").select(
        "url", dates.article_date_of(markup.elements(F.col("html")), markup.visible_text(F.col("html"))).alias("d")
    )
    got = {r.url: (r.d.date, r.d.date_source) for r in df.collect()}
    assert got == {
        "t": (dt.datetime(1998, 3, 3), "time"), "a": (dt.datetime(1998, 3, 3), "time"),
        "p": (dt.datetime(1998, 3, 3), "pattern"), "e": (dt.datetime(1998, 3, 1), "entity"), "n": (None, None),
    }


def test_article_date_reads_the_text_only_without_a_dated_time_element(spark):
    time = F.array(F.struct(F.lit("time").alias("tag"), F.lit("May 4, 2021").alias("text"), F.lit(None).cast("string").alias("datetime")))
    unread = F.when(F.rand() >= 0, F.raise_error(F.lit("the text was searched"))).cast("string")
    found = spark.range(1).select(dates.article_date_of(time, unread).alias("d")).first().d
    assert (found.date, found.date_source) == (dt.datetime(2021, 5, 4), "time")


def test_amount_value_and_currency(spark):
    cases = {
        "€4.5 million": (4500000.0, "EUR"), "2,000,000": (2000000.0, None), "eur 5 million": (5000000.0, "EUR"),
        "hk$3 million": (3000000.0, "HKD"), "$250 thousand": (250000.0, "USD"), "5 million kr": (5000000.0, None),
        "zł2 million": (2000000.0, "PLN"), "ξ10 million": (10000000.0, "ETH"), "chf 1.25 million": (1250000.0, "CHF"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "f string").select(
        "f", money.amount_value(F.col("f")).alias("a"), money.currency_code(F.col("f")).alias("c"))
    assert {r.f: (r.a, r.c) for r in df.collect()} == cases
