"""Queries over news articles: amounts, dates and the funding-round job.

Each function is ``(spark, base) -> DataFrame`` with ``base`` the folder of
the input tables.  Per-page queries run over every loaded page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.functions.dates import parse_date
from sitelens.functions.exprs import present, with_facts
from sitelens.operators import dates, events, money, names
from sitelens.plans.funding_rounds import RoundsPlan, page_round_facts
from sitelens.session import ensure_checkpoint_dir
from sitelens.sources import crawl, seeds
from sitelens.sources.tables import Tables

# Sectors that a company can declare.
SECTORS = ("energy", "fintech", "food", "health", "logistics", "manufacturing", "software")


def rounds_plan(spark: SparkSession, base: str) -> RoundsPlan:
    t = Tables(spark, base)
    return RoundsPlan(t.news_links, t.crawl_pages)


def _loaded(spark: SparkSession, base: str) -> DataFrame:
    return crawl.loaded_pages(Tables(spark, base).crawl_pages)


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base).select("url", markup.visible_text("html").alias("text"))


def _parts(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base).select(
        "url", markup.elements("html").alias("elements"), markup.visible_text("html").alias("text")
    )


def extract_money(spark: SparkSession, base: str) -> DataFrame:
    """Money phrases in each page's text, lower-cased."""
    return money.extract_money(_texts(spark, base))


def extract_entities(spark: SparkSession, base: str) -> DataFrame:
    """MONEY and DATE spans by the wider rule set."""
    return dates.extract_entities(_texts(spark, base))


def extract_dates(spark: SparkSession, base: str) -> DataFrame:
    """Dates in four written shapes in each page's text."""
    return dates.extract_dates(_texts(spark, base))


def headline_money(spark: SparkSession, base: str) -> DataFrame:
    """First money phrase in a page's title or headings."""
    v = money.headline_money_of(markup.elements("html"))
    return _loaded(spark, base).select("url", present(v).alias("value"))


def body_money(spark: SparkSession, base: str) -> DataFrame:
    """First money phrase in a page's visible text."""
    return _texts(spark, base).select("url", present(money.body_money_of(F.col("text"))).alias("value"))


def money_vote(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent MONEY entity of a page, when counts are not all equal."""
    v = money.vote_of(money.money_entities_in(F.col("text")))
    return _texts(spark, base).select("url", present(v).alias("v")).select(
        "url", "v.value", F.col("v.n").cast("bigint").alias("n")
    )


def funding_amount(spark: SparkSession, base: str) -> DataFrame:
    """Funding amount per page: headline, else vote, else body."""
    return with_facts(_parts(spark, base), ["url"], money.funding_of("elements", "text"))


def number_words_to_digits(spark: SparkSession, base: str) -> DataFrame:
    """Funding amounts with number words one to ten written as digits."""
    return funding_amount(spark, base).where(F.col("funding").isNotNull()).select(
        "url", "funding", money.number_words_to_digits(F.col("funding")).alias("digits")
    )


def time_element_date(spark: SparkSession, base: str) -> DataFrame:
    """Date of the first time element of each page (text, else attribute)."""
    d = dates.time_date_of(markup.elements("html"))
    return _loaded(spark, base).select("url", present(d).alias("d")).select("url", "d.date", "d.source")


def date_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pattern dates, then DATE entities, each with its parsed value."""
    return _texts(spark, base).select("url", F.inline(dates.candidates_of(F.col("text"))))


def article_date(spark: SparkSession, base: str) -> DataFrame:
    """Publication date per page: time element, else pattern, else entity."""
    return with_facts(_parts(spark, base), ["url"], dates.article_date_of("elements", "text"))


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct date string seen on pages, with its parsed timestamp."""
    times = F.filter("elements", lambda e: e["tag"] == "time")
    written = F.concat(
        dates.dates_in(F.col("text")), dates.date_entities_in(F.col("text")),
        F.transform(times, lambda e: e["text"]), F.transform(times, lambda e: e["datetime"]))
    values = _parts(spark, base).select(F.explode(F.array_distinct(written)).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.select("value", parse_date(F.col("value")).alias("date"))


def funding_rounds(spark: SparkSession, base: str) -> DataFrame:
    """Job 2: one funding amount and date per listed article whose page loads."""
    return rounds_plan(spark, base).rounds


def round_tier_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each fallback tier answered the amount and the date."""
    r = funding_rounds(spark, base)
    return r.groupBy(
        F.coalesce("funding_source", F.lit("none")).alias("funding_source"),
        F.coalesce("date_source", F.lit("none")).alias("date_source"),
    ).agg(F.count(F.lit(1)).alias("n"))


def funding_by_client(spark: SparkSession, base: str) -> DataFrame:
    """Per client: articles, articles with an amount, amounts and date range."""
    r = funding_rounds(spark, base).where(F.col("client_id").isNotNull())
    return r.groupBy("client_id").agg(
        F.count_distinct("news_url").alias("articles"),
        F.count_distinct(F.when(F.col("funding").isNotNull(), F.col("news_url"))).alias("with_amount"),
        F.array_sort(F.collect_set("funding")).alias("amounts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def amount_values(rounds: DataFrame) -> DataFrame:
    """Distinct funding strings with their numeric amount and currency."""
    return (
        rounds.where(F.col("funding").isNotNull()).select("funding").distinct()
        .select("funding", money.amount_value(F.col("funding")).alias("amount"),
                money.currency_code(F.col("funding")).alias("currency"))
    )


def funding_amount_value(spark: SparkSession, base: str) -> DataFrame:
    """Numeric value and currency code of each funding amount."""
    return amount_values(funding_rounds(spark, base))


def approx_funding_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per currency."""
    r = funding_rounds(spark, base)
    vals = r.select(
        money.amount_value(F.col("funding")).alias("amount"), money.currency_code(F.col("funding")).alias("currency")
    ).where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return vals.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "currency", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def monthly_funding(spark: SparkSession, base: str) -> DataFrame:
    """Articles and total amount per calendar month and currency."""
    r = funding_rounds(spark, base).where(F.col("date").isNotNull())
    first = r.groupBy("news_url").agg(F.min_by(F.struct("funding", "date"), F.col("link_id")).alias("r")).select(
        "news_url", "r.funding", "r.date"
    )
    joined = first.select(
        "date", money.amount_value(F.col("funding")).alias("amount"), money.currency_code(F.col("funding")).alias("currency")
    )
    return joined.groupBy(F.trunc(F.col("date").cast("date"), "month").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("amount").alias("total")
    )


def funding_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct funding events: a client's articles with the same amount close in time."""
    return events.funding_events(funding_rounds(spark, base))


def round_confirmations(spark: SparkSession, base: str, days: int = events.GAP_DAYS) -> DataFrame:
    """How many other articles about a client confirm or contradict each reported amount."""
    ensure_checkpoint_dir(spark)
    return events.confirmations(funding_rounds(spark, base), days)


def sector_funding(spark: SparkSession, base: str) -> DataFrame:
    """Funding events, funded clients and totals per declared sector and currency, by year and in all (null)."""
    declared = Tables(spark, base).sector_register.select(
        seeds.trim_unicode(F.col("client_id")).alias("client_id"),
        F.lower(seeds.trim_unicode(F.col("sector"))).alias("sector"), "declared_at", "entry_id")
    sectors = declared.where(F.col("client_id").isNotNull() & F.col("sector").isin(*SECTORS)).groupBy("client_id").agg(
        F.max(F.struct("declared_at", "entry_id", "sector"))["sector"].alias("sector"))
    found = funding_events(spark, base).join(sectors, "client_id", "left").withColumn("year", F.year("first_day"))
    keys = [F.col("sector"), F.col("currency"), F.col("year")]
    return found.groupingSets([keys, keys[:2]], *keys).agg(
        F.count("*").alias("events"), F.count_distinct("client_id").alias("clients"), F.sum("amount").alias("total"))


def funding_currency_totals(spark: SparkSession, base: str) -> DataFrame:
    """Articles and total amount per currency and year of the article, each article counted once."""
    articles = funding_rounds(spark, base).where("funding is not null").select("news_url", "funding", "date").dropDuplicates(["news_url"])
    facts = F.struct(money.amount_value(F.col("funding")).alias("amount"), money.currency_code(F.col("funding")).alias("currency"))
    return with_facts(articles, ["date"], facts).where("amount is not null").groupBy("currency", F.year("date").alias("year")).agg(
        F.count("*").alias("articles"), F.sum("amount").alias("total"))


def article_date_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How often article dates agree with the year and month in the article's own address, per source of the date."""
    return dates.agreement_with_urls(funding_rounds(spark, base).select("news_url", "date", "date_source").dropDuplicates(["news_url"]))


def article_clients(spark: SparkSession, base: str) -> DataFrame:
    """Client of each funding article: the listed one if known, else the company in its headlines."""
    t = Tables(spark, base)
    plan = RoundsPlan(t.news_links, t.crawl_pages)
    client = seeds.trim_unicode(F.col("client_id"))
    companies = t.company_sites.select(client.alias("owner"), F.col("company_name").alias("name")).where("owner <> ''")
    clients = companies.select(F.col("owner").alias("listed_client_id"), F.lit("listed").alias("listed")).distinct()
    articles = plan.article_pages.select(F.col("url").alias("news_url"), markup.elements("html").alias("elements"))
    listed = (
        plan.seeds.select("link_id", "news_url", F.col("client_id").alias("listed_client_id"))
        .join(articles.select("news_url"), "news_url").join(clients, "listed_client_id", "left")
    )
    unknown = listed.where("listed is null").select("news_url")
    headlines = articles.join(unknown, "news_url", "left_semi").select(F.col("news_url").alias("id"), F.explode("elements").alias("e"))
    found = names.longest_names(headlines.where("e.tag <> 'time'").select("id", F.col("e.text").alias("text")), companies)
    return listed.join(found.withColumnRenamed("id", "news_url"), "news_url", "left").select(
        "link_id", "news_url", "listed_client_id",
        F.when(F.col("listed").isNotNull(), F.col("listed_client_id")).otherwise(F.col("owner")).alias("client_id"),
        F.coalesce("listed", F.when(F.col("owner").isNotNull(), F.lit("headline"))).alias("source"))
