"""Articles that report funding of the same client close in time: events and confirmations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.exprs import with_facts
from sitelens.operators import money

GAP_DAYS = 30


def reported_amounts(rounds: DataFrame) -> DataFrame:
    """Dated articles of known clients with an amount: client_id, news_url, day, amount, exact, currency."""
    funding, keep = F.col("funding"), ["client_id", "news_url", "day"]
    articles = rounds.where("client_id is not null and date is not null").select(
        "client_id", "news_url", F.col("date").cast("date").alias("day"), "funding").dropDuplicates(["client_id", "news_url"])
    facts = F.struct(money.amount_value(funding).alias("amount"), money.exact_amount(funding).alias("exact"),
                     money.currency_code(funding).alias("currency"))
    return with_facts(with_facts(articles, keep, F.struct("funding")), keep, facts).where("amount is not null")


def funding_events(rounds: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per event from rows ``client_id, news_url, funding, date``.

    Articles of a client with equal amount and currency follow each other by day; a gap of more
    than ``gap_days`` starts a new event.  Articles are gathered per day first, so however many a
    client has, its events are cut from at most one row per calendar day.
    """
    articles = reported_amounts(rounds)
    same = ["client_id", "currency", "exact"]
    days = articles.groupBy(*same, "day").agg(F.min("amount").alias("amount"), F.array_sort(F.collect_list("news_url")).alias("urls"))
    by_day = Window.partitionBy(*same).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True))
    events = days.withColumn("starts", starts.cast("int")).withColumn("event", F.sum("starts").over(by_day))
    urls = F.array_sort(F.flatten(F.collect_list("urls")))
    return events.groupBy(*same, "event").agg(
        F.min_by(F.col("urls")[0], "day").alias("lead_url"), F.min("amount").alias("amount"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum(F.size("urls")).alias("articles"), urls.alias("news_urls"),
    ).select("client_id", "lead_url", "amount", "currency", "first_day", "last_day", "articles", "news_urls")


def confirmations(rounds: DataFrame, days: int = GAP_DAYS) -> DataFrame:
    """How many of a client's other articles within ``days`` confirm or contradict each amount.

    Articles confirm each other if their amounts are equal and their currencies are equal or one is
    missing.  They are counted per day before the sliding sums, so articles never meet in pairs.
    The amounts are stored first: three steps read them, and the pages behind them are read once.
    """
    articles = reported_amounts(rounds).withColumn("code", F.coalesce("currency", F.lit(""))).checkpoint()
    daily = articles.groupBy("client_id", "exact", "code", "day").agg(F.count("*").alias("n"))

    def near(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, days)

    same_amount = near("client_id", "exact")
    agreeing = F.when(F.col("code") == "", F.sum("n").over(same_amount)).otherwise(
        F.sum("n").over(near("client_id", "exact", "code"))
        + F.coalesce(F.sum(F.when(F.col("code") == "", F.col("n"))).over(same_amount), F.lit(0)))
    agreeing = daily.select("client_id", "exact", "code", "day", agreeing.alias("agreeing"))
    total = daily.groupBy("client_id", "day").agg(F.sum("n").alias("n")).select(
        "client_id", "day", F.sum("n").over(near("client_id")).alias("total"))
    return (
        articles.join(agreeing, ["client_id", "exact", "code", "day"]).join(total, ["client_id", "day"])
        .select("client_id", "news_url", "day", "amount", "currency", (F.col("agreeing") - 1).alias("confirming"),
                (F.col("total") - F.col("agreeing")).alias("contradicting"))
    )
