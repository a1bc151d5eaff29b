"""Dates written on pages: candidates, parsed values and the article date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import patterns
from sitelens.functions.exprs import col, let, reusable
from sitelens.functions.dates import parse_date


def dates_in(text: Column) -> Column:
    """Pattern dates of a text as written, in order."""
    return F.regexp_extract_all(text, F.lit(patterns.DATE), 0)


def date_entities_in(text: Column) -> Column:
    """DATE entity spans (the pattern shapes plus ``Month yyyy``), in order."""
    return F.regexp_extract_all(text, F.lit(patterns.DATE_ENTITY), 0)


def extract_dates(texts: DataFrame) -> DataFrame:
    return (
        texts.select("url", F.posexplode(dates_in(F.col("text"))).alias("pos", "value"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def extract_entities(texts: DataFrame) -> DataFrame:
    """MONEY and DATE spans: url, kind, pos (within the kind), value."""
    from sitelens.operators.money import money_entities_in

    kinds = F.array(
        F.struct(F.lit("MONEY").alias("kind"), money_entities_in(F.col("text")).alias("values")),
        F.struct(F.lit("DATE").alias("kind"), date_entities_in(F.col("text")).alias("values")),
    )
    return (
        texts.select("url", F.inline(kinds))
        .select("url", "kind", F.posexplode("values").alias("pos", "value"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def _first_time(elements: Column) -> Column:
    return F.try_element_at(F.filter(elements, lambda e: e["tag"] == "time"), F.lit(1))


def _time_pick(text_date: Column, attr_date: Column) -> Column:
    source = F.when(text_date.isNotNull(), F.lit("text")).when(attr_date.isNotNull(), F.lit("attribute"))
    return F.when(source.isNotNull(), F.struct(F.coalesce(text_date, attr_date).alias("date"), source.alias("source")))


def time_date_of(elements: Column) -> Column:
    """struct(date, source) from the first time element: its text, else its
    datetime attribute; null when neither parses."""
    first = _first_time(elements)
    parsed = F.transform(F.array(first["text"], first["datetime"]), parse_date)
    return let(parsed, lambda p: _time_pick(p[0], p[1]))


def candidates_of(text: Column) -> Column:
    """Array of struct(tier, pos, value, date): distinct pattern dates in order
    of first occurrence, then every DATE entity.  All values are parsed by one
    ``transform`` so the date parser appears once in the plan."""
    def body(x: Column) -> Column:
        n_pattern = F.size(x["p"])

        def one(v: Column, i: Column) -> Column:
            is_pattern = i < n_pattern
            return F.struct(
                F.when(is_pattern, F.lit("pattern")).otherwise(F.lit("entity")).alias("tier"),
                F.when(is_pattern, i).otherwise(i - n_pattern).cast("int").alias("pos"),
                v.alias("value"),
                parse_date(v).alias("date"),
            )

        return F.transform(F.concat(x["p"], x["e"]), one)

    return let(F.struct(F.array_distinct(dates_in(text)).alias("p"), date_entities_in(text).alias("e")), body)


@reusable
def article_date_of(elements: Column | str, text: Column | str) -> Column:
    """struct(date, date_source): time element, else first parseable pattern
    date, else first parseable DATE entity.

    The text is searched only if the time element has no answer.  What is found
    there is parsed in one ``transform``; the two tiers are then read off by position.
    """
    elements, text = col(elements), col(text)

    def dated(date: Column, source: Column) -> Column:
        return F.struct(date.alias("date"), source.alias("date_source"))

    def first_non_null(values: Column) -> Column:
        return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1))

    def pick(x: Column) -> Column:
        pattern = first_non_null(F.slice(x["d"], 1, x["np"]))
        entity = first_non_null(F.slice(x["d"], x["np"] + 1, 1 << 30))
        source = F.when(pattern.isNotNull(), F.lit("pattern")).when(entity.isNotNull(), F.lit("entity"))
        return dated(F.coalesce(pattern, entity), source)

    def parsed(found: Column) -> Column:
        return F.struct(F.transform(F.concat(found["p"], found["e"]), parse_date).alias("d"), F.size(found["p"]).alias("np"))

    found = F.struct(F.array_distinct(dates_in(text)).alias("p"), date_entities_in(text).alias("e"))
    in_text = let(let(found, parsed), pick)
    return let(time_date_of(elements)["date"], lambda time: F.when(time.isNotNull(), dated(time, F.lit("time"))).otherwise(in_text))


def agreement_with_urls(articles: DataFrame) -> DataFrame:
    """Share of ``articles(news_url, date, date_source)`` dated in the year and month that their URL names.

    A URL names them by two neighbouring path segments such as ``/2021/03/``; others are left out.
    """
    path = F.regexp_extract("news_url", r"^[^:/?#]+://[^/?#]*(/[^?#]*)", 1)
    named = F.regexp_extract(path, r"/((?:19|20)[0-9]{2}/(?:0[1-9]|1[0-2]))(?=/|$)", 1)
    dated = articles.select(F.coalesce("date_source", F.lit("none")).alias("date_source"), "date", named.alias("named")).where("named <> ''")
    return dated.groupBy("date_source").agg(
        F.count("*").alias("articles"),
        F.count_if(F.date_format("date", "yyyy") == F.substring("named", 1, 4)).alias("same_year"),
        F.count_if(F.date_format("date", "yyyy/MM") == F.col("named")).alias("same_month"),
    ).withColumn("accuracy", F.col("same_month") / F.col("articles"))
