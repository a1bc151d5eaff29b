"""Money phrases, the funding amount of an article and its numeric value."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import patterns
from sitelens.functions.exprs import col, let, reusable
from sitelens.functions.rules import CURRENCIES, CURRENCY_CODES, NUMBER_WORDS
from sitelens.operators.text import HEADING_TAGS


def _may_have_money(text: Column, wide: bool = False) -> Column:
    """Whether a text has any magnitude: a plain search that spares most pages the long patterns."""
    found = text.contains("illion") | text.contains("housand") | text.contains(",000")
    return found | text.contains("bn") | text.rlike("[0-9][Mm]") if wide else found


def _phrases(text: Column, pattern: str, wide: bool = False) -> Column:
    searched = F.when(text.isNull() | _may_have_money(text, wide), text).otherwise(F.lit(""))
    return F.transform(F.regexp_extract_all(searched, F.lit(pattern), 0), F.lower)


def money_in(text: Column, require_currency: bool = False) -> Column:
    """Lower-cased money phrases of a text, in order."""
    return _phrases(text, patterns.MONEY_WITH_CURRENCY if require_currency else patterns.MONEY)


def money_entities_in(text: Column) -> Column:
    """Lower-cased MONEY entity spans (the wider rule set), in order."""
    return _phrases(text, patterns.MONEY_ENTITY, wide=True)


def extract_money(texts: DataFrame, require_currency: bool = False) -> DataFrame:
    return (
        texts.select("url", F.posexplode(money_in(F.col("text"), require_currency)).alias("pos", "value"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def headline_money_of(elements: Column) -> Column:
    """First money phrase in the title or headings, by (element, match) order."""
    heads = F.filter(elements, lambda e: e["tag"].isin("title", *HEADING_TAGS))
    found = F.flatten(F.transform(heads, lambda e: money_in(F.coalesce(e["text"], F.lit("")))))
    return F.try_element_at(found, F.lit(1))


def body_money_of(text: Column) -> Column:
    """First money phrase of the whole text."""
    return F.when(_may_have_money(text), F.lower(F.nullif(F.regexp_substr(text, F.lit(patterns.MONEY)), F.lit(""))))


def vote_of(mentions: Column) -> Column:
    """struct(value, n): the most frequent mention, earliest first on ties;
    null when every distinct mention occurs equally often."""
    def count_all(ms: Column) -> Column:
        return F.transform(
            F.array_distinct(ms), lambda v: F.struct(v.alias("value"), F.size(F.filter(ms, lambda x: x == v)).alias("n"))
        )

    def pick(counted: Column) -> Column:
        top = F.array_max(F.transform(counted, lambda s: s["n"]))
        low = F.array_min(F.transform(counted, lambda s: s["n"]))
        winner = F.try_element_at(F.filter(counted, lambda s: s["n"] == top), F.lit(1))
        return F.when(top > low, winner)

    return let(let(mentions, count_all), pick)


@reusable
def funding_of(elements: Column | str, text: Column | str) -> Column:
    """struct(funding, funding_source) by fallback headline -> vote -> body.

    A tier is searched only if those before it have no answer.
    """
    elements, text = col(elements), col(text)

    def tier(value: Column, source: str, otherwise: Column) -> Column:
        return let(value, lambda v: F.when(
            v.isNotNull(), F.struct(v.alias("funding"), F.lit(source).alias("funding_source"))).otherwise(otherwise))

    none = F.struct(F.lit(None).cast("string").alias("funding"), F.lit(None).cast("string").alias("funding_source"))
    body = tier(body_money_of(text), "body", none)
    vote = tier(vote_of(money_entities_in(text))["value"], "vote", body)
    return tier(headline_money_of(elements), "headline", vote)


def number_words_to_digits(value: Column) -> Column:
    """Whole words one..ten (not touching other letters) become 1..10."""
    out = value
    for i, word in enumerate(NUMBER_WORDS, start=1):
        out = F.regexp_replace(out, r"(?<!\p{L})" + word + r"(?!\p{L})", str(i))
    return out


_AMOUNT = r"([0-9]+(?:[.,][0-9]+)*)"


def _magnitude(funding: Column) -> Column:
    low = F.lower(funding)
    return (
        F.when(low.rlike(r"(?<!\p{L})millions?(?!\p{L})"), F.lit(1e6))
        .when(low.rlike(r"(?<!\p{L})thousands?(?!\p{L})"), F.lit(1e3))
        .when(low.rlike(r"(?<!\p{L})(?:billions?|bn)(?!\p{L})"), F.lit(1e9))
        .when(low.rlike(r"[0-9]m(?!\p{L})"), F.lit(1e6))
        .otherwise(F.lit(1.0))
    )


def amount_value(funding: Column) -> Column:
    """Numeric amount: ',' groups, '.' decimal, times the magnitude."""
    number = F.regexp_extract(funding, _AMOUNT, 1)
    base = F.replace(number, F.lit(","), F.lit("")).try_cast("double")
    return F.when(number != "", base * _magnitude(funding))


def exact_amount(funding: Column) -> Column:
    """The amount as a decimal number, to tell whether two are equal; null beyond 20 digits."""
    number = F.replace(F.regexp_extract(funding, _AMOUNT, 1), F.lit(","), F.lit(""))
    return number.try_cast("decimal(28,8)") * _magnitude(funding).cast("decimal(10,0)")


_THREE_LETTER = sorted(c.lower() for c in CURRENCIES if len(c) == 3 and c.isalpha() and c.lower() not in CURRENCY_CODES)
_SYMBOLS = sorted((k for k in CURRENCY_CODES if not k.isalpha()), key=lambda k: (-len(k), k))
_WORD_TOKENS = sorted([k for k in CURRENCY_CODES if k.isalpha()] + ["kr"] + _THREE_LETTER, key=lambda k: (-len(k), k))
_CURRENCY_TOKEN = (
    "(" + "|".join(re.escape(t) for t in _SYMBOLS)
    + r"|(?<!\p{L})(?:" + "|".join(_WORD_TOKENS) + r")(?!\p{L}))"
)


def currency_code(funding: Column) -> Column:
    """ISO code of the first currency token of an amount, or null.

    Symbols map to their code, three-letter codes to themselves upper-cased,
    and the ambiguous ``kr`` to null.
    """
    token = F.regexp_extract(F.lower(funding), _CURRENCY_TOKEN, 1)
    mapping = {**CURRENCY_CODES, **{c: c.upper() for c in _THREE_LETTER}}
    keys = sorted(mapping)
    lookup = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(mapping[k]) for k in keys]))
    return F.try_element_at(lookup, token)
