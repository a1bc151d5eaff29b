"""E-mail addresses and phone numbers found on pages, and per-site contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import patterns
from sitelens.functions.exprs import col, reusable
from sitelens.functions.rules import EMAIL_BLOCKLIST, PHONE_MAX_DIGITS, PHONE_MIN_DIGITS

PHONE_TEXT_SEP = " _ "


@reusable
def emails_in(html: Column | str) -> Column:
    """Lower-cased addresses found anywhere in raw HTML, in order."""
    return F.transform(F.regexp_extract_all(col(html), F.lit(patterns.EMAIL), 0), F.lower)


def email_allowed(value: Column, blocklist=EMAIL_BLOCKLIST) -> Column:
    low = F.lower(value)
    return ~F.exists(F.array(*[F.lit(b) for b in blocklist]), lambda b: low.contains(b))


def extract_emails(pages: DataFrame) -> DataFrame:
    return (
        pages.where(F.col("html").isNotNull())
        .select("url", F.posexplode(emails_in("html")).alias("pos", "value"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def filter_emails(mentions: DataFrame, blocklist=EMAIL_BLOCKLIST) -> DataFrame:
    return mentions.where(email_allowed(F.col("value"), blocklist))


def phone_candidates(text: Column, separators: str = r"\s", min_group: int = 2) -> Column:
    """Phone candidates in visible text, without the leading colon / spaces."""
    found = F.regexp_extract_all(text, F.lit(patterns.phone_pattern(separators, min_group)), 0)
    return F.transform(found, lambda m: F.regexp_replace(m, r"(?U)^[:\s]+|\s+$", ""))


def extract_phones(texts: DataFrame, separators: str = r"\s", min_group: int = 2) -> DataFrame:
    """``texts`` has url and text (page text with separator ' _ ')."""
    return (
        texts.select("url", F.posexplode(phone_candidates(F.col("text"), separators, min_group)).alias("pos", "value"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def normalize_phone(value: Column) -> Column:
    """Keep only ASCII digits and plus signs."""
    return F.regexp_replace(value, r"[^0-9+]", "")


def normalize_phones(phones: DataFrame) -> DataFrame:
    return phones.withColumn("value", normalize_phone(F.col("value")))


def phone_length_ok(value: Column, lo: int = PHONE_MIN_DIGITS, hi: int = PHONE_MAX_DIGITS) -> Column:
    digits = F.length(F.regexp_replace(value, r"[^0-9]", ""))
    return digits.between(lo, hi)


def filter_phones(phones: DataFrame, lo: int = PHONE_MIN_DIGITS, hi: int = PHONE_MAX_DIGITS) -> DataFrame:
    return phones.where(phone_length_ok(F.col("value"), lo, hi))


@reusable
def valid_phones_in(text: Column | str, lo: int = PHONE_MIN_DIGITS, hi: int = PHONE_MAX_DIGITS) -> Column:
    """Normalised phone numbers of valid length in a page's text, in order."""
    return F.filter(F.transform(phone_candidates(col(text)), normalize_phone), lambda v: phone_length_ok(v, lo, hi))


def prefer_international_array(values: Column) -> Column:
    """If any number has a ``+``, keep only the numbers with one."""
    has_plus = F.exists(values, lambda v: v.contains("+"))
    return F.when(has_plus, F.filter(values, lambda v: v.contains("+"))).otherwise(values)


def prefer_international(site_phones: DataFrame) -> DataFrame:
    """Rows (website, url, value): numbers without ``+`` dropped on sites that
    have any number with one.  The flag is computed once per site."""
    flags = site_phones.groupBy("website").agg(F.bool_or(F.col("value").contains("+")).alias("intl"))
    return (
        site_phones.join(flags, "website")
        .where(~F.col("intl") | F.col("value").contains("+"))
        .select("website", "url", "value")
        .distinct()
    )
