"""Seed lists: company web sites and news articles, cleaned and validated.

Seeds are typed in by people, so URLs carry white space, upper-case hosts,
missing schemes or junk.  Each scan keeps one row per input row, marks it
valid or not, and can write the invalid rows, with their raw value, to a
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scheme, authority and the rest of a URL.
_URL_PARTS = r"^([^:/?#\s]+)://([^/?#]*)(.*)$"
# A host of dot-separated labels ending in a label of two or more letters.
_HOST_OK = r"^(?:[a-z0-9-]+\.)+[a-z]{2,}$"


def trim_unicode(c):
    """Trim Unicode white space (no-break spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_website(raw):
    """Normalised site URL as ``struct(website, host)``; both null if invalid.

    White space is trimmed, ``https://`` is added when there is no scheme,
    scheme and host are lower-cased and a bare host gets a trailing ``/``.
    """
    t = trim_unicode(raw)
    with_scheme = F.when(F.instr(t, "://") > 0, t).otherwise(F.concat(F.lit("https://"), t))
    scheme = F.lower(F.regexp_extract(with_scheme, _URL_PARTS, 1))
    host = F.lower(F.regexp_extract(with_scheme, _URL_PARTS, 2))
    rest = F.regexp_extract(with_scheme, _URL_PARTS, 3)
    rest = F.when(rest == "", F.lit("/")).otherwise(rest)
    valid = (
        t.isNotNull()
        & (t != "")
        & scheme.isin("http", "https")
        & host.rlike(_HOST_OK)
    )
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(
        F.when(valid, F.concat(scheme, F.lit("://"), host, rest)).alias("website"),
        F.when(valid, host).alias("host"),
        valid.alias("valid"),
    )


def scan_sites(company_sites: DataFrame) -> DataFrame:
    """One row per listed site: normalised website, host and validity."""
    n = normalize_website(F.col("website"))
    return company_sites.select(
        "listing_id",
        "client_id",
        n["website"].alias("website"),
        n["host"].alias("host"),
        n["valid"].alias("valid"),
    )


def valid_sites(company_sites: DataFrame) -> DataFrame:
    """Valid site seeds: listing_id, client_id, website, host."""
    return scan_sites(company_sites).where("valid").drop("valid")


def valid_news_url(raw):
    """Whether an article's address, once trimmed, is a web address with a dotted host."""
    return F.coalesce(trim_unicode(raw).rlike(r"^https?://[^/?#]*\."), F.lit(False))


def scan_news(news_links: DataFrame) -> DataFrame:
    """One row per listed article: trimmed URL, cleaned client id, validity."""
    url = trim_unicode(F.col("news_url"))
    client = trim_unicode(F.col("client_id"))
    return news_links.select(
        "link_id",
        F.when(client != "", client).alias("client_id"),
        url.alias("news_url"),
        valid_news_url(F.col("news_url")).alias("valid"),
    )


def valid_news(news_links: DataFrame) -> DataFrame:
    return scan_news(news_links).where("valid").drop("valid")


def site_quarantine(company_sites: DataFrame) -> DataFrame:
    """Invalid site seed rows with their raw value, for the quarantine table."""
    return company_sites.where(~normalize_website(F.col("website"))["valid"]).select(
        F.lit("sites").alias("source"), F.col("listing_id").alias("id"), F.col("website").alias("raw")
    )


def news_quarantine(news_links: DataFrame) -> DataFrame:
    """Invalid news seed rows with their raw value."""
    return news_links.where(~valid_news_url(F.col("news_url"))).select(
        F.lit("news").alias("source"), F.col("link_id").alias("id"), F.col("news_url").alias("raw")
    )


def dedup_seeds(company_sites: DataFrame) -> DataFrame:
    """Distinct normalised websites with the seed rows and clients listing them."""
    return (
        valid_sites(company_sites)
        .groupBy("website")
        .agg(
            F.array_sort(F.collect_list("listing_id")).alias("listing_ids"),
            F.array_sort(F.collect_set("client_id")).alias("client_ids"),
            F.count(F.lit(1)).alias("n"),
        )
    )


# News seeds in SQL (used to check the scan).
SCAN_NEWS_SQL = r"""
SELECT link_id,
       NULLIF(regexp_replace(client_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS client_id,
       regexp_replace(news_url, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS news_url,
       coalesce(regexp_matches(regexp_replace(news_url, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '^https?://[^/?#]*\.'), false) AS valid
FROM news_links
"""


# Site seeds in SQL: the same normalisation and validity rule as scan_sites.
SCAN_SITES_SQL = r"""
WITH trimmed AS (
  SELECT listing_id, client_id, regexp_replace(website, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS w
  FROM company_sites),
schemed AS (
  SELECT *, CASE WHEN strpos(w, '://') > 0 THEN w ELSE 'https://' || w END AS ws FROM trimmed),
parts AS (
  SELECT *,
         lower(regexp_extract(ws, '^([^:/?#\s]+)://([^/?#]*)(.*)$', 1)) AS sch,
         lower(regexp_extract(ws, '^([^:/?#\s]+)://([^/?#]*)(.*)$', 2)) AS h,
         regexp_extract(ws, '^([^:/?#\s]+)://([^/?#]*)(.*)$', 3) AS rest
  FROM schemed),
checked AS (
  SELECT *, coalesce(w <> '' AND sch IN ('http', 'https')
                     AND regexp_full_match(h, '(?:[a-z0-9-]+\.)+[a-z]{2,}'), false) AS valid
  FROM parts)
SELECT listing_id, client_id,
       CASE WHEN valid THEN sch || '://' || h || CASE WHEN rest = '' THEN '/' ELSE rest END END AS website,
       CASE WHEN valid THEN h END AS host,
       valid
FROM checked
"""

DEDUP_SEEDS_SQL = """
SELECT website, list_sort(list(listing_id)) AS listing_ids,
       coalesce(list_sort(list(DISTINCT client_id) FILTER (WHERE client_id IS NOT NULL)), []::VARCHAR[]) AS client_ids,
       count(*) AS n
FROM (""" + SCAN_SITES_SQL + """) s
WHERE valid
GROUP BY website
"""
