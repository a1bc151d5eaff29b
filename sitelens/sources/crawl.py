"""The crawl snapshot: the current version of every fetched URL.

``crawl_pages`` holds one row per fetch, re-delivered fetches repeated and
rows stored in arrival order, not fetch order.  The snapshot keeps, per URL,
the latest fetch that loaded (non-null html), else the latest fetch at all.

Plan: one hash-partitioned aggregation on ``url`` taking the maximum of a
struct ordered by (loaded, fetched_at, fetch_id).  Identical re-delivered rows
collapse in the map-side partial aggregate before the shuffle, and the result
stays hash-partitioned on ``url``, so every later join or grouping on ``url``
reuses that partitioning instead of shuffling the HTML again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["url", "host", "fetch_id", "status", "html", "fetched_at"]


def latest_fetches(crawl: DataFrame) -> DataFrame:
    """Latest version of each URL, with its ``error`` and a ``loaded`` flag."""
    best = F.max(
        F.struct(
            F.col("html").isNotNull().alias("loaded"),
            F.col("fetched_at"),
            F.col("fetch_id"),
            F.col("host"),
            F.col("status"),
            F.col("error"),
            F.col("html"),
        )
    ).alias("best")
    return crawl.groupBy("url").agg(best).select(
        "url",
        "best.host",
        "best.fetch_id",
        "best.status",
        "best.html",
        "best.fetched_at",
        "best.error",
        "best.loaded",
    )


def fetch_states(crawl: DataFrame) -> DataFrame:
    """Per URL: ``loaded`` (any fetch has html) and the ``error`` of the fetch
    the snapshot chooses.  The same choice as :func:`latest_fetches`, without
    carrying the HTML, for reject tables."""
    best = F.max(
        F.struct(F.col("html").isNotNull().alias("loaded"), "fetched_at", "fetch_id", "error")
    ).alias("best")
    return crawl.groupBy("url").agg(best).select("url", "best.loaded", "best.error")


def latest_pages(crawl: DataFrame) -> DataFrame:
    """Crawl snapshot: one row per URL with the chosen fetch's columns."""
    return latest_fetches(crawl).select(*SNAPSHOT_COLUMNS)


def loaded_pages(crawl: DataFrame) -> DataFrame:
    """Snapshot pages that loaded (html not null, whatever the status)."""
    return latest_fetches(crawl).where(F.col("loaded")).select(*SNAPSHOT_COLUMNS)


def ok_pages(pages: DataFrame) -> DataFrame:
    """Pages allowed to contribute links: status 200 with html."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url", "status")


# The same snapshot stated in SQL over the raw table.
LATEST_PAGES_SQL = """
SELECT url, host, fetch_id, status, html, fetched_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY url
      ORDER BY (html IS NOT NULL) DESC, fetched_at DESC, fetch_id DESC) AS rn
  FROM crawl_pages) t
WHERE rn = 1
"""

OK_PAGES_SQL = """
SELECT url, status FROM (""" + LATEST_PAGES_SQL + """) p
WHERE status = 200 AND html IS NOT NULL
"""
