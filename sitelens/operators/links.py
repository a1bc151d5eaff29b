"""Link extraction, filtering, resolution, classification and near-dedup.

Per-page steps are array expressions over one row, so they never shuffle.
The per-site walk (near-duplicate and anchor removal) is an ordered fold over
the site's links; a site's links come from at most three pages (the homepage
and two English variants), so the folded array is bounded by page size, not
by table size, and sites are folded in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions import markup, urls
from sitelens.functions.exprs import col, reusable
from sitelens.functions.rules import CATEGORY_KEYWORDS, NEAR_DUPLICATE_EDITS

ANCHOR_SUFFIX = r"/#\S+$"


def extract_links(pages: DataFrame) -> DataFrame:
    """Every quoted href value of every loaded page: url, pos, link."""
    return (
        pages.where(F.col("html").isNotNull())
        .select("url", F.posexplode(markup.hrefs("html")).alias("pos", "link"))
        .withColumn("pos", F.col("pos").cast("int"))
    )


def internal_link(link: Column, base: Column) -> Column:
    """The link after the ``//`` scheme fix if it stays on the base site, else null."""
    fixed = urls.fix_scheme_relative(link, base)
    keep = fixed.startswith(base) | urls.is_root_relative(fixed)
    return F.when(keep, fixed)


def internal_links(links: DataFrame, base_col: str = "url") -> DataFrame:
    """Links that start with the base URL or with a single ``/``."""
    fixed = internal_link(F.col("link"), F.col(base_col))
    return links.withColumn("link", fixed).where(F.col("link").isNotNull())


def drop_asset_links(links: DataFrame) -> DataFrame:
    """Links whose path is not a stylesheet, script, image, data file or font."""
    return links.where(~urls.is_asset(F.col("link")))


def resolve_links(links: DataFrame, base_col: str = "url") -> DataFrame:
    """Root-relative links made absolute against the base's origin."""
    return links.withColumn("link", urls.resolve(F.col("link"), F.col(base_col)))


@reusable
def base_links(html: Column | str, base: Column | str) -> Column:
    """Subpage links of one page as an array, in order.

    hrefs -> internal (prefix rule) -> not an asset -> first occurrence of each
    value -> resolved against the base's origin.
    """
    base = col(base)
    fixed = F.transform(markup.hrefs(html), lambda h: internal_link(h, base))
    kept = F.filter(fixed, lambda h: h.isNotNull() & ~urls.is_asset(h))
    return F.transform(F.array_distinct(kept), lambda h: urls.resolve(h, base))


@reusable
def link_categories(link: Column | str) -> Column:
    """Array of the categories (contact, legal, about) whose keywords occur."""
    text = urls.decoded_lower_path(col(link))
    hits = [
        F.when(F.exists(F.array(*[F.lit(k) for k in words]), lambda k: text.contains(k)), F.lit(cat))
        for cat, words in CATEGORY_KEYWORDS.items()
    ]
    return F.array_compact(F.array(*hits))


def classify_links(links: DataFrame) -> DataFrame:
    """One row per link and matching category (links without one give none)."""
    return links.select("*", F.explode(link_categories("link")).alias("category"))


def _near(u: Column, kept: Column, max_distance: int) -> Column:
    return F.exists(kept, lambda k: F.levenshtein(u, k, max_distance) >= 0)


def _anchor_repeat(u: Column, kept: Column) -> Column:
    return F.array_contains(kept, u) | F.array_contains(kept, F.regexp_replace(u, ANCHOR_SUFFIX, ""))


def greedy_walk(links: Column, near: bool = True, anchors: bool = True,
                max_distance: int = NEAR_DUPLICATE_EDITS) -> Column:
    """Fold over an ordered array of links, keeping each link unless it is a
    near duplicate (within ``max_distance`` edits) of, or an anchor on, a link
    already kept.  The rule is order dependent and not transitive."""
    empty = F.array().cast("array<string>")

    def step(kept: Column, u: Column) -> Column:
        drop = F.lit(False)
        if near:
            drop = drop | _near(u, kept, max_distance)
        if anchors:
            drop = drop | _anchor_repeat(u, kept)
        return F.when(drop, kept).otherwise(F.concat(kept, F.array(u)))

    return F.aggregate(links, empty, step)


def walk_site_links(site_links: DataFrame, near: bool = True, anchors: bool = True,
                    max_distance: int = NEAR_DUPLICATE_EDITS) -> DataFrame:
    """Per website, the links kept by the greedy walk in (variant, pos) order.

    Returns website, pos (rank among kept links) and link.
    """
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct("variant", "pos", "link"))), lambda s: s["link"]
    )
    return (
        site_links.groupBy("website")
        .agg(greedy_walk(ordered, near, anchors, max_distance).alias("kept"))
        .select("website", F.posexplode("kept").alias("pos", "link"))
        .withColumn("pos", F.col("pos").cast("int"))
    )
