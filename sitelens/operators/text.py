"""Page text and page elements (title, headings, time) as tables.

All operators take a pages table with ``url`` and ``html`` (for example the
loaded crawl snapshot) and work row by row, so they keep the input's
partitioning on ``url``; no operator here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.functions.exprs import reusable
from sitelens.functions.rules import DESCRIPTION_MIN_WORDS

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")


def page_text(pages: DataFrame, sep: str = " ") -> DataFrame:
    """Visible text of each page with ``sep`` between text nodes."""
    return pages.where(F.col("html").isNotNull()).select(
        "url", markup.visible_text("html", sep).alias("text")
    )


def page_elements(pages: DataFrame) -> DataFrame:
    """Title, h1-h6 and time elements in document order: url, pos, tag, text, datetime."""
    return (
        pages.where(F.col("html").isNotNull())
        .select("url", F.posexplode(markup.elements("html")).alias("pos", "e"))
        .select("url", F.col("pos").cast("int").alias("pos"), "e.tag", "e.text", "e.datetime")
    )


def word_count(text):
    """Number of runs of non-white-space characters."""
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def is_descriptive(tag, text, min_words: int = DESCRIPTION_MIN_WORDS):
    return tag.isin(*HEADING_TAGS) & (word_count(text) >= min_words)


def descriptive_headings(elements: DataFrame, min_words: int = DESCRIPTION_MIN_WORDS) -> DataFrame:
    """Headings h1-h6 with at least ``min_words`` words."""
    return elements.where(is_descriptive(F.col("tag"), F.col("text"), min_words)).select("url", "pos", "tag", "text")


@reusable
def first_description(html, min_words: int = DESCRIPTION_MIN_WORDS):
    """Text of the first descriptive heading of a page, as a column expression."""
    found = F.filter(markup.elements(html), lambda e: is_descriptive(e["tag"], e["text"], min_words))
    return F.try_element_at(found, F.lit(1))["text"]


def page_description(pages: DataFrame, min_words: int = DESCRIPTION_MIN_WORDS) -> DataFrame:
    """One row per loaded page: its first heading with enough words, or null."""
    return pages.where(F.col("html").isNotNull()).select(
        "url", first_description("html", min_words).alias("candidate_description")
    )
