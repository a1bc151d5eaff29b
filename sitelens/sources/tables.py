"""Declared schemas of the input tables and typed readers for them.

Reading with a declared schema keeps the jobs independent of inference and
lets the Parquet reader prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPANY_SITES = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

NEWS_LINKS = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("news_url", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

CRAWL_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

PAGE_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

SECTOR_REGISTER = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("declared_at", T.TimestampType()),
])

STOPWORDS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "company_sites": COMPANY_SITES,
    "news_links": NEWS_LINKS,
    "crawl_pages": CRAWL_PAGES,
    "page_labels": PAGE_LABELS,
    "sector_register": SECTOR_REGISTER,
    "stopwords": STOPWORDS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (Parquet)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "parquet":
        return reader.parquet(table_path(base, name))
    return reader.format(fmt).load(f"{base.rstrip('/')}/{name}.{fmt}")


class Tables:
    """The input tables of one crawl snapshot, read lazily on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
