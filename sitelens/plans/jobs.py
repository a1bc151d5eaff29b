"""The two batch jobs with their side outputs, and the entry point running both.

A job run

1. reads its seeds and the crawl with declared schemas,
2. writes invalid seed rows, with their raw value, to a quarantine folder,
3. writes the URLs that could not be loaded to a rejects folder,
4. writes its result as one CSV file, unless the output folder already holds a
   finished result (``_SUCCESS``), which is then reused as it is.

Side outputs are written only when the main output is computed, so a reused
output costs nothing but the marker check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.plans.funding_rounds import RoundsPlan
from sitelens.plans.site_profiles import SitePlan, unloaded
from sitelens.sources import seeds, sinks
from sitelens.sources.tables import Tables

SIDE_FOLDERS = ("quarantine", "missing_pages")


def _write_side(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.mode("overwrite").parquet(path)


def site_missing_pages(plan: SitePlan) -> DataFrame:
    """Site seed and subpage URLs that did not load (kind site / subpage)."""
    site_urls = plan.seeds.select(F.lit("site").alias("kind"), F.col("website").alias("ref"), F.col("website").alias("url"))
    sub_urls = plan.frontier.where(~F.col("is_home")).select(
        F.lit("subpage").alias("kind"), F.col("website").alias("ref"), "url"
    )
    return plan.unloaded(site_urls.unionByName(sub_urls).distinct()).select("kind", "ref", "url", "reason", "error")


def news_missing_pages(plan: RoundsPlan) -> DataFrame:
    """News seed URLs that did not load (kind news)."""
    urls = plan.seeds.select(F.lit("news").alias("kind"), F.col("news_url").alias("ref"), F.col("news_url").alias("url")).distinct()
    return unloaded(urls, plan.crawl_pages).select("kind", "ref", "url", "reason", "error")


def run_site_profiles(spark: SparkSession, base: str, out: str, side: str | None = None) -> tuple[DataFrame, bool]:
    """Job 1 into folder ``out`` (CSV); side outputs under ``side`` if given.

    Returns the profile file read back as text and whether it was reused.
    """
    t = Tables(spark, base)
    plan = SitePlan(t.company_sites, t.crawl_pages, t.stopwords)

    def compute() -> DataFrame:
        _write_side(seeds.site_quarantine(t.company_sites), side and f"{side}/quarantine")
        _write_side(site_missing_pages(plan), side and f"{side}/missing_pages")
        return sinks.profiles_csv_frame(plan.profiles)

    return sinks.materialize_if_absent(
        spark, out, compute, write=sinks.write_csv,
        read=lambda p: sinks.read_csv_text(spark, p, sinks.PROFILE_HEADER),
    )


def run_funding_rounds(spark: SparkSession, base: str, out: str, side: str | None = None) -> tuple[DataFrame, bool]:
    """Job 2 into folder ``out`` (CSV); side outputs under ``side`` if given."""
    t = Tables(spark, base)
    plan = RoundsPlan(t.news_links, t.crawl_pages)

    def compute() -> DataFrame:
        _write_side(seeds.news_quarantine(t.news_links), side and f"{side}/quarantine")
        _write_side(news_missing_pages(plan), side and f"{side}/missing_pages")
        return sinks.rounds_csv_frame(plan.rounds)

    return sinks.materialize_if_absent(
        spark, out, compute, write=sinks.write_csv,
        read=lambda p: sinks.read_csv_text(spark, p, sinks.ROUND_HEADER),
    )


def run_jobs(spark: SparkSession, base: str, profiles_out: str, rounds_out: str) -> DataFrame:
    """Run the profile job, then the rounds job, each only if unfinished.

    Returns one row per job: job, action (reused or computed) and rows (data
    rows in its folder after the run).  Only the two counts reach the driver.
    """
    results = []
    for job, run, out in (
        ("site_profiles", run_site_profiles, profiles_out),
        ("funding_rounds", run_funding_rounds, rounds_out),
    ):
        rows, reused = run(spark, base, out, f"{out.rstrip('/')}_side")
        results.append((job, "reused" if reused else "computed", rows.count()))
    return spark.createDataFrame(results, "job string, action string, rows bigint")
