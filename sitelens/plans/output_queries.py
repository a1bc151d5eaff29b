"""Queries that write outputs: CSV files, reusable results and the job runner.

Each function is ``(spark, base) -> DataFrame``.  Outputs go to a new folder
under the session's shared checkpoint folder; the returned rows are read back
from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.plans import jobs
from sitelens.plans.funding_rounds import RoundsPlan
from sitelens.plans.site_profiles import SitePlan
from sitelens.sources import crawl, sinks
from sitelens.sources.tables import Tables


def write_profiles(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Site profiles written as one UTF-8 CSV, read back as text."""
    t = Tables(spark, base)
    profiles = SitePlan(t.company_sites, t.crawl_pages, t.stopwords).profiles
    return sinks.write_profiles(spark, profiles, path or sinks.scratch_folder(spark, "profiles"))


def write_rounds(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Funding rounds written as one UTF-8 CSV, read back as text."""
    t = Tables(spark, base)
    rounds = RoundsPlan(t.news_links, t.crawl_pages).rounds
    return sinks.write_rounds(spark, rounds, path or sinks.scratch_folder(spark, "rounds"))


def materialize_if_absent(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The crawl snapshot stored in ``path``: reused if finished, else computed."""
    def snapshot() -> DataFrame:
        return crawl.latest_pages(Tables(spark, base).crawl_pages).drop("host")

    rows, _ = sinks.materialize_if_absent(spark, path or sinks.scratch_folder(spark, "snapshot"), snapshot)
    return rows


def run_jobs(spark: SparkSession, base: str, profiles_out: str | None = None, rounds_out: str | None = None) -> DataFrame:
    """Run both jobs into their folders, each only if not already finished."""
    return jobs.run_jobs(
        spark, base,
        profiles_out or sinks.scratch_folder(spark, "profiles"),
        rounds_out or sinks.scratch_folder(spark, "rounds"),
    )
