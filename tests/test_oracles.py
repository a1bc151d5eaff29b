"""Queries compared with their SQL statement run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from sitelens.operators import labels
from sitelens.plans import company_queries
from sitelens.sources import seeds


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("crawl_pages", "company_sites", "news_links", "page_labels", "stopwords"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(base, name + '.parquet')}')")
    return con.execute(sql).fetchdf()


def test_label_agreement_matches_sql(spark, sf001):
    ours = {(r.url, r.kind): r.agreement for r in company_queries.page_label_consensus(spark, sf001).collect()}
    theirs = duck(sf001, labels.PAGE_LABEL_CONSENSUS_SQL)
    for r in theirs.itertuples(index=False):
        assert abs(ours[(r.url, r.kind)] - r.agreement) < 1e-12
