"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from sitelens.session import DEFAULT_CONF, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("sitelens-tests")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def rows(df, *cols):
    """Rows of ``df`` as sorted tuples (of ``cols`` if given)."""
    if cols:
        df = df.select(*cols)
    return sorted(tuple(r) for r in df.collect())
