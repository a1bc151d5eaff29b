"""Reading the input tables and keeping intermediate ones.

Intermediate tables are Parquet files in the shared checkpoint folder.  They cut
lineage, so a lost executor costs a re-read and not a recomputation, and their
file sizes are known when the next step is planned, so Spark broadcasts one only
if it is small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sitelens.session import ensure_checkpoint_dir
from sitelens.sources.tables import table_path

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class Scratch:
    """A new folder for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._saved: list[DataFrame] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        path = f"{self.root}/{len(self._saved):03d}-{name}"
        # The stored table replaces the shuffle files behind it, so they go at once.
        before = self.spark.conf.get(_CLEAN_UP)
        self.spark.conf.set(_CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEAN_UP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        self._saved.append(stored)
        return stored

    def finish(self, df: DataFrame, name: str) -> DataFrame:
        """Write the result of the run and remove all that was saved before it."""
        before = list(self._saved)
        stored = self.save(df, name)
        for table in before:
            self.drop(table)
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that this object saved and that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(stored.scratch_path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
