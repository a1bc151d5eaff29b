"""Numbering the rows of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each ``group`` in the given order.

    The rows are sorted into ranges over all tasks, so a group may span any number of them.  Each
    range counts its rows per group; the sum over the ranges before it is where its numbers start.
    Only those counts are shuffled by group.
    """
    keys = [F.col(group), *order]
    # Ids rise by one from row to row within a range, and ranges follow each other.
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    placed = placed.withColumn("_range", F.shiftright("_id", 33)).checkpoint()
    counts = placed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).agg(
        F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_group", "_of", (before - F.col("_first")).alias("_shift"))
    return (
        placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
        .withColumn(name, F.col("_id") + F.col("_shift"))
        .drop("_id", "_range", "_group", "_of", "_shift")
    )
