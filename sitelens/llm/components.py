"""Connected components by alternating large-star and small-star.

Both steps replace edges by edges to smaller neighbours (Kiveris et al.,
"Connected Components in MapReduce and Beyond"), until every component is a star
around its smallest node.  A node's neighbours are never gathered: the smallest
is found by an aggregation and joined back part by part, so a node with millions
of neighbours stays spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import Scratch


# Parts over which the rows of one key are spread when their minimum is joined back.
PARTS = 1024


def with_smallest(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``rows`` with ``low``, the smallest ``value`` among the rows of the same ``key``.

    Rows with a null key are left out.  No task reads more than about one of
    ``PARTS`` parts of a key's rows.
    """
    split = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int"))
    lowest = (
        split.groupBy(key, "part").agg(F.min(value).alias("low"))
        .groupBy(key).agg(F.min("low").alias("low"), F.collect_list("part").alias("parts"))
        .select(key, "low", F.explode("parts").alias("part"))
    )
    return split.join(lowest, [key, "part"]).drop("part")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return with_smallest(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    found = with_smallest(edges, "a", "b")
    return found.select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"),
                        F.col("low").alias("b")).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)`` but the component roots.

    ``component`` is the smallest node reachable.  Self-links, repeated links and
    links with a null end are ignored; without links the result is empty.
    """
    current = scratch.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    state = None
    while True:
        reached = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if reached == state or reached[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = reached
        following = scratch.save(_small_star(_large_star(current)), "edges")
        scratch.drop(current)
        current = following
