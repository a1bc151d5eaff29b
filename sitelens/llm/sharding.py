"""Shards for training data by fixed virtual slots.

A document's id decides its virtual slot, for good.  A small stored map gives the shard
of each slot.  Adding a shard or rebalancing edits the map: only documents of the slots
that it moves change their shard.  Every edit is stored as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.storage import Scratch, read

SHARDS = 40
VIRTUAL_SLOTS = 8192
# Rows of one slot are numbered in this many independent parts, so that even rows that
# all lack an id are spread over tasks.
PARTS = 8
ROW_OVERHEAD = 16


def virtual_slot(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(VIRTUAL_SLOTS)).cast("int")


def _joins(slot: Column, shard: Column) -> Column:
    """Whether ``slot`` moves to ``shard`` when that shard is added: one slot in shard + 1 does."""
    return F.pmod(F.xxhash64(slot, shard), shard + 1) == 0


def slot_map(spark: SparkSession, shards: int) -> DataFrame:
    """``virtual_slot, shard`` for a new set of ``shards``, as if they had been added one by one."""
    slot = F.col("virtual_slot")
    last = F.aggregate(
        F.sequence(F.lit(0), F.lit(shards - 1)), F.lit(0),
        lambda shard, k: F.when(_joins(slot, k), k).otherwise(shard))
    return spark.range(VIRTUAL_SLOTS).select(F.col("id").cast("int").alias("virtual_slot")).withColumn("shard", last)


def add_shard(slots: DataFrame, shards: int) -> DataFrame:
    """The map after one more shard joins ``shards`` existing ones; slots move only to it."""
    new = F.lit(shards)
    return slots.withColumn("shard", F.when(_joins(F.col("virtual_slot"), new), new).otherwise(F.col("shard")))


def rebalance(slots: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The map after moving slots from shards with too many bytes to those with too few.

    ``slot_bytes`` has ``virtual_slot, bytes``.  A shard keeps slots up to the mean; the
    others fill the gaps of the rest in order.  Both tables have at most one row per slot.
    """
    sized = slots.join(slot_bytes, "virtual_slot", "left").fillna(0, ["bytes"])
    total = F.sum("bytes").over(Window.partitionBy())
    running = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.xxhash64("virtual_slot"), "virtual_slot"))
    sized = sized.withColumn("mean", total / shards).withColumn("running", running)
    spare = F.col("running") > F.col("mean")
    moved = sized.where(spare).withColumn(
        "middle", F.sum("bytes").over(Window.orderBy("shard", "running", "virtual_slot")) - F.col("bytes") / 2)
    kept = sized.where(~spare).groupBy("shard").agg(F.sum("bytes").alias("kept"))
    room = slots.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(kept, "shard", "left")
    mean = sized.agg(F.max("mean").alias("mean"))
    room = room.join(F.broadcast(mean)).withColumn("gap", F.col("mean") - F.coalesce("kept", F.lit(0)))
    high = F.sum("gap").over(Window.orderBy("shard"))
    room = room.select(F.col("shard").alias("target"), (high - F.col("gap")).alias("low"), high.alias("high"))
    moved = moved.join(F.broadcast(room), (F.col("middle") >= F.col("low")) & (F.col("middle") < F.col("high")), "left")
    return sized.where(~spare).select("virtual_slot", "shard").union(
        moved.select("virtual_slot", F.coalesce("target", "shard")))


def store_map(slots: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the map and read it back."""
    path = f"{folder}/version={version}"
    slots.coalesce(1).write.parquet(path)
    return slots.sparkSession.read.schema(slots.schema).parquet(path)


def assign(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put each row of ``docs(doc_id, text)`` into one of ``shards`` shards.

    Returns ``doc_id``; ``size``, the bytes of the text plus ``ROW_OVERHEAD``;
    ``text_crc32``; ``law``, which is ``key``: the id and the number of shards decide;
    ``shard``; ``slot``, the row's place in its shard, without gaps from 0;
    ``grown_shard``, its shard once one more is added; and ``virtual_slot``.  A null text
    counts as empty.  Rows without an id share one virtual slot.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = scratch.save(
        docs.select(
            F.col("doc_id").cast("long"), (F.octet_length(data) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"), virtual_slot(F.col("doc_id").cast("long")).alias("virtual_slot"),
        ).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(PARTS)).cast("int")),
        "rows",
    )
    parts = rows.groupBy("virtual_slot", "part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    current = store_map(slot_map(docs.sparkSession, shards), f"{scratch.root}/slot-map", 1)
    grown = store_map(add_shard(current, shards), f"{scratch.root}/slot-map", 2)
    # At most VIRTUAL_SLOTS * PARTS rows, whatever the number of documents.
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot", "part")) - F.col("n")
    placed = (
        parts.join(F.broadcast(current), "virtual_slot")
        .join(F.broadcast(grown.withColumnRenamed("shard", "grown_shard")), "virtual_slot")
        .select("virtual_slot", "part", "shard", "grown_shard", before.alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(F.broadcast(placed), ["virtual_slot", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("before") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard", "virtual_slot")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of all ``documents``."""
    return assign(read(spark, base, "documents"))
