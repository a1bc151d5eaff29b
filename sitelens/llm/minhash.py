"""Near-duplicate documents: MinHash bands, verification, connected components.

1. Each text becomes its set of five-word shingles (64-bit hashes), 125 minima
   under universal hash functions, and 25 band keys of five minima each.  Two sets
   with similarity 0.8 share a band with probability 1 - (1 - 0.8^5)^25, above
   0.9999; with 0.85 it is above 0.999999.
2. Documents with equal sets are one node from here on.
3. Nodes that share a band key are put into one candidate cluster, by a link from each
   member of a band bucket to the bucket's smallest node.
4. Each cluster is searched for true links in blocks of bounded size.  A comparison first
   estimates similarity from the minima and then counts the intersection of the full sets.
   A node that has been reached is not compared again, so a large group of copies takes
   about as many comparisons as it has members, and only component labels leave the task.
5. Components of candidates and of links are found by alternating large-star and small-star.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.components import connected_components, with_smallest
from sitelens.llm.storage import Scratch, read

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
MINIMA = BANDS * BAND_ROWS
SIMILARITY_PERCENT = 80
# Five standard errors below the threshold: a true pair is refused once in millions.
SIGNATURE_SLACK = 5

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 2**62, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 4096
# Members of a cluster compared in one task: two blocks of this size at a time.
BLOCK = 4096


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of ``text``.

    A-Z are lower-cased and words end at ASCII white space.  Fewer than five words
    make one shingle; no words or no text make an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    width = min(n, SHINGLE_WORDS)
    s = h[: n - width + 1] + np.uint64(width)
    for k in range(1, width):
        s = s * _STEP + h[k : n - width + 1 + k]
    return np.unique(_mix(s))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each universal hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(x), _CHUNK):
        np.minimum(low, (_FACTORS[:, None] * x[None, start : start + _CHUNK] + _OFFSETS[:, None]).min(axis=1), out=low)
    return low


def _bands(low: np.ndarray) -> np.ndarray:
    rows = (low.reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)) * _BAND_FACTORS
    return _mix(rows.sum(axis=1, dtype=np.uint64)).view(np.int64)


def _set_key(shingles: np.ndarray) -> str | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest() if len(shingles) else None


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, bands, signatures = [], [], [], []
        for text in batch.column("text"):
            s = shingle_set(text.as_py())
            keys.append(_set_key(s))
            sizes.append(len(s))
            low = minima(s) if len(s) else None
            bands.append(None if low is None else _bands(low))
            signatures.append(None if low is None else low.astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(keys, pa.string()), pa.array(sizes, pa.int64()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            names=["doc_id", "text_hash", "set_key", "n_shingles", "bands", "signature"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sets = [], []
        for text, wanted in zip(batch.column("text"), batch.column("set_key")):
            s = shingle_set(text.as_py())
            if _set_key(s) == wanted.as_py():
                keys.append(wanted.as_py())
                sets.append(s.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(sets, pa.list_(pa.int64()))], names=["set_key", "shingles"])


def _components_of(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the row of the first one that it reaches over links."""
    share = percent / 100
    least = (share - SIGNATURE_SLACK * (share * (1 - share) / MINIMA) ** 0.5) * MINIMA
    label = np.full(len(sets), -1)
    free = np.arange(len(sets))
    while len(free):
        first, free = free[0], free[1:]
        label[first], reached = first, [first]
        while reached and len(free):
            at = reached.pop()
            likely = (signatures[free] == signatures[at]).sum(axis=1) >= least
            linked = []
            for other in free[likely]:
                a, b = sets[at], sets[other]
                if min(len(a), len(b)) * 100 >= max(len(a), len(b)) * percent:
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    if common * 100 >= (len(a) + len(b) - common) * percent:
                        linked.append(other)
            label[linked] = first
            reached += linked
            free = free[label[free] < 0]
    return label


def _link_members(percent: int):
    """Link each member of a block pair to the first member that it reaches."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_key", ignore_index=True)
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, MINIMA)
        label = _components_of(list(group["shingles"]), signatures, percent)
        keys = group["set_key"].to_numpy(dtype=object)
        moved = label != np.arange(len(label))
        return pd.DataFrame({
            "a": pd.Series(keys[moved], dtype=object), "b": pd.Series(keys[label[moved]], dtype=object)})

    return link


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    Takes ``doc_id, text`` and returns one row per input row: ``doc_id,
    n_shingles, component_id, kept, text_hash, component``.  ``text_hash`` is
    ``xxhash64(text)``; ``component`` names the group, also if no row of it has an id,
    and is null for texts without words.  ``component_id`` is the smallest ``doc_id``
    reachable over links and ``kept`` marks that document.  Texts that are null or
    without words link with nothing.  Rows that repeat an id share its fate; a row
    without an id is kept unless its group has a document with one.
    """
    scratch = Scratch(docs.sparkSession, "minhash")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sketches = scratch.save(
        docs.mapInArrow(
            _sketch, "doc_id long, text_hash long, set_key string, n_shingles long, bands array<long>, signature binary"),
        "sketches",
    )
    nodes = scratch.save(
        sketches.where("set_key is not null").groupBy("set_key")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "bands", "signature")).alias("n"))
        .select("set_key", "n.*"),
        "nodes",
    )
    buckets = nodes.select(F.explode("bands").alias("band"), "set_key")
    shared = buckets.groupBy("band").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = buckets.join(shared, "band").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(near, scratch)
    members = clusters.select(F.col("node").alias("set_key"), F.col("component").alias("cluster")).union(
        clusters.select("component", "component").distinct())
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = scratch.save(
        members.join(sizes, "cluster").join(nodes.select("set_key", "doc_id", "text_hash", "signature"), "set_key")
        .select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash"), "set_key", "signature", "cluster", "blocks"), "wanted")
    sets = scratch.save(
        docs.join(wanted.select("wanted_id", "wanted_hash", "set_key"),
                  (F.col("text_hash") == F.col("wanted_hash")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")))
        .select("text", "set_key").mapInArrow(_full_sets, "set_key string, shingles array<long>"), "sets")

    # Each block of a cluster meets each other one, and itself, in one task.
    blocks = (
        wanted.join(sets, "set_key").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
        .select("set_key", "signature", "shingles", "cluster", "block",
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("cluster", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    links = scratch.save(blocks.applyInPandas(_link_members(percent), "a string, b string"), "links")
    groups = connected_components(links, scratch)

    labels = nodes.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    labels = labels.select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    keys = with_smallest(labels, "component", "doc_id").select("set_key", "component", F.col("low").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return scratch.finish(
        sketches.select("doc_id", "text_hash", "n_shingles", "set_key").join(keys, "set_key", "left").select(
            "doc_id", "n_shingles", component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash", "component"),
        "groups")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over all ``documents``, at a similarity of 0.85."""
    return near_duplicates(read(spark, base, "documents"), percent=85).drop("text_hash", "component")
