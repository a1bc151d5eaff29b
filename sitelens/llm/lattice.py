"""Near-duplicate embeddings by lattice hashing.

Each of ``TABLES`` tables projects a unit vector to 16 random directions and
decodes both halves to their nearest points of the E8 lattice.  The two points
name the vector's cell; the cell that differs in the half nearest to a border
(its second-nearest point) is probed as well.  Vectors that meet in a cell are
compared by cosine in double precision.

Comparisons happen inside the cells, in blocks of bounded size, and only counts
and component labels leave them, so a large group of copies gives as many rows as
it has members.  Vectors carry all their cells: a pair that meets in several is
counted only in the one with the smallest key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.components import connected_components, with_smallest
from sitelens.llm.storage import Scratch, read

COSINE = 0.95
TABLES = 24
HALVES = 2
# Lattice units per projected unit length: a larger cell finds more and compares more.
CELL = 1.4
# Vectors of one cell compared in one task: two blocks of this size at a time.
BLOCK = 1024
_SEED = 8


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest points with integer coordinates of even sum."""
    r = np.rint(x)
    odd = np.flatnonzero(r.sum(axis=1) % 2)
    off = x[odd] - r[odd]
    worst = np.abs(off).argmax(axis=1)
    step = np.where(off[np.arange(len(odd)), worst] >= 0, 1.0, -1.0)
    r[odd, worst] += step
    return r


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest E8 point of each row of ``x``, a neighbouring one, and the gap.

    E8 is D8 together with D8 shifted by one half.  Points are doubled, so that
    they are integers.  The neighbour is the nearest point across the closest
    cell border; the gap is by how much farther (squared) it is.
    """
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    near = np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)
    off = x - near
    # Neighbours along (+-1, +-1, 0...) and along (+-1/2)^8 with an even number of minus signs.
    size = np.abs(off)
    order = np.argsort(-size, axis=1)[:, :2]
    rows = np.arange(len(x))
    sign = np.where(off >= 0, 1.0, -1.0)
    pair = np.zeros_like(x)
    for k in range(2):
        pair[rows, order[:, k]] = sign[rows, order[:, k]]
    spread = sign / 2
    odd = np.flatnonzero((sign < 0).sum(1) % 2)
    spread[odd, size[odd].argmin(axis=1)] *= -1
    gap_pair, gap_spread = (2 - 2 * (off * pair).sum(1)), (2 - 2 * (off * spread).sum(1))
    step = np.where((gap_pair <= gap_spread)[:, None], pair, spread)
    return 2 * near, 2 * (near + step), np.minimum(gap_pair, gap_spread)


def _hash_rows(table: int, points: np.ndarray) -> np.ndarray:
    factors = np.random.default_rng([_SEED, table, 1]).integers(1, 2**62, points.shape[1], dtype=np.int64) | 1
    h = ((np.rint(points).astype(np.int64) * factors).sum(axis=1) + factors[0]).view(np.uint64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (h ^ (h >> np.uint64(29))).view(np.int64)


def cells(unit: np.ndarray) -> np.ndarray:
    """Two cell keys per table for each unit vector: its own cell and the probed one."""
    dim = unit.shape[1]
    keys = []
    for table in range(TABLES):
        random = np.random.default_rng([_SEED, table]).standard_normal((dim, 8 * HALVES))
        x = unit @ random / CELL
        halves = [nearest_e8(x[:, 8 * k : 8 * k + 8]) for k in range(HALVES)]
        gaps = np.stack([g for _, _, g in halves])
        own = np.concatenate([near for near, _, _ in halves], axis=1)
        probed = np.concatenate(
            [np.where((gaps.argmin(axis=0) == k)[:, None], other, near) for k, (near, other, _) in enumerate(halves)],
            axis=1)
        keys += [_hash_rows(table, own), _hash_rows(table, probed)]
    return np.stack(keys, axis=1)


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length one, or null if it has no direction."""
    if not vector or any(v is None for v in vector):
        return None
    v = np.asarray(vector, np.float64)
    if not np.isfinite(v).all():
        return None
    # Scaling by the largest component first keeps the squares within range.
    top = np.abs(v).max()
    return v / top / np.linalg.norm(v / top) if top > 0 else None


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [_unit(v) for v in batch.column("embedding").to_pylist()]
        nodes = [None if u is None else hashlib.blake2b(u.tobytes(), digest_size=16).hexdigest() for u in units]
        found: list = [None] * len(units)
        for dim in {len(u) for u in units if u is not None}:
            rows = [i for i, u in enumerate(units) if u is not None and len(u) == dim]
            for i, keys in zip(rows, cells(np.stack([units[i] for i in rows]))):
                found[i] = keys
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(nodes, pa.string()), pa.array(units, pa.list_(pa.float64())),
             pa.array(found, pa.list_(pa.int64()))],
            names=["vec_id", "node", "unit", "cells"])


def _labels(linked: np.ndarray) -> np.ndarray:
    """Smallest row number reachable over ``linked``, for each row."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _met_before(keys: np.ndarray, cell: int) -> np.ndarray:
    """Pairs of rows that share a cell with a smaller key than ``cell``."""
    met = np.zeros((len(keys), len(keys)), bool)
    for k in range(keys.shape[1]):
        rows = np.flatnonzero(keys[:, k] < cell)
        for other in (k - k % 2, k - k % 2 + 1):
            met[rows] |= keys[rows, k][:, None] == keys[:, other][None, :]
    return met


def _result(nodes: np.ndarray, links: np.ndarray, low: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"node": pd.Series(nodes, dtype=object), "links": links, "low": pd.Series(low, dtype=object)})


def _count_links(cosine: float):
    """Links of each member of a cell to members not met in another cell."""

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        cell, first, second = key
        nodes, block, copies = (group[c].to_numpy() for c in ("node", "block", "copies"))
        sizes = group["unit"].map(len).to_numpy()
        linked = np.zeros((len(nodes), len(nodes)), bool)
        for dim in np.unique(sizes):
            rows = np.flatnonzero(sizes == dim)
            unit = np.stack(group["unit"].to_numpy()[rows])
            linked[np.ix_(rows, rows)] = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        if first != second:
            linked &= block[:, None] != block[None, :]
        if not linked.any():
            return _result(nodes[:0], copies[:0], nodes[:0])
        new = linked & ~_met_before(np.stack(group["cells"].to_numpy()), cell)
        return _result(nodes, new @ copies, nodes[_labels(linked)])

    return count


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Takes ``vec_id, embedding`` and returns one row per input row: ``vec_id,
    n_links, component_id, kept``.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` reachable over links and
    ``kept`` marks that vector.  Vectors that are null, empty, zero or hold a null
    or non-finite component link with nothing; so do vectors of unequal length.
    """
    scratch = Scratch(vectors.sparkSession, "lattice")
    stored = scratch.save(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .mapInArrow(_add_cells, "vec_id long, node string, unit array<double>, cells array<long>"),
        "vectors",
    )
    # Equal vectors are compared once and counted as often as they occur.
    nodes = scratch.save(
        stored.where("node is not null").groupBy("node")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
             F.first("unit").alias("unit"), F.first("cells").alias("cells")),
        "nodes",
    )
    met = nodes.select(F.explode("cells").alias("cell"), "node")
    shared = met.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (
        met.join(shared, "cell").withColumn("block", F.pmod(F.xxhash64("node", "cell"), blocks).cast("int"))
        .select("cell", "node", "block", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("cell", "node", "block", F.least("block", "other").alias("first"),
                F.greatest("block", "other").alias("second"))
        .join(nodes.select("node", "copies", "unit", "cells"), "node")
    )
    compared = scratch.save(
        members.groupBy("cell", "first", "second")
        .applyInPandas(_count_links(cosine), "node string, links long, low string"),
        "links",
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(compared.select(F.col("node").alias("a"), F.col("low").alias("b")), scratch)

    labels = nodes.select("node", "vec_id", "copies").join(groups, "node", "left").join(links, "node", "left").select(
        "node", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    labels = scratch.save(
        with_smallest(labels, "component", "vec_id").select("node", "n_links", F.col("low").alias("component_id")), "labels")
    component = F.coalesce("component_id", "vec_id")
    return stored.select("vec_id", "node").join(labels, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups over all ``embeddings``."""
    return near_duplicate_vectors(read(spark, base, "embeddings"))
