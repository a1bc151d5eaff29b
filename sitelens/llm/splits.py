"""Held-out split and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model learns from; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows`` (all, if there are fewer), chosen by a hash of ``key``."""
    return rows.where(F.xxhash64(F.col(key), F.lit("sample")) <= F.lit(highest_hash(most, rows.count())))


def highest_hash(most: int, count: int) -> int:
    """The signed 64-bit number that ``most`` of ``count`` evenly spread hashes don't exceed."""
    return min(2**63 - 1, most * 2**64 // max(1, count) - 2**63)
