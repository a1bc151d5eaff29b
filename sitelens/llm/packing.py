"""Packing tokenized documents into as few sequences of a fixed length as possible.

Lengths are whole numbers up to the capacity, so the packing problem is fully described by how
many pieces have each length.  That histogram, which has at most one entry per possible length
however large the corpus, is packed in two steps:

1. Dominance reduction (Martello and Toth): a set of pieces that can stand in for every other set
   around one of its members belongs to some best packing, so it is fixed for good.
2. Best fit over what remains, longest first, all pieces of a length at once.

The plan says which sequences take pieces of which length.  Spark numbers the pieces of each
length and looks every piece's place up in the plan.
"""

from __future__ import annotations

import base64
import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.storage import Scratch, read

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CAPACITY = 2048
END_OF_TEXT = 0
# Pieces of one length are numbered in this many independent parts.
PARTS = 64

# Pieces in one sequence: (length, how many of it), longest first.
Pattern = tuple[tuple[int, int], ...]


# --- Planning over the histogram of lengths


def _dominating_set(size: int, left: Counter, sizes: list[int], capacity: int) -> list[int] | None:
    """Pieces that some best packing puts into one sequence with a piece of length ``size``.

    ``sizes`` lists the lengths that are left, ascending.  None if no set is known to dominate.
    """
    room = capacity - size
    # At most three pieces of a length matter below.
    others = [s for s in sizes if s <= room for _ in range(min(3, left[s] - (s == size)))]
    if not others:
        return [size]
    best = others[-1]
    if best == room or len(others) == 1 or others[0] + others[1] > room:
        return [size, best]
    if len(others) > 2 and sum(others[:3]) <= room:
        return None
    # At most two pieces fit beside this one.  The longest, with the longest that fits beside
    # both, stands in for any two if no pair has a longer second piece.
    beside = [s for s in others[:-1] if s <= room - best]
    second = max(low for low, high in zip(others, others[1:]) if low + high <= room)
    return [size, best, beside[-1]] if beside and beside[-1] >= second else None


def _fix_dominating(left: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Take dominating sets out of ``left`` until none is found, and return them."""
    fixed, found = [], True
    while found:
        found = False
        sizes = sorted(left)
        for size in reversed(sizes):
            while left[size] and (chosen := _dominating_set(size, left, sizes, capacity)):
                need = Counter(chosen)
                copies = min(left[s] // n for s, n in need.items())
                fixed.append((tuple(sorted(need.items(), reverse=True)), copies))
                left.subtract({s: n * copies for s, n in need.items()})
                sizes = [s for s in sizes if left[s]]
                found = True
        for size in [s for s, n in left.items() if not n]:
            del left[size]
    return fixed


def _best_fit(left: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Put each piece, longest first, where the least room stays."""
    by_room: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for size in sorted(left, reverse=True):
        n = left[size]
        for room in range(size, capacity + 1):
            if room == capacity and n:  # New sequences, as many as are needed.
                by_room[room].append(((), n))
            while n and by_room[room]:
                pattern, copies = by_room[room].pop()
                each = min(n, room // size)
                filled = min(copies, n // each)
                by_room[room - each * size].append((pattern + ((size, each),), filled))
                if pattern and filled < copies:
                    by_room[room].append((pattern, copies - filled))
                elif filled < copies and n > filled * each:
                    by_room[room].append(((), copies - filled))
                n -= filled * each
            if not n:
                break
    return [entry for entries in by_room for entry in entries]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each, for ``counts`` of pieces by length."""
    left = Counter({s: n for s, n in counts.items() if n})
    return _fix_dominating(left, capacity) + _best_fit(left, capacity)


# --- Placing the pieces


def _seats(patterns: list[tuple[Pattern, int]]) -> np.ndarray:
    """One row per run of equal pieces in a pattern, sorted by length and first number.

    Columns: length, number of the first piece, first sequence, pieces in each sequence, offset.
    """
    rows, taken, sequence = [], Counter(), 0
    for pattern, copies in patterns:
        offset = 0
        for size, each in pattern:
            rows.append((size, taken[size], sequence, each, offset))
            taken[size] += each * copies
            offset += each * size
        sequence += copies
    return np.array(sorted(rows), "i8").reshape(-1, 5)


def _seat(seats: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, sequence, each, offset = seats.value.T
        starts = (size << 48) + first
        for batch in batches:
            piece, number = batch.column("piece"), batch.column("number").to_numpy()
            length = piece.field("length").to_numpy()
            run_at = np.searchsorted(starts, (length << 48) + number, "right") - 1
            after, place = np.divmod(number - first[run_at], each[run_at])
            yield pa.RecordBatch.from_arrays(
                [*piece.flatten(), pa.array(sequence[run_at] + after), pa.array(offset[run_at] + place * length)],
                names=[*(field.name for field in piece.type), "sequence_id", "offset"])

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces``, by its column ``length``.

    Lengths lie between 1 and ``capacity``.  Rows of a sequence follow each other without gaps
    from offset 0.  Other columns may be anything but maps and are returned as they are; those with
    the names of the two new ones are replaced.  Repeated rows are packed each for itself.  An empty
    table gives an empty result.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long"))
    stored = scratch.save(pieces, "pieces")
    part = F.pmod(F.xxhash64(*stored.columns), F.lit(PARTS)).alias("part")
    # At most PARTS rows for each possible length, whatever the number of pieces.
    groups = scratch.save(stored.groupBy("length", part).agg(F.count("*").alias("n")), "groups")
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    seats = pieces.sparkSession.sparkContext.broadcast(_seats(plan(counts, capacity)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    groups = groups.select(F.col("length").alias("of_length"), F.col("part").alias("of_part"), before.alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy(F.lit(0)))
    # The piece is kept as one column, so that its names cannot clash with those added here.
    numbered = (
        stored.select(F.struct(*stored.columns).alias("piece"), "length", part)
        .withColumn("place", place)
        .join(F.broadcast(groups), (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
        .select("piece", (F.col("before") + F.col("place") - 1).cast("long").alias("number"))
    )
    schema = stored.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(_seat(seats), schema)


# --- Tokenizing


@functools.lru_cache(maxsize=1)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _cut(vocabulary: Broadcast, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(vocabulary.value).encode_ordinary
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id.as_py(), i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)],
                names=["doc_id", "piece", "start", "length", "ids"])

    return run


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, rank_file: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the tokens of each row of ``docs(doc_id, text)``.

    A document's tokens end with the id ``END_OF_TEXT``; a null or empty text has that id alone.
    Only documents of more than ``capacity`` tokens are cut: the first piece takes what the whole
    pieces after it leave.  ``ids`` are little-endian unsigned 32-bit integers.  ``rank_file`` is
    the local path of the vocabulary where the job starts, by default from ``TOKENIZER_DIR``.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select("doc_id", "text").mapInArrow(
        _cut(vocabulary, capacity), "doc_id long, piece int, start long, length long, ids binary")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of whole sequences, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Sequence and offset of every piece of all ``documents``, with a checksum of its ids."""
    pieces = token_pieces(read(spark, base, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
