"""Repairing the structure of conversations with the fewest edits.

A training conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Every row gets one symbol, which states the role it has and its first fault.  The cheapest
edits of a sequence of symbols are found by dynamic programming over what may come next, written
as products of transfer matrices: entry (a, b) holds the cost and the audit trail of the cheapest
edits that lead from state a to state b.

Conversations have much in common, so the sequences are compressed into a grammar first (Re-Pair:
the most frequent pair of neighbours becomes a new symbol, again and again).  Each rule's matrix
is computed once, from those of its two parts, for all conversations that use it.  An audit
trail is a rope: it points to the trails that it joins and is spelled out only in the result.

A long conversation is cut into segments whose matrices are multiplied in order, so its rows may
lie in many tasks.  Only the last step, hashing the repaired text, reads a conversation in one
stream, as the digest demands it; it keeps one row in memory at a time.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import Scratch

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Rows of one segment of a conversation.
SEGMENT = 1024
# Symbols that are compressed into one grammar.
_GRAMMAR = 200_000

ROLES = "sua?"  # system, user, assistant, anything else
OK, CUT, BLANK, DUPLICATE = range(4)

# What was written so far: nothing, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
_NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Turns to insert after each state to complete the conversation.
_TAIL = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# Cost, rank among the audit trails of the matrix, and the trail: text, or two ropes to join.
Entry = tuple[int, int, object]
Matrix = dict[tuple[int, int], Entry]


def _ranked(cells: dict[tuple[int, int], tuple[int, object, object]]) -> Matrix:
    """Replace the second part of each cell, by which trails compare, by its rank."""
    ranks = {key: i for i, key in enumerate(sorted({key for _, key, _ in cells.values()}))}
    return {cell: (cost, ranks[key], trail) for cell, (cost, key, trail) in cells.items()}


def _symbol_matrix(role: str, fault: int) -> Matrix:
    """Cheapest ways to treat one row, after any insertions before it.

    Trails end with the row's own edit and never with an insertion.  So no trail over the same
    rows is the beginning of another, and trails can be compared part by part.
    """
    cells: dict = {}
    for start in STATES:
        state, inserted = start, ""
        for _ in range(3):
            edits = [(DELETE, "D", state)]
            if fault in (OK, CUT):
                extra = TRUNCATED if fault == CUT else 0
                edits += [(extra, "K", _NEXT[state, role])] if (state, role) in _NEXT else []
                edits += [(extra + RETYPE, "R", _NEXT[state, r]) for r in "ua" if (state, r) in _NEXT]
            for cost, edit, end in edits:
                trail = inserted + edit
                option = (INSERT * len(inserted) + cost, trail, trail)
                cells[start, end] = min(option, cells.get((start, end), option))
            state, inserted = _NEXT[state, "a" if state == USER else "u"], inserted + "I"
    return _ranked(cells)


def _product(left: Matrix, right: Matrix) -> Matrix:
    cells: dict = {}
    for (start, middle), (cost, rank, trail) in left.items():
        for end in STATES:
            after = right.get((middle, end))
            if after:
                key = (cost + after[0], (rank, after[1]))
                if (start, end) not in cells or key < cells[start, end][:2]:
                    cells[start, end] = (*key, (trail, after[2]))
    return _ranked(cells)


def _spell(trail: object) -> str:
    parts, todo = [], [trail]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += (part[1], part[0])
    return "".join(parts)


# --- Grammar


def re_pair(sequences: list[bytes], first_rule: int = 256) -> tuple[list[list[int]], dict[int, tuple[int, int]]]:
    """Compress sequences into a shared grammar.

    Returns what is left of each sequence and the rules, each after those it uses.
    """
    text, ends = [], []
    for sequence in sequences:
        text += [*sequence, -1]
        ends.append(len(text) - 1)
    before, after = list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for at in range(len(text) - 1):
        places[text[at], text[at + 1]].add(at)
    queue = [(-len(found), pair) for pair, found in places.items() if -1 not in pair]
    heapq.heapify(queue)
    rules: dict[int, tuple[int, int]] = {}
    while queue:
        count, pair = heapq.heappop(queue)
        if len(places[pair]) < 2:
            continue
        if -count != len(places[pair]):
            heapq.heappush(queue, (-len(places[pair]), pair))
            continue
        symbol, grown = first_rule + len(rules), set()
        rules[symbol] = pair
        for at in sorted(places.pop(pair)):
            second = after[at] if text[at] == pair[0] else len(text)
            if second >= len(text) or text[second] != pair[1]:
                continue  # It overlapped the place before.
            low, high = before[at], after[second]
            if low >= 0:
                places[text[low], text[at]].discard(low)
                places[text[low], symbol].add(low)
                grown.add((text[low], symbol))
            places[text[second], text[high]].discard(second)
            places[symbol, text[high]].add(at)
            grown.add((symbol, text[high]))
            text[at], text[second] = symbol, -2
            after[at], before[high] = high, at
        for new in grown:
            if -1 not in new:
                heapq.heappush(queue, (-len(places[new]), new))
    left, start = [], 0
    for end in ends:
        left.append([s for s in text[start:end] if s != -2])
        start = end + 1
    return left, rules


def _evaluate(sequences: list[bytes]) -> Iterator[Matrix]:
    left, rules = re_pair(sequences)
    matrices = {4 * r + fault: _symbol_matrix(role, fault) for r, role in enumerate(ROLES) for fault in range(4)}
    for symbol, (a, b) in rules.items():
        matrices[symbol] = _product(matrices[a], matrices[b])
    for symbols in left:
        matrix = matrices[symbols[0]]
        for symbol in symbols[1:]:
            matrix = _product(matrix, matrices[symbol])
        yield matrix


_CELLS = "array<struct<start:int,end:int,cost:long,trail:string>>"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transfer matrix of each distinct segment."""

    def solved(sequences: list[bytes]) -> pa.RecordBatch:
        cells = [[{"start": a, "end": b, "cost": cost, "trail": _spell(trail)} for (a, b), (cost, _, trail) in m.items()]
                 for m in _evaluate(sequences)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("trail", pa.string())]))
        return pa.RecordBatch.from_arrays([pa.array(sequences, pa.binary()), pa.array(cells, kind)], names=["symbols", "cells"])

    waiting, size = [], 0
    for batch in batches:
        for symbols in batch.column("symbols").to_pylist():
            waiting.append(symbols)
            size += len(symbols)
            if size >= _GRAMMAR:
                yield solved(waiting)
                waiting, size = [], 0
    if waiting:
        yield solved(waiting)


# --- Conversations


def _illegal(symbols: bytes, before: int | None) -> int:
    """Neighbours whose roles may not follow each other."""
    roles = ("" if before is None else ROLES[before // 4]) + "".join(ROLES[s // 4] for s in symbols)
    return max(0, len(roles) - 1) - sum(roles[i : i + 2] in ("su", "ua", "au") for i in range(len(roles) - 1))


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and audit trail of each conversation, from its segments in order."""
    names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds = [pa.int64()] * 6 + [pa.string()]

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def result() -> tuple:
        cost, _, tail, trail = min((cost + INSERT * len(_TAIL[s]), rank, _TAIL[s], trail) for s, (cost, rank, trail) in reached.items())
        return conv, counts[BLANK], counts[DUPLICATE], counts[CUT], illegal, cost, _spell(trail) + tail

    conv = last = None
    reached, counts, illegal, started = {}, [0] * 4, 0, False
    for batch in batches:
        done = []
        for conv_id, symbols, cells in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "symbols", "cells"))):
            if not started or conv_id != conv:
                if started:
                    done.append(result())
                conv, last, started = conv_id, None, True
                reached, counts, illegal = {EMPTY: (0, 0, "")}, [0] * 4, 0
            options: dict = {}
            for cell in cells:
                if cell["start"] in reached:
                    cost, rank, trail = reached[cell["start"]]
                    option = (cost + cell["cost"], (rank, cell["trail"]), (trail, cell["trail"]))
                    if cell["end"] not in options or option[:2] < options[cell["end"]][:2]:
                        options[cell["end"]] = option
            reached = _ranked(options)
            for symbol in symbols:
                counts[symbol % 4] += 1
            illegal += _illegal(symbols, last)
            last = symbols[-1]
        yield rows(done)
    if started:
        yield rows([result()])


def _edited(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of each turn of the repaired conversation."""
    state, turns = EMPTY, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else "a" if state == USER else "u"
        state = _NEXT[state, initial]
        yield f"{role if edit == 'K' else 'user' if initial == 'u' else 'assistant'}:{text}"


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each repaired conversation: first its audit trail arrives, then its rows in order."""

    def stream() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")))

    rows = stream()
    head, ready = next(rows, None), []
    while head is not None:
        conv_id, audit, following = head[0], head[1], [None]

        def turns() -> Iterator[tuple[str, str]]:
            for row in rows:
                if row[1] is not None:
                    following[0] = row
                    return
                yield row[2], row[3]

        own, digest, empty = turns(), hashlib.sha256(), True
        for turn in _edited(audit, own):
            digest.update((turn if empty else "\n" + turn).encode("utf-8", "surrogatepass"))
            empty = False
        for _ in own:  # The next conversation starts after the last row.
            pass
        ready.append((conv_id, digest.hexdigest()))
        head = following[0]
        if len(ready) >= 10_000 or head is None:
            ids, digests = zip(*ready)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
            ready = []


def _fault(text: Column) -> Column:
    """The fault that a row's own text shows."""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), CUT).otherwise(OK)


def repair(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Find the cheapest repair of each conversation in ``rows(conv_id, turn, role, text)``.

    Rows are read by ``turn``, nulls first; rows of one turn in an order of their own, in which
    equal rows are neighbours.  A null role or text counts as one space.  A row's first fault counts:
    it is blank, repeats an earlier row's role and text, or does not end with ``.``, ``!`` or ``?``.

    Edits keep a row (no cost), retype it as user or assistant (3), delete it (4; blank and repeated
    rows must go) or insert an empty user or assistant turn (3); a row that stays truncated adds 3.
    Among the cheapest repairs the one whose ``audit``, the initials of its edits, comes first is taken.

    Returns per conversation ``conv_id, gaps`` (turn numbers missing between the first and the
    last)``, blank, duplicate, truncated, illegal`` (neighbours in a wrong order)``, cost, audit`` and
    ``repaired_sha256``, the digest of the repaired ``role:text`` lines.  Conversations in
    ``ids(conv_id)`` without any row get zeros and the digest of an empty text.
    """
    scratch = Scratch(rows.sparkSession, "conversations")
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    same = F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("same")
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    order = ["conv_id", "turn", "same"]
    # Sorted ranges, so that a conversation of any length is spread over tasks.
    ordered = scratch.save(
        rows.select("conv_id", "turn", same, kind.alias("kind"), _fault(F.col("text")).alias("fault"))
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "ordered",
    )
    first = ordered.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != BLANK) & F.isnull("first"), DUPLICATE).otherwise(F.col("fault"))
    symbol = F.struct("place", F.lower(F.lpad(F.hex(4 * F.col("kind") + fault), 2, "0")).alias("symbol"))
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(symbol)), lambda s: s["symbol"]), "")
    segments = scratch.save(
        ordered.join(first, "place", "left")
        .groupBy("conv_id", F.floor(F.col("place") / SEGMENT).alias("segment")).agg(F.unhex(in_order).alias("symbols")),
        "segments",
    )
    solved = scratch.save(segments.select("symbols").distinct().mapInArrow(_solve, f"symbols binary, cells {_CELLS}"), "solved")
    audits = scratch.save(
        segments.join(solved, "symbols").repartition("conv_id").sortWithinPartitions("conv_id", "segment")
        .select("conv_id", "symbols", "cells")
        .mapInArrow(_join_segments, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"),
        "audits",
    )
    stream = (
        rows.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", same)
        .union(audits.select("conv_id", "audit", *(F.lit(None).alias(c) for c in ("turn", "role", "text", "same"))))
        .repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), "turn", "same")
    )
    digests = stream.select("conv_id", "audit", "role", "text").mapInArrow(_write_out, "conv_id long, repaired_sha256 string")
    turns = ordered.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    found = audits.join(turns, "conv_id").join(digests, "conv_id")
    if ids is not None:
        found = ids.select(F.col("conv_id").cast("long")).distinct().join(found, "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
