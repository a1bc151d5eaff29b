"""Packing: plans against exhaustive search, places and tokens against the tokenizer itself."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from sitelens.llm import packing


def fewest(items: list[int], capacity: int) -> int:
    """The smallest number of sequences, by trying everything."""
    best = len(items)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[at]}:
            rest = list(rooms)
            rest.remove(room)
            place(at + 1, [*rest, room - items[at]])
        place(at + 1, [*rooms, capacity - items[at]])

    items = sorted(items, reverse=True)
    place(0, [])
    return best


def best_fit(items: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for size in sorted(items, reverse=True):
        room = min((r for r in rooms if r >= size), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((capacity if room is None else room) - size)
    return len(rooms)


def test_plans_against_exhaustive_search():
    rng = random.Random(2)
    for _ in range(1500):
        capacity = rng.choice([10, 20, 50])
        items = [rng.randint(rng.choice([1, capacity // 5]), capacity) for _ in range(rng.randint(0, 9))]
        patterns = packing.plan(Counter(items), capacity)
        used = Counter()
        for pattern, copies in patterns:
            assert copies > 0 and 0 < sum(size * n for size, n in pattern) <= capacity
            used.update({size: n * copies for size, n in pattern})
        assert used == Counter(items)
        # Fixed sets cost nothing: with the rest packed as well as can be, the whole is a best packing.
        left = Counter(items)
        fixed = sum(copies for _, copies in packing._fix_dominating(left, capacity))
        assert fixed + fewest(list((+left).elements()), capacity) == fewest(items, capacity)
        assert sum(n for _, n in packing._best_fit(Counter(items), capacity)) == best_fit(items, capacity)


def test_pieces_and_sequences(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "<|endoftext|>", "naïve  日本 \x00x", "word " * 70] + [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 60))) for _ in range(60)]
    docs = spark.createDataFrame([(None if i == 5 else i, t) for i, t in enumerate(texts)] + [(7, texts[7])] * 2, "doc_id long, text string")
    pieces = packing.token_pieces(docs, capacity=32)
    rows = packing.pack(pieces.withColumns({"number": pieces.length, "part": pieces.length, "offset": pieces.length}), capacity=32).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    expected = Counter()
    for row in docs.collect():
        ids = [*reference.encode(row.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 32 or 32
        for i, end in enumerate(range(first, len(ids) + 1, 32)):
            start = max(0, end - 32) if i else 0
            expected[row.doc_id, i, start, tuple(ids[start:end])] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == expected
    assert all(r.length == len(r.ids) // 4 == r.number for r in rows)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 32
    assert len(places) <= -(-sum(r.length for r in rows) // 32) + 2
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packing.pack(pieces, 32)).collect()}
    assert sorted(len(ids) for ids in whole.values()) == sorted(4 * sum(p[1] for p in parts) for parts in places.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs)).count() == 0
