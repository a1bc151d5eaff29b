"""Conversation repair against a search through all edits; the conversations are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from sitelens.llm import conversation_repair
from sitelens.llm.conversation_repair import repair

SCHEMA = "conv_id long, turn long, role string, text string"
ALLOWED = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows: list[tuple[str, str]]) -> tuple:
    """Counts of faults, then cost, audit and digest of the first cheapest repair."""
    seen, faults = set(), []
    for row in rows:
        text = row[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not text else "duplicate" if row in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(row)
    roles = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    queue, best = [(0, "", 0, "", ())], None
    while queue and (best is None or queue[0][0] <= best[0]):
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            best = best or (cost, audit, out)
        moves = [(3, "I", at, r, ("", "")) for r in "ua"]
        if at < len(rows):
            moves.append((4, "D", at + 1, last, None))
            if faults[at] in ("", "truncated"):
                extra = 3 if faults[at] else 0
                moves += [(extra, "K", at + 1, roles[at], rows[at])] + [(extra + 3, "R", at + 1, r, ("", rows[at][1])) for r in "ua"]
        for price, edit, after, role, turn in moves:
            if edit == "D" or (last, role) in ALLOWED:
                name = {"u": "user", "a": "assistant"}.get(role)
                line = () if turn is None else (f"{turn[0] if edit == 'K' else name}:{turn[1]}",)
                heapq.heappush(queue, (cost + price, audit + edit, after, role, out + line))
    digest = hashlib.sha256("\n".join(best[2]).encode()).hexdigest()
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best[:2], digest


def test_matches_search_through_all_edits(spark):
    rng = random.Random(8)
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No", "", " \n", "Why? ", "1.", "Ha!\x00"]))
                 for _ in range(rng.randint(1, 6))] for i in range(250)}
    rows = spark.createDataFrame([(i, t, *row) for i, talk in talks.items() for t, row in enumerate(talk)], SCHEMA)
    found = {r.conv_id: tuple(r)[2:] for r in repair(rows).collect()}
    assert found == {i: cheapest(talk) for i, talk in talks.items()}


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."), (1, 6, "assistant", "Yes."), (2, None, "user", "Hi.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", cost string")
    found = {r.conv_id: tuple(r)[1:] for r in repair(frame, spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")).collect()}
    first = cheapest([(" ", " "), ("user", "Hi."), ("user", "Hi."), ("assistant", "Yes.")])
    assert found == {1: (2, *first), 2: (0, *cheapest([("user", "Hi.")])), 3: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert repair(frame.limit(0)).count() == 0


def test_long_conversation_in_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT", 4)
    talk = [(role, f"{i}." if i % 7 else "") for i in range(12) for role in ("user", "assistant")]
    rows = spark.createDataFrame([(5, i, *row) for i, row in enumerate(talk)], SCHEMA)
    assert tuple(repair(rows).first())[2:] == cheapest(talk)


def test_grammar_spells_the_sequences():
    rng = random.Random(9)
    sequences = [bytes(rng.choices(range(3), k=rng.randint(1, 40))) for _ in range(60)] + [bytes(50)]
    left, rules = conversation_repair.re_pair(sequences)

    def spell(symbol: int) -> bytes:
        return spell(rules[symbol][0]) + spell(rules[symbol][1]) if symbol in rules else bytes([symbol])

    assert [b"".join(map(spell, symbols)) for symbols in left] == sequences
    assert sum(map(len, left)) < sum(map(len, sequences)) / 2
