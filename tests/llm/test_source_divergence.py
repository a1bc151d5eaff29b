"""Source divergence against a plain computation over whole texts, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from sitelens.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
COLUMNS = "lang string, source string, text string"


def plain_divergence(docs, top):
    """Dense shares of every term in every source, with Python's unbounded integers."""
    documents, counts, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in docs):
        terms = [t.translate(SMALL) for t in TERM.findall(text)]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents.update({(lang, t) for t in terms})
    rows = set()
    for lang, names in sources.items():
        kept = [t for (of, t), n in documents.items() if of == lang and n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in names - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return rows


def test_matches_plain_computation(spark):
    rng = random.Random(4)
    words = ["the", "The", "THE,", "é-x", "É", "x", "ab\xa0cd", "a1b", "12", "...", "naïve", "(the)", "of", "İ", "日本語"]
    docs = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ç", None]), rng.choice([" ", "\n", "\x0b", "\t "]).join(
        rng.choices(words, k=rng.randint(0, 12)))) for _ in range(80)]
    docs += [("en", "bare", None), ("xx", "one", ""), ("xx", "two", "rare"), ("de", "a", "hut " * 5000)] + [("de", "b", "Hut")] * 3
    frame = spark.createDataFrame([(*d, "x") for d in docs], COLUMNS + ", rank string")
    found = [tuple(r) for r in source_divergence.divergence(frame, top=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_divergence(docs, 4)


def test_counts_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 1)
    docs = [("en", "ab"[i % 2], t) for i, t in enumerate(["x y x", "x. z", "x! y", "Y y", "z, (z)", "w W", "w"] * 3)]
    found = {tuple(r) for r in source_divergence.divergence(spark.createDataFrame(docs, COLUMNS)).collect()}
    assert found == plain_divergence(docs, 200)


def test_empty_table(spark):
    assert source_divergence.divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_shares_of_counts_beyond_64_bits():
    n, total = np.array([1, 7 * 10**14, 10**15]), np.array([10**15] * 3)
    assert source_divergence._share(n, total).tolist() == [1 + 10**9 * int(a) // 10**15 for a in n]
