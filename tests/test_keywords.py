"""TF-IDF keywords and description ranking against a plain computation."""

import math
import re

from sitelens.operators import keywords


def test_top_terms_match_brute_force(spark):
    # Made-up homepage texts and function words.
    docs = {
        "a": "Solar panels and solar grids for the energy of tomorrow, solar first",
        "b": "Payments for banks and the fintech wallets of tomorrow",
        "c": "Fresh bakery bread, bread and more bread for you",
        "d": "Grid storage and energy wallets",
    }
    stop = {"and", "the", "for", "of", "you", "more"}
    docs_df = spark.createDataFrame(list(docs.items()), "doc string, text string")
    stop_df = spark.createDataFrame([("en", w) for w in stop], "lang string, word string")
    got = {}
    for r in keywords.top_terms(keywords.tfidf(docs_df, stop_df), 5).collect():
        got.setdefault(r.doc, []).append((r.term_rank, r.term, round(r.score, 9)))

    tokens = {d: [t.lower() for t in re.findall(r"[^\W\d_]+", x) if len(t) >= 3 and t.lower() not in stop]
              for d, x in docs.items()}
    df = {}
    for ts in tokens.values():
        for term in set(ts):
            df[term] = df.get(term, 0) + 1
    expected = {}
    for d, ts in tokens.items():
        scores = {term: ts.count(term) * math.log(len(docs) / df[term]) for term in set(ts)}
        ranked = sorted(((-s, term) for term, s in scores.items() if s > 0))[:5]
        expected[d] = [(i + 1, term, round(-neg, 9)) for i, (neg, term) in enumerate(ranked)]
    assert {d: sorted(v) for d, v in got.items()} == expected


def test_page_language_rule(spark):
    from sitelens.operators import language

    # Made-up function words; "a" belongs to two languages.
    stop = [("en", "the"), ("en", "and"), ("en", "a"), ("es", "el"), ("es", "y"), ("es", "a"), ("de", "und")]
    texts = {
        "u1": "The cat and the dog",       # en 3
        "u2": "El perro y el gato",        # es 3
        "u3": "a a",                       # en 2, es 2 -> tie to en
        "u4": "Hund UND Katze und",        # de 2
        "u5": "nothing here",              # und
        "u6": "",                          # und
    }
    df = spark.createDataFrame(list(texts.items()), "url string, text string")
    got = {r.url: (r.lang, r.score) for r in language.page_language(df, spark.createDataFrame(stop, "lang string, word string")).collect()}
    assert got == {"u1": ("en", 3), "u2": ("es", 3), "u3": ("en", 2), "u4": ("de", 2), "u5": ("und", 0), "u6": ("und", 0)}
