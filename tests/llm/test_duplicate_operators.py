"""Near duplicates, components and benchmark leaks against plain computations, with odd rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from sitelens.llm import decontamination, lattice, minhash
from sitelens.llm.components import connected_components
from sitelens.llm.storage import Scratch


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (100, 101)]
    edges = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, Scratch(spark, "test")).collect()}
    expected = smallest_reachable({n for pair in links for n in pair}, links)
    assert found == {n: c for n, c in expected.items() if n != c}
    assert connected_components(edges.limit(0), Scratch(spark, "test")).count() == 0


def test_near_duplicate_documents(spark):
    random = np.random.default_rng(5)
    texts: list[str | None] = []
    for _ in range(12):
        words = [f"w{n}" for n in random.integers(0, 400, 120)]
        texts.append(" ".join(words))
        for changes in (0, 1, 2, 4, 8):
            copy = list(words)
            for at in random.integers(0, 120, changes):
                copy[at] = "new"
            texts.append("\t".join(copy).upper())
    texts += ["a b", "A  b", "a b c", "", None, "   "]
    sets = [set(minhash.shingle_set(t).tolist()) for t in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, set_key string")
    rows = minhash.near_duplicates(docs, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(range(len(texts)), links)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    odd = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "x y")], "doc_id long, text string")
    assert [r.component_id for r in minhash.near_duplicates(odd).collect()].count(3) == 3
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    random = np.random.default_rng(6)
    centres = random.standard_normal((60, 64))
    vectors = np.concatenate([centres, centres[:30] + 0.2 * random.standard_normal((30, 64)), centres[:5]])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= lattice.COSINE
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0, 2.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = lattice.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = {r.vec_id: r.n_links for r in found}
    wanted = linked.sum(1) - 1
    assert all(links[i] <= wanted[i] for i in range(len(vectors)))
    assert sum(links.values()) >= 0.95 * wanted.sum() > 0
    assert all(links[1000 + i] == 0 for i in range(len(odd)))
    assert {r.vec_id for r in found if not r.kept} <= {i for i in range(len(vectors)) if wanted[i]}


def test_leaks_with_and_without_new_values(spark):
    question = "Yesterday Anna bought 12 apples and gave 5 of the apples to Boris who already had 12 pears at home."
    texts = [
        f"Some words before.\n{question}\nSome words after.",
        "Yesterday Clara bought 30 apples and gave 7 of the apples to David who already had 30 pears at home.",
        "Yesterday Clara bought 30 apples and gave 7 of the apples to David who already had 44 pears at home.",
        "Nothing of the kind is asked in this text about apples.", "", None,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(9, question), (10, None), (11, "")], "item_id long, text string")
    leaks = decontamination.find_leaks(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(0, 9), (1, 9)]
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_next_to_other_values_and_with_equal_values(spark):
    question = "Yesterday Anna bought 12 apples and gave 5 of the apples to Boris who already had 12 pears at home."
    other = "Yesterday Clara bought 30 apples and gave 7 of the apples to David who already had 44 pears at home."
    equal = question.replace("12", "7").replace("5", "7")
    texts = [f"{question}\nSome words between.\n{other}", f"{other}\nSome words between.\n{question}", equal, other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, question)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()) == [0, 1, 2]


def test_leaks_with_new_names_at_the_start_of_sentences(spark):
    question = ("Betty saves money for a new wallet which costs 100 dollars. Betty has only half of the money. "
                "Betty's parents gave her 15 for that purpose, and the rest is missing. How much more is needed?")
    texts = [
        question.replace("Betty", "Clara").replace("100", "80"), question,
        question.replace("Betty saves", "Clara saves").replace("Betty has", "Doris has").replace("Betty's", "Emma's"),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, question)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()) == [0, 1]


def test_leaks_in_capitals(spark):
    question = "The river that runs by the old mill is wider in spring than at any other time. Why is that so?"
    docs = spark.createDataFrame(
        [(0, f"SOME WORDS BEFORE. {question.upper()} AND AFTER."), (1, question.lower())], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, question)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()) == [0, 1]


def test_stages_tell_rows_without_or_with_equal_ids_apart(spark, tmp_path):
    question = "The river that runs by the old mill is wider in spring than at any other time of the year."
    texts = [(None, "a b c"), (None, "A b c"), (3, "d e f"), (3, "d e f"), (3, "g h i"), (None, question), (3, question)]
    docs = spark.createDataFrame(
        [(i, t, None, 3, 4) for i, t in texts], "doc_id long, text string, lang string, found_id long, found_hash long")
    spark.createDataFrame([(9, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.identify_languages(spark, docs, "").count() == len(texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [
        (0, "a b c"), (3, "d e f"), (3, "g h i"), (3, question.lower())]
    assert kept.columns == docs.columns and kept.where("found_id = 3 and found_hash = 4").count() == 4
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in texts[:5])


def test_pipeline_runs_on_odd_tables(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert rows.columns == ["doc_id", "ids"] and 0 < rows.count() < 1000
