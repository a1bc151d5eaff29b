"""What the learned operators do with very large, empty and unlabelled tables."""

from __future__ import annotations

import pytest

from sitelens.llm import languages, splits, toxicity


@pytest.mark.parametrize("count", [0, 10, 20_000, 10**6, 10**11, 10**13])
def test_samples_of_any_table_have_about_the_wanted_size(count):
    share = (splits.highest_hash(20_000, count) + 2**63) / 2**64
    assert share * count == pytest.approx(min(count, 20_000), rel=0.001)


def test_a_table_within_the_bound_is_taken_whole(spark):
    assert splits.bounded_sample(spark.range(1000), "id", 1000).count() == 1000
    assert 300 < splits.bounded_sample(spark.range(4000), "id", 400).count() < 500


@pytest.mark.parametrize("labels", [[], [(1, None), (None, 1)], [(7, 1)]])
def test_toxicity_without_usable_labels(spark, labels):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (None, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score(docs, *toxicity.train(docs, known)).collect()]
    assert len(scores) == 3 and max(scores) < 0.01


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity.document_toxicity(spark, str(tmp_path)).count() == 0
    assert languages.document_languages(spark, str(tmp_path)).count() == 0
