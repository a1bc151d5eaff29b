"""Held-out quality of the classifiers trained on the human labels."""

from conftest import rows
from pyspark.sql import functions as F

from sitelens.operators import classify
from sitelens.plans import learned_queries
from sitelens.sources.tables import Tables


def test_page_language_holdout_accuracy(spark, sf001):
    model, holdout, texts = learned_queries.page_language_model(spark, sf001)
    assert holdout.count() > 0
    assert classify.holdout_accuracy(model, holdout) >= 0.9
    langs = {r.lang for r in learned_queries.learned_page_language(spark, sf001).select("lang").distinct().collect()}
    assert langs <= {"en", "de", "fr", "es", "it", "pt", "ru"}


def test_page_type_holdout_f1(spark, sf001):
    model, holdout, _ = learned_queries.page_type_model(spark, sf001)
    assert classify.macro_f1(model, holdout) >= 0.8
    typed = learned_queries.learned_page_type(spark, sf001)
    assert typed.where(~F.col("probability").between(0.0, 1.0)).count() == 0


def test_predictions_repeat(spark, sf001):
    a = {(r.url, r.lang) for r in learned_queries.learned_page_language(spark, sf001).collect()}
    b = {(r.url, r.lang) for r in learned_queries.learned_page_language(spark, sf001).collect()}
    assert a == b


def test_texts_of_labelled_pages_only(spark, odd):
    tables = Tables(spark, odd)
    every = learned_queries._page_texts(tables)
    some = every.select("url").orderBy("url").limit(5)
    assert rows(learned_queries._page_texts(tables, some)) == rows(every.join(some, "url", "left_semi"))
