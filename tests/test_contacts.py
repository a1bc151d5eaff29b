"""E-mail and phone extraction, filters and the per-site phone rule."""

from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.operators import contacts


def test_emails_lower_cased_and_filtered(spark):
    pages = spark.createDataFrame(
        [("u", '<a href="mailto:First.Last@my-firm.test">x</a><img src="logo@2x.png"> info [at] x.test a@o1.ingest.sentry.test')],
        "url string, html string",
    )
    found = [r.value for r in contacts.extract_emails(pages).orderBy("pos").collect()]
    assert found == ["first.last@my-firm.test", "logo@2x.png", "a@o1.ingest.sentry.test"]
    kept = [r.value for r in contacts.filter_emails(contacts.extract_emails(pages)).collect()]
    assert kept == ["first.last@my-firm.test"]


def phones(spark, page):
    pages = spark.createDataFrame([("u", page)], "url string, html string")
    texts = pages.select("url", markup.visible_text(F.col("html"), contacts.PHONE_TEXT_SEP).alias("text"))
    return contacts.extract_phones(texts)


def test_phone_candidates_and_length_filter(spark):
    found = phones(spark, "<p>Tel: 030 5550100</p><p>2021</p>")
    assert [r.value for r in found.orderBy("pos").collect()] == ["030 5550100", "2021"]
    kept = contacts.filter_phones(contacts.normalize_phones(found))
    assert [r.value for r in kept.collect()] == ["0305550100"]


def test_phone_digit_count_ignores_plus(spark):
    df = spark.createDataFrame([("u", 0, "+123456"), ("u", 1, "+1234567"), ("u", 2, "+49 (30) 555 1234")], "url string, pos int, value string")
    norm = contacts.normalize_phones(df)
    assert [r.value for r in norm.orderBy("pos").collect()][2] == "+49305551234"
    assert [r.value for r in contacts.filter_phones(norm).orderBy("pos").collect()] == ["+1234567", "+49305551234"]


def test_prefer_international_per_site(spark):
    df = spark.createDataFrame(
        [("a", "u1", "0305550100"), ("a", "u2", "+49305550100"), ("b", "u3", "0305550101")], "website string, url string, value string"
    )
    got = sorted(tuple(r) for r in contacts.prefer_international(df).collect())
    assert got == [("a", "u2", "+49305550100"), ("b", "u3", "0305550101")]
