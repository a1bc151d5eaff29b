"""Page text, elements, entity decoding and href extraction."""

import html
import time

from pyspark.sql import functions as F

from sitelens.functions import markup
from sitelens.operators import text


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_entities_match_html5_decoding(spark):
    samples = [
        "a &amp; b", "&copy; 2024 &middot; x", "&quot;q&quot; &#39;s&#39;", "&nbsp;x", "&#x41;&#66;&#x1F600;",
        "&amp", "&notit;", "&unknown; &", "&#128;&#150;", "&#0;&#xD800;&#1114112;", "&lt;&gt;&AElig&eacute;",
        "no entities", "&&amp;&", "&#65&#x42", "&copy", "&ampx", "&#000000065;&#x0000000042;&#00;",
    ]
    df = spark.createDataFrame([(s,) for s in samples], "v string").select("v", markup.decode_entities(F.col("v")).alias("d"))
    for r in df.collect():
        assert r["d"] == html.unescape(r["v"]), r["v"]


def test_visible_text_removes_noise_and_decodes(spark):
    page = (
        "<html><head><title>T &amp; Co</title><style>p{}</style><script>var a='</p>';</script></head>"
        "<body><!-- hidden --><p>One</p>\n<p>Two&nbsp;words</p><div>x<b>y</b></div></body></html>"
    )
    assert one(spark, markup.visible_text, page) == "T & Co One Two words x y"
    assert one(spark, lambda c: markup.visible_text(c, " _ "), "<p>030</p> <p><b>555</b></p>") == "030 _ 555"


def test_separator_stands_between_text_nodes_only(spark):
    def phones(page):
        return one(spark, lambda c: markup.visible_text(c, " _ "), page)

    assert phones("<p>030</p>&nbsp;<p><b> 555&nbsp; 1</b></p>") == "030 _ 555 1"
    assert phones("030<!-- no node -->555<br>1") == "030555 _ 1"
    assert [phones(p) for p in ("", "<p></p>", "<p>&nbsp;</p>\n<br>", "a < b > c")] == ["", "", "", "a < b > c"]


def test_attribute_values_are_no_markup(spark):
    page = (
        """<a title='see href="/x"' href="/y">1</a><a data-href="/n" title=don't\nHREF = '/z'>2</a>"""
        """<div data-x="<h2>no</h2><!-- " title='<script>'>3</div><h2 title="<h3>">yes</h2><p title="-->">4</p>"""
        """<time title='datetime="1999-01-01"' datetime="2021-02-03">then</time>"""
    )
    assert one(spark, markup.hrefs, page) == ["/y", "/z"]
    assert one(spark, markup.visible_text, page) == "1 2 3 yes 4 then"
    assert [tuple(e) for e in one(spark, markup.elements, page)] == [("h2", "yes", None), ("time", "then", "2021-02-03")]


def test_elements_match_the_nearest_closing_tag(spark):
    page = "<h1>a <time>b</time> c</h1><h2>lost<h2>kept</h2><h3>open<timeline>x</timeline><h4>d</H4 ><title>e"
    assert [tuple(e)[:2] for e in one(spark, markup.elements, page)] == [("h1", "a b c"), ("time", "b"), ("h2", "kept"), ("h4", "d")]


def test_unclosed_tags_take_linear_time(spark):
    one(spark, markup.elements, "<h2>warm-up</h2>")
    start = time.monotonic()
    for tags in ("<h2>", "<h2><h3>", "<!--", "<script>", "<a "):
        assert one(spark, markup.elements, tags * 50_000 + "x") == []
        assert one(spark, markup.hrefs, tags * 50_000 + "x") == []
    assert time.monotonic() - start < 20


def test_elements_inner_text(spark):
    df = spark.createDataFrame(
        [("u", "<h1>Hi there</h1><H3>We <b>make</b>\n things</H3><time datetime=' 2021-03-15 '>today</time>")],
        "url string, html string",
    )
    got = [(r.pos, r.tag, r.text, r.datetime) for r in text.page_elements(df).orderBy("pos").collect()]
    assert got == [(0, "h1", "Hi there", None), (1, "h3", "We make things", None), (2, "time", "today", "2021-03-15")]
    desc = text.descriptive_headings(text.page_elements(df)).collect()
    assert [r.text for r in desc] == ["We make things"]
    assert text.page_description(df).first().candidate_description == "We make things"


def test_hrefs_quotes_entities_and_skips(spark):
    page = """<a href='/a?x=1&amp;y=2'>a.b</a><a href="/"><a data-href="/no"><a href=/bare><!-- <a href="/c"> --><link HREF="/x.css">"""
    assert one(spark, markup.hrefs, page) == ["/a?x=1&y=2", "/x.css"]


def test_missing_html_gives_no_rows(spark):
    df = spark.createDataFrame([("u", None), ("v", "")], "url string, html string")
    assert [r.url for r in text.page_text(df).collect()] == ["v"]
    assert text.page_text(df).first().text == ""
