"""Link filtering, resolution, classification and the greedy walks."""

from pyspark.sql import functions as F

from sitelens.operators import language, links


def links_df(spark, base, values):
    return spark.createDataFrame([(base, i, v) for i, v in enumerate(values)], "url string, pos int, link string")


def test_internal_links_prefix_rule(spark):
    df = links_df(spark, "https://acme.test/", ["/team", "//other.test/x", "//acme.test/x", "about.html", "#top", "mailto:a@b.test"])
    assert [r.link for r in links.internal_links(df).orderBy("pos").collect()] == ["/team", "https://acme.test/x"]


def test_asset_links_by_extension(spark):
    df = links_df(spark, "https://acme.test/", ["/mexico", "/app.js?v=1", "/fonts/a.woff", "/files/x.pdf", "/IMG.PNG"])
    assert [r.link for r in links.drop_asset_links(df).orderBy("pos").collect()] == ["/mexico", "/files/x.pdf"]


def test_resolve_against_origin(spark):
    df = links_df(spark, "https://acme.test/fr", ["/fr/contact", "https://acme.test/x"])
    assert [r.link for r in links.resolve_links(df).orderBy("pos").collect()] == [
        "https://acme.test/fr/contact", "https://acme.test/x"]


def test_english_variants(spark):
    sites = spark.createDataFrame([("https://acme.test/",), ("https://acme.test/fr/",)], "website string")
    got = sorted((r.website, r.variant, r.url) for r in language.english_variants(sites).collect())
    assert got == [
        ("https://acme.test/", 1, "https://acme.en"), ("https://acme.test/", 2, "https://acme.test/en"),
        ("https://acme.test/fr/", 1, "https://acme.test/fr/"), ("https://acme.test/fr/", 2, "https://acme.test/fr/en"),
    ]


def walk(spark, values, **kw):
    df = spark.createDataFrame([("s", 0, i, v) for i, v in enumerate(values)], "website string, variant int, pos int, link string")
    return [r.link for r in links.walk_site_links(df, **kw).orderBy("pos").collect()]


def test_near_duplicate_walk_is_greedy(spark):
    assert walk(spark, ["/aaaa", "/aabb", "/bbbb"], anchors=False) == ["/aaaa", "/bbbb"]
    kept = walk(spark, ["/about", "/abuot", "/contact", "/contacts", "/x/y/z"], anchors=False)
    assert walk(spark, kept, anchors=False) == kept


def test_anchor_walk(spark):
    assert walk(spark, ["/about", "/about/#team"], near=False) == ["/about"]
    assert walk(spark, ["/about/#team", "/about"], near=False) == ["/about/#team", "/about"]
    assert walk(spark, ["/#contact", "/x", "/x"], near=False) == ["/#contact", "/x"]


def test_classify_ignores_host_and_decodes(spark):
    df = spark.createDataFrame(
        [("https://contact.test/shop",), ("https://a.test/Legal/Contact",), ("https://a.test/emissions-report",), ("https://a.test/%C3%9Cber-uns",)],
        "link string",
    )
    got = sorted((r.link, r.category) for r in links.classify_links(df).collect())
    assert got == [
        ("https://a.test/%C3%9Cber-uns", "about"), ("https://a.test/Legal/Contact", "contact"),
        ("https://a.test/Legal/Contact", "legal"), ("https://a.test/emissions-report", "about"),
    ]


def _edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_walk_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    sites = {f"s{k}": ["/" + "".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 15))]
             for k in range(30)}
    rows = [(s, 0, i, v) for s, vs in sites.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "website string, variant int, pos int, link string")
    got = {}
    for r in links.walk_site_links(df, anchors=False).orderBy("website", "pos").collect():
        got.setdefault(r.website, []).append(r.link)
    for s, vs in sites.items():
        kept = []
        for v in vs:
            if not any(_edit_distance(v, k) <= 2 for k in kept):
                kept.append(v)
        assert got[s] == kept
        assert all(_edit_distance(a, b) > 2 for i, a in enumerate(kept) for b in kept[i + 1:])
