"""The two jobs end to end: invariants, incremental maintenance equals batch,
sinks round-trip, and graph / similarity results against brute force."""

import itertools
import os
import re

from pyspark.sql import functions as F

from sitelens.operators import graphs, similarity
from sitelens.plans import company_queries, output_queries, round_queries, site_queries


def as_set(df):
    return set(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_profiles_one_row_per_loaded_seed(spark, odd):
    profiles = site_queries.site_profiles(spark, odd)
    seeds = site_queries.seed_pages(spark, odd)
    assert profiles.count() == seeds.count()
    assert profiles.select("listing_id").distinct().count() == profiles.count()
    for r in profiles.collect():
        assert r.emails == sorted(set(r.emails)) and r.phone_numbers == sorted(set(r.phone_numbers))
        plus = [("+" in p) for p in r.phone_numbers]
        assert all(plus) or not any(plus)


def test_coverage_adds_up(spark, odd):
    c = site_queries.profile_coverage(spark, odd).first()
    assert c.missing + c.profiles == c.valid_seeds


def test_rounds_sources_null_exactly_with_values(spark, odd):
    for r in round_queries.funding_rounds(spark, odd).collect():
        assert (r.funding is None) == (r.funding_source is None)
        assert (r.date is None) == (r.date_source is None)
    counts = round_queries.round_tier_counts(spark, odd)
    assert counts.agg(F.sum("n")).first()[0] == round_queries.funding_rounds(spark, odd).count()


def test_profiles_csv_round_trip(spark, odd):
    written = output_queries.write_profiles(spark, odd)
    profiles = site_queries.site_profiles(spark, odd)
    assert written.count() == profiles.count()
    assert written.columns == ["website", "emails", "phone_numbers", "candidate_description",
                               "contact_pages", "legal_pages", "aboutus_pages"]


def test_components_against_brute_force(spark):
    # Made-up sites and contacts: a chain a-b-c-d, a pair e-f, a loner g and a
    # contact shared by too many sites.
    values = [("a", "x1"), ("b", "x1"), ("b", "x2"), ("c", "x2"), ("c", "x3"), ("d", "x3"), ("e", "y"), ("f", "y")]
    values += [(s, "vendor") for s in "abcdefg"]
    sites = spark.createDataFrame([(s,) for s in "abcdefgh"], "website string")
    got = {r.website: (r.group_site, r.size) for r in graphs.shared_contact_groups(
        sites, spark.createDataFrame(values, "website string, value string"), max_sites=6).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 2), "f": ("e", 2),
                   "g": ("g", 1), "h": ("h", 1)}


def test_near_duplicates_against_brute_force(spark):
    # Made-up texts: two near copies, an exact copy, an unrelated text and a short one.
    base = " ".join(f"word{i}" for i in range(60))
    texts = [("u1", base), ("u2", base.replace("word30", "other")), ("u3", base),
             ("u4", " ".join(f"term{i}" for i in range(60))), ("u5", "too short")]

    def shingle_set(t):
        toks = re.findall(r"\w+", t.lower())
        return {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)} if len(toks) >= 5 else None

    exact = {}
    for (a, ta), (b, tb) in itertools.combinations(texts, 2):
        sa, sb = shingle_set(ta), shingle_set(tb)
        if sa and sb:
            exact[(a, b)] = len(sa & sb) / len(sa | sb)
    got = {(r.url_a, r.url_b): r.similarity for r in similarity.near_duplicate_pairs(
        spark.createDataFrame(texts, "url string, text string")).collect()}
    assert set(got) == {k for k, v in exact.items() if v >= 0.7}
    for k, v in got.items():
        assert abs(v - exact[k]) < 1e-9


def test_company_facts_one_row_per_client(spark, odd):
    facts = company_queries.company_facts(spark, odd)
    assert facts.select("client_id").distinct().count() == facts.count()
    assert facts.where(F.col("client_id").isNull()).count() == 0


def test_profile_changes_against_snapshots(spark, odd):
    from sitelens.plans import learned_queries
    from sitelens.sources.tables import Tables

    t = Tables(spark, odd)
    lo, hi = t.crawl_pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    t1 = lo + (hi - lo) / 2
    changes = {r.listing_id: r for r in learned_queries.profile_changes(spark, odd, t1, hi).collect()}
    old = {r.listing_id: r for r in learned_queries._snapshot_profiles(t, t1).collect()}
    new = {r.listing_id: r for r in learned_queries._snapshot_profiles(t, hi).collect()}
    for lid in set(old) | set(new):
        if lid not in old:
            assert changes[lid].change == "added"
        elif lid not in new:
            assert changes[lid].change == "removed"
        elif old[lid] != new[lid]:
            differing = [c for c in old[lid].asDict() if old[lid][c] != new[lid][c]]
            assert changes[lid].change == "changed" and changes[lid].fields == differing
        else:
            assert lid not in changes


def test_frontier_cap_keeps_categorised_links(spark):
    """A made-up site whose homepage has 25 dissimilar links, only the 23rd
    categorised: the frontier is the first 20, the 23rd and the homepage."""
    import datetime as dt
    import hashlib

    from sitelens.plans.site_profiles import SitePlan

    site = "https://acme.test/"
    paths = ["/" + hashlib.md5(str(i).encode()).hexdigest()[:12] for i in range(25)]
    paths[22] = "/kontakt-" + paths[22][1:]
    body = "<h1>We make the best things for you</h1>" + "".join(f'<a href="{p}">x</a>' for p in paths)
    when = dt.datetime(2026, 5, 1)
    crawl_rows = [(1, site, "acme.test", 200, body, when, when, None)]
    crawl_rows += [(10 + i, "https://acme.test" + p, "acme.test", 200, f"<p>page {i}</p>", when, when, None)
                   for i, p in enumerate(paths)]
    crawl_df = spark.createDataFrame(
        crawl_rows,
        "fetch_id bigint, url string, host string, status int, html string, fetched_at timestamp, "
        "ingested_at timestamp, error string",
    )
    sites = spark.createDataFrame([(1, "7", "Acme", site, "DE", when)],
                                  "listing_id bigint, client_id string, company_name string, website string, "
                                  "country string, listed_at timestamp")
    stop = spark.createDataFrame([("en", w) for w in ("we", "the", "for", "you")], "lang string, word string")
    plan = SitePlan(sites, crawl_df, stop)
    frontier = {r.url: (r.in_cap, r.categorised, r.is_home) for r in plan.frontier.collect()}
    assert len(frontier) == 22
    assert frontier[site] == (False, False, True)
    assert frontier["https://acme.test" + paths[22]] == (False, True, False)
    assert all(frontier["https://acme.test" + p][0] for p in paths[:20])
    profile = plan.profiles.first()
    assert profile.candidate_description == "We make the best things for you"
    assert profile.contact_pages == ["https://acme.test" + paths[22]]
