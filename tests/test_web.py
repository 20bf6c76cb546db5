"""Web jobs: URL canonicalization against SQL, page reading on hand-made HTML, PageRank by brute force."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.html import read_page
from quarry.functions.urls import canonical_url
from quarry.operators import web as ops
from quarry.plans import web
from tests.oracle import compare, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_canonical_urls_match_sql(spark, scale):
    root = data_dir(scale)
    assert compare(web.canonicalize_urls(spark, root), duck(root), web.CANONICAL_URLS_SQL) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_host_health_matches_sql(spark, scale):
    root = data_dir(scale)
    assert compare(web.host_crawl_health(spark, root), duck(root), web.HOST_HEALTH_SQL) == []


def test_content_changes_compare_with_the_visit_before(spark):
    # Made-up visits: unchanged, two of four words changed, other order, all changed.
    texts = ["a b c d", "a b c d", "a b x y", "y x b a", "q"]
    at = dt.datetime(2026, 3, 1)
    rows = [(i, "u", at + dt.timedelta(hours=20 * i), t) for i, t in enumerate(texts)] + [(9, "v", at, "z")]
    df = spark.createDataFrame(rows, "fetch_id bigint, canonical_url string, fetched_at timestamp, body_text string")
    got = ops.content_changes(df).orderBy("fetch_id").collect()
    assert [(r["fetch_id"], r["previous_fetch_id"], r["changed_share"]) for r in got] == [
        (2, 1, 0.5), (3, 2, 0.0), (4, 3, 1.0)]


def test_pagerank_fails_when_it_does_not_converge(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("c", "b", 1)],
                                  "src string, dst string, weight bigint")
    with pytest.raises(ops.NotConverged):
        ops.pagerank(edges, max_iter=2)


def test_canonical_form_rules_and_fixed_point(spark):
    cases = {
        "HTTPS://WWW.Example.example:443/A/b/?utm_source=x&id=3&fbclid=1&ref=a#top": "https://www.example.example/A/b?id=3",
        "http://h.example:80/": "http://h.example/",
        "http://h.example:8080/x?": "http://h.example:8080/x",
        "https://h.example/p?gclid=1&utm_=2": "https://h.example/p",
        "mailto:a@b.example": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "url string")
    got = {r["url"]: r["c"] for r in df.select("url", canonical_url("url").alias("c")).collect()}
    assert got == cases
    again = df.select(canonical_url("url").alias("u")).where("u IS NOT NULL").select(
        "u", canonical_url("u").alias("c2"))
    assert again.where(F.col("u") != F.col("c2")).count() == 0


def test_page_reading_rules():
    html = ("<html><head><title> A &amp; B </title><script>var t=\"</p>\";</script></head>"
            "<body><nav><a href='/n'>x</a></nav><ARTICLE><h1>Head</h1><p>one&nbsp; two<p>three"
            "<script>no</script><a href=\"rel?a=1&amp;b=2\">l</a>")
    title, has_article, body, hrefs = read_page(html)
    assert title == "A & B" and has_article
    assert body == "Headone twothreel"
    assert hrefs == ["/n", "rel?a=1&b=2"]
    assert read_page("<p>no article</p>")[:3] == (None, False, None)
    assert read_page("<title></title><article></article>")[:3] == ("", True, "")


def test_links_resolve_and_flag_internal(spark):
    # Made-up pages for this test.
    pages = spark.createDataFrame([
        (1, "https://a.example/x/y", 200, "<a href='../z#f'>1</a><a href='//b.example/q'>2</a>"
                                          "<a href='mailto:m@a.example'>3</a><script>'<a href=\"/s\">'</script>"),
        (2, "https://a.example/", 404, "<a href='/gone'>x</a>"),
    ], "fetch_id bigint, url string, status int, html string")
    rows = [tuple(r) for r in ops.links(pages).orderBy("fetch_id", "position").collect()]
    assert rows == [
        (1, 1, "../z#f", "https://a.example/z", "a.example", True),
        (1, 2, "//b.example/q", "https://b.example/q", "b.example", False),
        (1, 3, "mailto:m@a.example", None, None, None),
    ]


def test_pagerank_matches_power_iteration(spark):
    root = data_dir("sf0.01")
    graph = [r for r in web.host_link_graph(spark, root).collect() if r["src_host"] != r["dst_host"]]
    got = {r["host"]: r["rank"] for r in web.host_rank(spark, root).collect()}
    hosts = sorted({r["src_host"] for r in graph} | {r["dst_host"] for r in graph})
    idx = {h: i for i, h in enumerate(hosts)}
    n = len(hosts)
    w = np.zeros((n, n))
    for r in graph:
        w[idx[r["src_host"]], idx[r["dst_host"]]] += r["n_links"]
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, rank / np.where(out > 0, out, 1), 0) @ w
        new = 0.15 / n + 0.85 * (spread + rank[out == 0].sum() / n)
        if np.abs(new - rank).max() < 1e-12:
            break
        rank = new
    assert set(got) == set(hosts)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[h] - rank[idx[h]]) for h in hosts) < 1e-8


FETCH = "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, crawl_batch string, html string"


def fetch(i, url, day, html, status=200):
    return i, url, dt.datetime(2026, 3, day), status, None, "b", html


def test_mirrors_are_current_pages_of_different_hosts(spark):
    """Made-up pages: a mirror with one changed word, an equal page of the same host, a replaced article, a short one."""
    words = [f"w{i}" for i in range(100)]
    article, changed = (f"<p>menu</p><article><p>{' '.join(w)}</p></article>" for w in (words, [*words[:-1], "X"]))
    rows = [fetch(1, "http://b.example/1", 1, article), fetch(2, "http://a.example/2?utm_x=1", 1, changed.upper().replace("MENU", "other")),
            fetch(3, "http://b.example/3", 1, article), fetch(4, "http://c.example/4", 1, article),
            fetch(5, "http://c.example/4#top", 2, "<article>all new words in this one</article>"),
            fetch(6, "http://c.example/4", 3, None, 500), fetch(7, "http://d.example/", 1, "<article>four words are few</article>")]
    got = {tuple(r) for r in ops.mirrored_pages(spark.createDataFrame(rows, FETCH)).collect()}
    assert got == {("http://a.example/2", f"http://b.example/{i}", "a.example", "b.example", 95 / 97) for i in (1, 3)}


def test_next_crawl_of_made_up_pages(spark):
    links = '<a href="/new">1</a><a href="HTTP://A.example/new#x">2</a><a href="http://b.example/gone">3</a><a href="/p">self</a>'
    rows = [fetch(1, "http://a.example/p", 1, links), fetch(2, "http://a.example/q", 1, '<a href="/new">1</a><a href="/r">r</a>'),
            fetch(3, "http://b.example/gone", 1, "was here"), fetch(4, "http://b.example/gone/", 2, None, 404),
            fetch(5, "http://a.example/old", 1, '<a href="/stale">1</a>'), fetch(6, "http://a.example/old", 2, "no links now")]
    got = {tuple(r) for r in ops.next_crawl(spark.createDataFrame(rows, FETCH)).collect()}
    assert got == {("http://a.example/new", "a.example", "new", 2, None, 1), ("http://a.example/r", "a.example", "new", 1, None, 2),
                   ("http://b.example/gone", "b.example", "retry", 1, dt.datetime(2026, 3, 2), 1)}
