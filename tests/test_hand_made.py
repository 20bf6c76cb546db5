"""Hand-made rows (all made up for the test) with the results they must give, written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import html
from quarry.functions import text as T
from quarry.functions.events import props_columns
from quarry.operators import dedup, events, web


def test_accents_compose_across_invisible_characters(spark):
    df = spark.createDataFrame([("e\u200b\u0301",), ("e\u0001\u0301 x",), ("a\r\n\r\n\r\nb",)], "text string")
    once = df.select(T.normalize_text("text").alias("text"))
    assert [r.text for r in once.collect()] == ["\u00e9", "\u00e9 x", "a\n\nb"]
    assert once.select(T.normalize_text("text")).collect() == once.collect()


def test_only_one_whole_object_is_valid_props(spark):
    good = ['{"sku":"b"}', ' {"sku":"b"} ', '{"sku":"a","sku":"b"}']
    bad = ['{"sku":"b"} junk', '{"sku":"b"}}', '{"sku":"b"}]', '{"sku":"b"}] junk', '{"sku":"b"},{"sku":"b"}',
           '[{"sku":"b"}]', '"b"', "", "{sku:1", "1"]
    df = spark.createDataFrame([(p,) for p in [*good, *bad, None]], "props string")
    got = df.select(props_columns()["props_valid"].alias("v"), props_columns()["sku"].alias("sku")).collect()
    assert [tuple(r) for r in got] == [(True, "b")] * len(good) + [(False, None)] * len(bad) + [(None, None)]


def test_sources_without_text_have_a_share_row(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "b", None), (4, "b", "")],
                                 "doc_id bigint, source string, text string")
    clusters = spark.createDataFrame([(1, 1, 2), (2, 1, 2)], "doc_id bigint, cluster_id bigint, cluster_size bigint")
    got = {tuple(r) for r in dedup.duplicate_share_by_source(docs, clusters).collect()}
    assert got == {("a", 2, 2, 1, 0.5), ("b", 0, 0, 0, None)}


def test_current_page_ignores_the_declared_type(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [(1, "http://a.example/p", at, 200, "text/html", "<article>old</article>"),
            (2, "http://a.example/p#x", at + dt.timedelta(1), 200, "application/pdf", "<article>new</article>"),
            (3, "http://a.example/p", at + dt.timedelta(2), 404, "text/html", "gone"),
            (4, "http://a.example/q", at, 200, "text/html", None)]
    df = spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, html string")
    assert [r.fetch_id for r in web.current_pages(df).collect()] == [2]


def test_an_open_ad_paragraph_ends_at_the_next_block(spark):
    page = ("<body><nav>menu</nav><article><header><h1>Head</h1></header> <p class=\"promo\">Buy now<p>First. "
            "<div class='ad'><p>More ads</div><p>Second. <footer>By A</footer></article></body>")
    df = spark.createDataFrame([(page,)], "html string").select(html.page_parts_without_boilerplate("html").alias("p"))
    text = df.select("p.body_text").head()[0]
    assert text.split() == ["Head", "First.", "Second.", "By", "A"]


def test_membership_join_can_be_split(spark):
    """No aggregate stands between a shuffle and the join, so a hot user's rows can be split."""
    ev = spark.createDataFrame([(1, 1, "view")], "event_id bigint, user_id bigint, event_type string")
    users = spark.createDataFrame([(1,)], "user_id bigint")
    plan = events.membership(ev, users)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    assert events.membership(ev, users).where(F.col("has_profile")).count() == 1


def test_host_links_count_only_current_pages(spark):
    at = dt.datetime(2026, 3, 1)
    rows = [(1, "http://a.example/p", at, 200, "text/html", '<a href="http://old.example/">o</a>'),
            (2, "http://a.example/p", at + dt.timedelta(1), 200, "text/html",
             '<a href="http://b.example/1">1</a><a href="http://b.example/2">2</a><a href="/q">q</a>'),
            (3, "http://a.example/q", at, 200, "text/html", '<a href="http://b.example/1">1</a>')]
    df = spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, status int, content_type string, html string")
    got = {tuple(r) for r in web.host_link_graph(df, web.current_pages(df)).collect()}
    assert got == {("a.example", "b.example", 3, 2), ("a.example", "a.example", 1, 1)}


def test_unsettled_ranks_fail(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("a", "c", 1)], "src string, dst string, weight bigint")
    with pytest.raises(web.NotConverged):
        web.pagerank(edges, max_iter=1)
