"""Web-crawl operators over fetches ``(fetch_id, url, fetched_at, status, content_type, crawl_batch, html)``."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import html as H
from quarry.functions.time import MICROS_PER_DAY
from quarry.functions.urls import canonical_url, url_host
from quarry.operators import ordered
from quarry.operators.dedup import all_near_duplicates
from quarry.session import checkpoint_root, stored


def canonicalize(fetches: DataFrame) -> DataFrame:
    """Canonical URL and host of every fetch."""
    return fetches.select("fetch_id", "url", canonical_url("url").alias("canonical_url"), url_host("url").alias("host"))


def _successful(fetches: DataFrame) -> DataFrame:
    return fetches.where((F.col("status") == 200) & F.col("html").isNotNull())


def _is_html(content_type: str = "content_type") -> F.Column:
    """Unknown content types count as HTML; declared non-HTML types (PDF, ...) do not."""
    ct = F.col(content_type)
    return ct.isNull() | F.lower(ct).contains("html")


def page_text(fetches: DataFrame) -> DataFrame:
    """Title and article text of every successful fetch (scripts and styles dropped)."""
    ok = _successful(fetches).select("fetch_id", H.page_parts("html").alias("p"))
    return ok.select("fetch_id", F.col("p.title").alias("title"), F.col("p.body_text").alias("body_text"))


def links(fetches: DataFrame) -> DataFrame:
    """One row per link of every successful fetch, resolved against the page and canonicalized."""
    ok = _successful(fetches).select("fetch_id", "url", H.page_hrefs("html").alias("_hrefs"))
    rows = ok.select("fetch_id", "url", F.posexplode("_hrefs").alias("_pos", "href"))
    target = canonical_url(H.resolve_href("url", "href"))
    out = rows.select("fetch_id", (F.col("_pos") + 1).cast("int").alias("position"), "href",
                      target.alias("target_url"), url_host("url").alias("_page_host"))
    return out.select("fetch_id", "position", "href", "target_url",
                      url_host("target_url").alias("target_host"),
                      F.when(F.col("target_url").isNotNull(),
                             url_host("target_url") == F.col("_page_host")).alias("internal"))


def current_pages(fetches: DataFrame) -> DataFrame:
    """One row per canonical URL with a successful fetch that has HTML: the latest such fetch, parsed.

    The declared content type is not asked: fetches declared as other types can hold HTML.

    Only the chosen fetch of each URL is parsed; choosing is a max-by aggregation, so a URL
    fetched very often costs no more than a counter.
    """
    f = fetches.select("fetch_id", "url", "fetched_at", "status", "content_type", "html",
                       canonical_url("url").alias("canonical_url")).where(F.col("canonical_url").isNotNull())
    counts = f.groupBy("canonical_url").agg(F.count(F.lit(1)).alias("n_fetches"))
    chosen = (f.where((F.col("status") == 200) & F.col("html").isNotNull())
              .groupBy("canonical_url")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_pick")))
    picked = chosen.select("canonical_url", F.col("_pick.fetch_id").alias("fetch_id"),
                           F.col("_pick.fetched_at").alias("fetched_at"))
    pages = picked.join(f.select("fetch_id", "html"), "fetch_id").join(counts, "canonical_url")
    parsed = pages.select("canonical_url", url_host("canonical_url").alias("host"), "fetch_id", "fetched_at",
                          "n_fetches", H.page_parts_without_boilerplate("html").alias("p"))
    return parsed.select("canonical_url", "host", "fetch_id", "fetched_at", "n_fetches",
                         F.col("p.title").alias("title"), F.col("p.has_article").alias("has_article"),
                         F.col("p.body_text").alias("body_text"))


def crawl_health(fetches: DataFrame) -> DataFrame:
    """Per host and crawl batch: fetches by status class and what their bodies are.

    A body is any stored html.  One without a declared content type counts as HTML.
    """
    kind = F.lower(F.trim(F.substring_index("content_type", ";", 1)))
    declared = F.trim(F.coalesce("content_type", F.lit(""))) != ""
    body = F.col("html").isNotNull()
    classes = [F.count_if((F.col("status") >= c * 100) & (F.col("status") < c * 100 + 100)).alias(f"n_{c}xx")
               for c in (2, 3, 4, 5)]
    rows = fetches.select(url_host("url").alias("host"), "crawl_batch", "status",
                          F.when(body, (declared & (kind != "text/html")).cast("double")).alias("_other"),
                          F.octet_length("html").alias("_bytes"))
    return rows.groupBy("host", "crawl_batch").agg(
        F.count(F.lit(1)).alias("n_fetches"), *classes, F.avg("_other").alias("non_html_share"),
        F.median("_bytes").alias("median_body_bytes"))


@F.pandas_udf(T.DoubleType())
def changed_share(old: pd.Series, new: pd.Series) -> pd.Series:
    """Share of words that two texts do not have in common, repeated words as often as they occur."""
    shares = []
    for a, b in zip(old, new):
        a, b = Counter(a.split(" ")), Counter(b.split(" "))
        del a[""], b[""]
        shares.append(1 - 2 * (a & b).total() / max(1, a.total() + b.total()))
    return pd.Series(shares, dtype="float64")


def article_texts(fetches: DataFrame) -> DataFrame:
    """Article text and canonical URL of every successful fetch whose URL has a canonical form."""
    return (_successful(fetches).select("fetch_id", "fetched_at", canonical_url("url").alias("canonical_url"), "html")
            .where(F.col("canonical_url").isNotNull())
            .select("fetch_id", "canonical_url", "fetched_at",
                    F.coalesce(H.page_parts("html")["body_text"], F.lit("")).alias("body_text")))


def content_changes(texts: DataFrame) -> DataFrame:
    """Fetches whose article differs from the one fetched before, with the share of changed words.

    Only digests are put in order; texts are fetched for the rows that changed.  ``texts`` is
    read three times, so give a written table.
    """
    seen = ordered.with_bucket(
        texts.select("canonical_url", "fetched_at", "fetch_id",
                     F.struct("fetch_id", F.sha2("body_text", 256).alias("digest")).alias("_version")),
        "fetched_at", MICROS_PER_DAY)
    before = ordered.previous_value(seen, ["canonical_url"], ["fetched_at", "fetch_id"], "_version", "_before")
    changed = before.where(F.col("_before.digest") != F.col("_version.digest")).select(
        "fetch_id", "canonical_url", "fetched_at", F.col("_before.fetch_id").alias("previous_fetch_id"))
    return (changed.join(texts.select("fetch_id", F.col("body_text").alias("_new")), "fetch_id")
            .join(texts.select(F.col("fetch_id").alias("previous_fetch_id"), F.col("body_text").alias("_old")),
                  "previous_fetch_id")
            .select("fetch_id", "canonical_url", "fetched_at", "previous_fetch_id",
                    changed_share("_old", "_new").alias("changed_share")))


def host_link_graph(fetches: DataFrame, current: DataFrame) -> DataFrame:
    """Links between hosts over the current version of each page."""
    chosen = current.select("fetch_id", F.col("host").alias("src_host"))
    l = links(fetches.join(chosen.select("fetch_id"), "fetch_id", "left_semi")).where(
        F.col("target_host").isNotNull())
    return (l.join(chosen, "fetch_id")
            .groupBy("src_host", F.col("target_host").alias("dst_host"))
            .agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("fetch_id").alias("n_pages")))


class NotConverged(RuntimeError):
    """PageRank did not reach its tolerance within the iteration limit."""


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 100) -> DataFrame:
    """PageRank of the nodes of a weighted edge list (src, dst, weight); self-links ignored.

    Rank mass of nodes without out-links is spread evenly.  Every iteration is one join and
    one aggregation over the edges plus one small aggregate for the dangling mass and the
    largest change; ranks are checkpointed each round so lineage stays one step long.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.where(F.col("src") != F.col("dst"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("_w"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("share")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left") \
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling")).checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "host string, rank double")
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (e.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("_in")))
        base = (1 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "dangling", F.col("rank").alias("_old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))).checkpoint()
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dm")).first()
        ranks = new.drop("_old")
        dangling_mass = stats["dm"]
        if stats["delta"] < tol:
            return ranks.select(F.col("node").alias("host"), "rank")
    raise NotConverged(f"PageRank change still above {tol} after {max_iter} iterations")


def _latest_good(fetches: DataFrame) -> DataFrame:
    """(url, fetch_id): the latest successful fetch with HTML of each canonical URL."""
    return (_successful(fetches).groupBy(canonical_url("url").alias("url")).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("f"))
            .where(F.col("url").isNotNull()).select("url", F.col("f.fetch_id").alias("fetch_id")))


def mirrored_pages(fetches: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(url_a, url_b, host_a, host_b, jaccard): current pages on different hosts with nearly the same article."""
    pages = _latest_good(fetches).withColumn("host", url_host("url")).transform(stored)
    articles = page_text(fetches.join(pages, "fetch_id", "left_semi"))
    near, _ = all_near_duplicates(articles.select(F.col("fetch_id").alias("doc_id"), F.col("body_text").alias("text")),
                                  threshold=threshold)
    sides = [pages.select(F.col("fetch_id").alias(f"doc_{s}"), F.struct("url", "host").alias(s)) for s in ("a", "b")]
    pairs = near.join(sides[0], "doc_a").join(sides[1], "doc_b").where("a.host != b.host")
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(first["url"].alias("url_a"), second["url"].alias("url_b"), first["host"].alias("host_a"),
                        second["host"].alias("host_b"), "jaccard")


def next_crawl(fetches: DataFrame) -> DataFrame:
    """What to fetch next: linked pages never fetched (``new``) and pages whose last fetch gave no HTML (``retry``).

    Within a host, pages that more current pages link to come first, then URLs in byte order.
    """
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    latest = (fetches.groupBy(canonical_url("url").alias("url")).agg(F.max(F.struct("fetched_at", "fetch_id", ok.alias("ok"))).alias("f"))
              .where(F.col("url").isNotNull()).select("url", F.col("f.fetched_at").alias("last_fetched_at"), F.col("f.ok").alias("ok")))
    pages = _latest_good(fetches)
    linked = (links(fetches.join(pages, "fetch_id", "left_semi")).select("fetch_id", F.col("target_url").alias("url")).distinct()
              .join(pages.select("fetch_id", F.col("url").alias("_page")), "fetch_id").where("url != _page")
              .groupBy("url").agg(F.count(F.lit(1)).alias("n")))
    due = (latest.join(linked, "url", "full").where("ok IS NULL OR NOT ok").withColumn("host", url_host("url"))
           .where(F.col("host").isNotNull()).select(
               "url", "host", F.when(F.col("ok").isNull(), "new").otherwise("retry").alias("reason"),
               F.coalesce("n", F.lit(0)).alias("n_linking_pages"), "last_fetched_at"))
    order = Window.partitionBy("host").orderBy(F.desc("n_linking_pages"), "url")
    return due.withColumn("position", F.row_number().over(order).cast("bigint"))
