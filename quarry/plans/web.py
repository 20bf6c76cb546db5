"""Jobs over raw web fetches ``crawl_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import web
from quarry.plans.tables import load
from quarry.session import work_dir

_URL = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?(?:#.*)?$"

CANONICAL_URLS_SQL = f"""
WITH u AS (SELECT fetch_id, url, regexp_matches(url, '{_URL}') AS ok,
                  lower(regexp_extract(url, '{_URL}', 1)) AS scheme,
                  regexp_replace(regexp_extract(url, '{_URL}', 2), '^.*@', '') AS hostport,
                  regexp_extract(url, '{_URL}', 3) AS path, regexp_extract(url, '{_URL}', 4) AS q
           FROM crawl_pages),
v AS (SELECT *, lower(regexp_extract(hostport, '^([^:]*)', 1)) AS host, regexp_extract(hostport, ':([0-9]*)$', 1) AS port,
             list_filter(string_split(q, '&'), lambda p: p <> '' AND NOT starts_with(split_part(p, '=', 1), 'utm_')
                         AND split_part(p, '=', 1) NOT IN ('fbclid', 'gclid', 'ref')) AS params
      FROM u)
SELECT fetch_id, url,
       CASE WHEN ok AND scheme IN ('http', 'https') THEN scheme || '://' || host
            || CASE WHEN port = '' OR (scheme = 'http' AND port = '80') OR (scheme = 'https' AND port = '443')
                    THEN '' ELSE ':' || port END
            || CASE WHEN path <> '/' AND ends_with(path, '/') THEN left(path, length(path) - 1) ELSE path END
            || CASE WHEN len(params) > 0 THEN '?' || array_to_string(params, '&') ELSE '' END END AS canonical_url,
       CASE WHEN ok THEN host END AS host
FROM v
"""


def canonicalize_urls(spark: SparkSession, root: str) -> DataFrame:
    return web.canonicalize(load(spark, root, "crawl_pages"))


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    return web.page_text(load(spark, root, "crawl_pages"))


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return web.links(load(spark, root, "crawl_pages"))


def ingest_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Write the current page table keyed by canonical URL and return it."""
    out = f"{work_dir(spark, 'pages')}/current"
    web.current_pages(load(spark, root, "crawl_pages")).write.parquet(out)
    return spark.read.parquet(out)


def host_link_graph(spark: SparkSession, root: str) -> DataFrame:
    fetches = load(spark, root, "crawl_pages")
    return web.host_link_graph(fetches, web.current_pages(fetches))


def host_rank(spark: SparkSession, root: str) -> DataFrame:
    graph = host_link_graph(spark, root).select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst"), F.col("n_links").alias("weight"))
    return web.pagerank(graph)


HOST_HEALTH_SQL = f"""
WITH u AS ({CANONICAL_URLS_SQL}),
f AS (SELECT u.host, c.*, lower(trim(split_part(content_type, ';', 1))) AS kind
      FROM crawl_pages c JOIN u USING (fetch_id))
SELECT host, crawl_batch, count(*) AS n_fetches,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS n_3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
       avg(CASE WHEN coalesce(trim(content_type), '') <> '' AND kind <> 'text/html' THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE html IS NOT NULL) AS non_html_share,
       median(strlen(html))::DOUBLE AS median_body_bytes
FROM f GROUP BY host, crawl_batch
"""


def host_crawl_health(spark: SparkSession, root: str) -> DataFrame:
    """How each host answered in each crawl batch."""
    return web.crawl_health(load(spark, root, "crawl_pages"))


def crawl_content_changes(spark: SparkSession, root: str) -> DataFrame:
    """Visits of watched pages that found a changed article."""
    out = f"{work_dir(spark, 'article_texts')}/texts"
    texts = web.article_texts(load(spark, root, "page_visits"))
    texts.write.parquet(out)
    return web.content_changes(spark.read.schema(texts.schema).parquet(out))


def near_duplicate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Mirrors: pairs of current pages on different hosts whose articles are nearly the same."""
    return web.mirrored_pages(load(spark, root, "site_crawl"))


def plan_next_crawl(spark: SparkSession, root: str) -> DataFrame:
    """New and failed pages to fetch next, in order for each host."""
    return web.next_crawl(load(spark, root, "crawl_pages"))
