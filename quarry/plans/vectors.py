"""Jobs over document embeddings ``doc_vectors`` (and the fixed ``probe_vectors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import agreement, learn
from quarry.operators import vectors as vx
from quarry.plans.tables import load
from quarry.plans.text import SHINGLES
from quarry.session import work_dir

_GOOD = """(SELECT *, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
            FROM doc_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64
            AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)"""
_GOOD_VECTORS = f"(SELECT * FROM {_GOOD} WHERE norm > 0)"

CLEAN_VECTORS_SQL = f"""
SELECT vec_id, doc_id, model, label, norm, list_transform(embedding, lambda x: (x / norm)::FLOAT) AS embedding
FROM {_GOOD_VECTORS}
"""


def _raw_good(spark: SparkSession, root: str) -> DataFrame:
    v = load(spark, root, "doc_vectors")
    return v.where(vx.vector_problem(F.col("embedding")).isNull())


def _unit_good(spark: SparkSession, root: str) -> DataFrame:
    return vx.validate_vectors(load(spark, root, "doc_vectors"))[0]


def ingest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean unit vectors and the quarantined bad ones with their reason; return the clean table."""
    good, bad = vx.validate_vectors(load(spark, root, "doc_vectors"))
    out = work_dir(spark, "vectors")
    good.write.parquet(f"{out}/clean")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


NEAREST_TOP10_SQL = f"""
WITH s AS (SELECT p.probe_id, v.vec_id,
                  list_dot_product(p.embedding::DOUBLE[], v.embedding::DOUBLE[])
                  / (sqrt(list_dot_product(p.embedding::DOUBLE[], p.embedding::DOUBLE[])) * v.norm) AS cosine
           FROM probe_vectors p, {_GOOD_VECTORS} v)
SELECT probe_id, rank, vec_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY cosine DESC, vec_id)::INT AS rank FROM s) WHERE rank <= 10
"""


def nearest_exact(spark: SparkSession, root: str) -> DataFrame:
    return vx.nearest_exact(_raw_good(spark, root), load(spark, root, "probe_vectors"))


def nearest_approx(spark: SparkSession, root: str) -> DataFrame:
    return vx.nearest_approx(_raw_good(spark, root), load(spark, root, "probe_vectors"))


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    return learn.consistent_kmeans(_unit_good(spark, root))


VECTOR_NEAR_DUPLICATES_SQL = f"""
WITH g AS {_GOOD_VECTORS}
SELECT a.vec_id AS vec_a, b.vec_id AS vec_b,
       list_dot_product(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) / (a.norm * b.norm) AS cosine,
       coalesce(a.doc_id = b.doc_id, false) AS same_doc
FROM g a JOIN g b ON a.vec_id < b.vec_id
WHERE list_dot_product(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) / (a.norm * b.norm) >= 0.999
"""


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All pairs of nearly identical vectors, and whether both belong to one document."""
    return vx.near_duplicate_vectors(_raw_good(spark, root)).select(
        "vec_a", "vec_b", "cosine", F.coalesce(F.col("doc_a") == F.col("doc_b"), F.lit(False)).alias("same_doc"))


LABEL_CENTROIDS_SQL = f"""
WITH u AS (SELECT vec_id, label, list_transform(embedding, lambda x: (x / norm)::FLOAT) AS e FROM {_GOOD_VECTORS}
           WHERE label IS NOT NULL),
el AS (SELECT label, i, avg(e[i]::DOUBLE) AS m FROM u, range(1, 65) r(i) GROUP BY 1, 2),
c AS (SELECT label, list(m ORDER BY i) AS mean FROM el GROUP BY 1),
cn AS (SELECT label, list_transform(mean, lambda x: x / sqrt(list_dot_product(mean, mean))) AS cent FROM c),
cs AS (SELECT u.label, list_dot_product(u.e::DOUBLE[], cn.cent)
              / (sqrt(list_dot_product(u.e::DOUBLE[], u.e::DOUBLE[])) * sqrt(list_dot_product(cn.cent, cn.cent))) AS cos
       FROM u JOIN cn USING (label))
SELECT label, count(*) AS n_vectors, any_value(list_transform(cn.cent, lambda x: x::FLOAT)) AS centroid,
       avg(cos) AS mean_cosine, min(cos) AS min_cosine
FROM cs JOIN cn USING (label) GROUP BY label
"""


def label_centroids(spark: SparkSession, root: str) -> DataFrame:
    return vx.label_centroids(_unit_good(spark, root))


def classify_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Predict the topic of every good vector; the held-out accuracy is written beside the run."""
    acc, pred = learn.classify_vectors(_unit_good(spark, root))
    spark.createDataFrame([("held_out_accuracy", float(acc))], "metric string, value double") \
        .write.parquet(f"{work_dir(spark, 'topic_model')}/metrics")
    return pred


NEAR_IN_ONE_WAY_SQL = f"""
WITH s AS ({SHINGLES}),
g AS {_GOOD_VECTORS.replace("doc_vectors", "text_vectors")},
v AS (SELECT * FROM g WHERE doc_id IN (SELECT doc_id FROM s)),
n AS (SELECT doc_id, count(*) AS c FROM s GROUP BY 1),
i AS (SELECT a.doc_id AS da, b.doc_id AS db, count(*) AS inter FROM s a JOIN s b ON a.sh = b.sh AND a.doc_id < b.doc_id
      GROUP BY 1, 2),
c AS (SELECT a.doc_id AS da, b.doc_id AS db,
             max(list_dot_product(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) / (a.norm * b.norm)) AS cosine
      FROM v a JOIN v b ON a.doc_id < b.doc_id GROUP BY 1, 2),
j AS (SELECT da, db, coalesce(inter / (na.c + nb.c - inter), 0) AS jaccard, cosine
      FROM c JOIN n na ON na.doc_id = da JOIN n nb ON nb.doc_id = db LEFT JOIN i USING (da, db))
SELECT da AS doc_a, db AS doc_b, CASE WHEN jaccard >= 0.8 THEN 'text' ELSE 'vectors' END AS near_by, jaccard, cosine
FROM j WHERE (jaccard >= 0.8) <> (cosine >= 0.999)
"""


def near_duplicate_vectors_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents that their texts call near duplicates and their vectors do not, or the reverse."""
    vectors = load(spark, root, "text_vectors")
    good = vectors.where(vx.vector_problem(F.col("embedding")).isNull() & F.col("doc_id").isNotNull())
    return agreement.near_in_one_way(load(spark, root, "corpus_docs"), good)
