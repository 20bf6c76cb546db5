"""Where two measures of likeness disagree: documents near by their text or by their vectors, not by both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dedup import all_near_duplicates
from quarry.operators.similarity import with_jaccard
from quarry.operators.vectors import cosine, near_duplicate_vectors
from quarry.session import stored


def near_in_one_way(docs: DataFrame, vectors: DataFrame, min_jaccard: float = 0.8, min_cosine: float = 0.999) -> DataFrame:
    """(doc_a, doc_b, near_by, jaccard, cosine) for all pairs near by text or by vectors, but not by both.

    Only documents with a shingle and a good vector take part.  A pair's cosine is the highest
    between their vectors.  Both searches are complete joins, so no pair is missed; the measure that a pair fails
    is computed for the pairs found only.
    """
    known = docs.join(vectors.select("doc_id").distinct(), "doc_id", "left_semi")
    by_text, sets = all_near_duplicates(known, threshold=min_jaccard)
    vectors = vectors.join(sets.select("doc_id"), "doc_id", "left_semi").select("vec_id", "doc_id", "embedding").transform(stored)
    by_vector = (near_duplicate_vectors(vectors, min_cosine).where("doc_a != doc_b")
                 .groupBy(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).agg(F.max("cosine").alias("cosine")))
    found = by_text.toDF("a", "b", "jaccard").join(by_vector, ["a", "b"], "full").transform(stored)
    texts, angles = found.where("cosine IS NULL").drop("cosine"), found.where("jaccard IS NULL").drop("jaccard")
    sides = [vectors.select(F.col("doc_id").alias(s), F.col("embedding").alias(f"_{s}")) for s in ("a", "b")]
    texts = (texts.join(sides[0], "a").join(sides[1], "b").groupBy("a", "b", "jaccard")
             .agg(F.max(cosine("_a", "_b")).alias("cosine")).withColumn("near_by", F.lit("text")))
    angles = with_jaccard(angles, sets.select("doc_id", "members")).withColumn("near_by", F.lit("vectors"))
    return texts.unionByName(angles).select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), "near_by", "jaccard", "cosine")
