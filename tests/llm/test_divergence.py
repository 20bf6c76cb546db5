"""Divergence of sources against its SQL on given tables, odd ones included, and on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.llm import divergence, jobs
from tests.oracle import compare, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_divergence_equals_sql(spark, scale):
    root = data_dir(scale)
    assert compare(jobs.source_divergence(spark, root), duck(root), divergence.SOURCE_DIVERGENCE_SQL) == []


def test_languages_without_common_terms(spark, tmp_path):
    """Made-up rows: a language whose terms are all rare, sources without terms, a very large text, clashing columns."""
    rows = [(i, f"Common wörd{i} ,", "en", "ab"[i % 2], 1) for i in range(12)]
    rows += [(20, None, "en", "c", 1), (21, "common " * 200_000, "en", None, 1), (22, "rare", "fr", "a", 1), (23, "", "fr", "b", 1), (24, "x", None, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, rank int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.source_divergence(spark, str(tmp_path))
    assert compare(got, duck(str(tmp_path)), divergence.SOURCE_DIVERGENCE_SQL) == []
    assert {(r.source, r.item, r.value) for r in got.where("lang = 'fr'").collect()} == {("a", "b", 0), ("b", "a", 0)}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_texts_are_read_once(spark):
    """Made-up rows in five languages: the number of languages does not multiply the passes over the texts."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    docs = spark.range(60).select(F.lit("Same, words").alias("text"), (F.col("id") % 5).cast("string").alias("lang"), (F.col("id") % 2).cast("string").alias("source"))
    got = divergence.source_divergence(docs.withColumn("text", seen("text")))
    assert got.where("part = 'pair'").count() == 10
    assert read.value == 60
