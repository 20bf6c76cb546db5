"""Corpus jobs: each reads its tables from a folder and returns its operator's whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (divergence, exact, language, mixing, neighbours, passages, pieces, sharding, simhash, tokens,
                        toxicity)
from quarry.llm.common import load, remainder
from quarry.session import work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer's vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = load(spark, root, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the human labels."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 3) == 1
    labels = load(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels))
    return toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def unique_texts(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of every group of texts that are equal but for white space."""
    return exact.deduplicate(load(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str, tokenizer: str = "byte_bpe_50k.json", limit: int = 512) -> DataFrame:
    """Tokens of every document and whether they exceed a context window of ``limit`` tokens."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    counts = tokens.count_tokens(docs, tokenizer_file(tokenizer), work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def piece_round_trip(spark: SparkSession, root: str, tokenizer: str = "piece_bpe_32k.model") -> DataFrame:
    """Encode every document into pieces, decode it again, and return digests of both."""
    docs = load(spark, root, "documents")
    trip = pieces.round_trip_column(tokenizer_file(tokenizer), F.col("text"))
    return docs.select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")


def packed_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """All documents in shards of near-equal bytes, equal texts together."""
    packed = sharding.pack(load(spark, root, "documents").select("doc_id", "text"), shards=shards)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix that weighs sources by the root of their size."""
    return mixing.mix(load(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(load(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k nearest of all embeddings for every twentieth embedding."""
    table = load(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(table, table.where(F.col("vec_id") % 20 == 0), k)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    left = passages.remove_repeats(load(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the words of each source differ from its language's other sources, and which words do most."""
    return divergence.source_divergence(load(spark, root, "documents"))
