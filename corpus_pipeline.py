"""From raw documents to token ids: languages, duplicates, source mix and encoding.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is written before
the next stage reads it, so a lost executor never costs more than the stage at hand.  All
stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact, language, mixing, pieces, simhash
from quarry.llm.common import load, with_position, written
from quarry.llm.jobs import tokenizer_file


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those that no learned language explains best."""
    found = language.identify(docs, language.fit_languages(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > 0.5)).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of those whose texts are equal but for white space."""
    return exact.keep_rows(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by SimHash: three-word shingles, three bits."""
    return simhash.keep_first(docs, words=3, distance=3)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put all documents into an order in which the sources keep their target weights."""
    return mixing.in_mixed_order(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, whether decoding them gives the text again, and its place in the mix.

    ``docs`` must be read from the mix's files, whose order is the mix's; ``position`` keeps it.
    """
    found = pieces.encode_checked_column(tokenizer_file("piece_bpe_32k.model"), F.col("text"))
    return (with_position(docs).select("doc_id", "source", "position", found.alias("found"))
            .select("doc_id", "source", "position", "found.ids", F.size("found.ids").alias("n_tokens"), "found.lossless"))


STAGES = [
    ("language", in_known_language),
    ("exact_duplicates", without_repeats),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed),
    ("token_ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
