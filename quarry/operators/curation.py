"""Corpus curation chains: per-document step verdicts, the cleaned corpus, and a per-step report.

Each step contributes one boolean column to a single per-document frame; the report of
documents in and out of every step is one aggregation over those flags, and the cleaned
text is computed only for the documents that pass every step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.events import clean_text_key
from quarry.operators import dedup as dd
from quarry.functions import text as T
from quarry.operators import text as tx


def _flag(docs: DataFrame, verdicts: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name`` from ``verdicts`` (doc_id, name); a document without a verdict fails.

    Verdicts are joined as columns rather than filtered first, so a step's per-document
    work stays where the documents were spread instead of being pushed into the scan.
    """
    marks = verdicts.select("doc_id", F.col(name).cast("boolean").alias(name))
    return docs.join(marks, "doc_id", "left").withColumn(name, F.coalesce(name, F.lit(False)))


def _passing(kept: DataFrame, name: str) -> DataFrame:
    return kept.select("doc_id", F.lit(True).alias(name))


def step_report(flags: DataFrame, steps: Sequence[str]) -> DataFrame:
    """(step, position, n_in, n_out, n_dropped) for a chain where each step sees the previous survivors.

    One aggregation over the flags gives every count; the rows are unfolded from that single row.
    """
    alive = F.lit(True)
    aggs = []
    for s in steps:
        aggs.append(F.count_if(alive).alias(f"in_{s}"))
        alive = alive & F.col(s)
        aggs.append(F.count_if(alive).alias(f"out_{s}"))
    entries = [F.struct(F.lit(s).alias("step"), F.lit(i + 1).alias("position"),
                        F.col(f"in_{s}").alias("n_in"), F.col(f"out_{s}").alias("n_out"))
               for i, s in enumerate(steps)]
    return (flags.agg(*aggs).select(F.inline(F.array(*entries)))
            .withColumn("n_dropped", F.col("n_in") - F.col("n_out")))


def masked(text: F.Column) -> F.Column:
    """Normalized text with personal data, then secrets masked."""
    t, _ = T.redact(text, [(p, r) for _, p, r in T.PII_PATTERNS])
    t, _ = T.redact(t, T.SECRET_PATTERNS)
    return t


CLEAN_STEPS = ["exact_dedup", "quality", "decontaminate"]
CURATE_STEPS = ["exact_dedup", "near_dedup", "quality", "repetition", "decontaminate"]


def clean_corpus_flags(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Verdicts for :data:`CLEAN_STEPS`, one row per document; ``text`` is normalized."""
    d = tx.staged(docs.select("doc_id", "source", "lang", "text"))
    flags = _flag(d.withColumn("text", F.col(tx.NORMAL_TEXT)).drop(tx.NORMAL_TEXT), _passing(tx.dedup_exact(d), "exact_dedup"), "exact_dedup")
    flags = _flag(flags, tx.quality_signals(d).withColumnRenamed("keep", "quality"), "quality")
    flags = _flag(flags, tx.decontaminate(d, items).withColumn("decontaminate", ~F.col("contaminated")),
                  "decontaminate")
    return flags


def curate_corpus_flags(docs: DataFrame, items: DataFrame, max_dup_line_frac: float = 0.3,
                        max_dup_5gram_frac: float = 0.3) -> DataFrame:
    """Verdicts for :data:`CURATE_STEPS`; ``text`` is the normalized document without boilerplate lines."""
    d = tx.staged(docs.select("doc_id", "source", "lang", "text"))
    clusters = dd.duplicate_clusters(d)
    near_keep = d.join(clusters.where(F.col("cluster_id") != F.col("doc_id")), "doc_id", "left_anti")
    rep = tx.repetition_signals(d).withColumn(
        "repetition", (F.coalesce("dup_line_frac", F.lit(0.0)) <= max_dup_line_frac)
        & (F.coalesce("dup_5gram_frac", F.lit(0.0)) <= max_dup_5gram_frac))
    flags = _flag(d.select("doc_id", "source", "lang"), _passing(tx.dedup_exact(d), "exact_dedup"), "exact_dedup")
    flags = _flag(flags, _passing(near_keep, "near_dedup"), "near_dedup")
    flags = _flag(flags, tx.quality_signals(d).withColumnRenamed("keep", "quality"), "quality")
    flags = _flag(flags, rep, "repetition")
    flags = _flag(flags, tx.decontaminate(d, items).withColumn("decontaminate", ~F.col("contaminated")),
                  "decontaminate")
    return flags.join(tx.dedup_lines(d).select("doc_id", T.tidy_blank_lines(F.col("text")).alias("text")), "doc_id", "left")


def kept_corpus(flags: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Documents passing every step, with lang trimmed and lower-cased and cleaned text."""
    alive = F.lit(True)
    for s in steps:
        alive = alive & F.col(s)
    return flags.where(alive & F.col("text").isNotNull()).select(
        "doc_id", "source", clean_text_key("lang").alias("lang"), masked(F.col("text")).alias("text"))
