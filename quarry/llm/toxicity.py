"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Wang and Manning (2012): each binary feature is multiplied by the logarithm of how much more
often it occurs in toxic than in clean documents, and a logistic regression is fitted on the
scaled features.  Document frequencies are counted on Spark over a bounded labelled sample; of
the hashed n-grams, those with the strongest ratios are kept, so the fit is small.  Scoring
reads every whole text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import balanced_sample, letter_codes, ngram_slots, slot_counts, text_of, written

LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """``place`` maps an n-gram slot to its feature (-1: none); ``weight`` has the features' weights."""

    place: np.ndarray
    weight: np.ndarray
    intercept: float
    bits: int

    def features(self, text: str) -> np.ndarray:
        """Sorted distinct features present in a text."""
        found = [np.unique(f[f >= 0]) for f in
                 (self.place[s] for s in ngram_slots(letter_codes(text), LENGTHS, self.bits))]
        return np.unique(np.concatenate([np.zeros(0, dtype=np.int32), *found]))

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        return float(_sigmoid(self.weight[self.features(text)].sum() + self.intercept))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> DataFrame:
    """(doc_id, text, toxic) of about ``per_label`` documents of each label, written once.

    Ids are chosen from (doc_id, toxic) labels before they meet the texts.  Their number is
    bounded, so they are broadcast and no text is shuffled; labels that are null are ignored.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    chosen = balanced_sample(known, "toxic", per_label)
    return written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")


def fit_toxicity(labelled: DataFrame, per_label: int = 4000, features: int = 4096, bits: int = 20,
                 smoothing: float = 1.0, ridge: float = 1e-3, rounds: int = 300) -> ToxicityModel:
    """Learn from (doc_id, text, toxic) rows; rows whose label is null are ignored.

    ``per_label`` bounds the sampled documents of each label and ``features`` the n-grams, so
    what reaches the driver is bounded by both.  Without both labels every score is the share
    of toxic documents (0.5 for an empty table).
    """
    rows = balanced_sample(labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic"),
                           "toxic", per_label)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    place = np.full(1 << bits, -1, dtype=np.int32)
    if len(sizes) < 2:
        return ToxicityModel(place, np.zeros(0), 0.0 if not sizes else (-35.0, 35.0)[1 in sizes], bits)
    counts = slot_counts(rows, "toxic", LENGTHS, bits, once=True)
    seen = np.full((2, 1 << bits), smoothing)
    for label in (0, 1):
        own = counts[counts["toxic"] == label]
        seen[label, own["slot"].to_numpy()] += own["n"].to_numpy()
        seen[label] /= sizes[label] + 2 * smoothing
    ratio = np.log(seen[1] / seen[0])
    # Strength of a feature: its ratio, weighed by how often it is there to be used.
    strength = np.abs(ratio) * np.sqrt(seen.max(axis=0))
    chosen = np.sort(np.argsort(-strength, kind="stable")[:features])
    place[chosen] = np.arange(len(chosen))
    blank = ToxicityModel(place, np.zeros(len(chosen)), 0.0, bits)
    shared = rows.sparkSession.sparkContext.broadcast(blank)

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.features(t).astype(np.int32) for t in texts])

    sample = rows.select("toxic", present(text_of()).alias("found")).toPandas()
    weight, intercept = _fit(sample["found"].tolist(), sample["toxic"].to_numpy(float), ratio[chosen], ridge, rounds)
    return ToxicityModel(place, weight, intercept, bits)


def _fit(found: list[np.ndarray], label: np.ndarray, ratio: np.ndarray, ridge: float,
         rounds: int) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features by accelerated gradient steps.

    Both labels weigh the same in total.  Returns weights for the unscaled binary features.
    """
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    col = np.concatenate(found).astype(np.int64)
    value = ratio[col]
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    # The largest eigenvalue of the weighted Gram matrix, by power iteration, gives the step.
    times = lambda w: np.bincount(row, value * w[col], minlength=len(found))
    back = lambda r: np.bincount(col, value * r[row], minlength=len(ratio))
    v = np.ones(len(ratio))
    for _ in range(20):
        v = back(share * times(v))
        v /= max(np.linalg.norm(v), 1e-300)
    step = 1 / (0.25 * (np.linalg.norm(back(share * times(v))) * 1.2 + 1) + ridge)
    w = ahead = np.zeros(len(ratio))
    b = ahead_b = 0.0
    for k in range(rounds):
        error = share * (_sigmoid(times(ahead) + ahead_b) - label)
        new, new_b = ahead - step * (back(error) + ridge * ahead), ahead_b - step * error.sum()
        momentum = k / (k + 3)
        ahead, ahead_b = new + momentum * (new - w), new_b + momentum * (new_b - b)
        w, b = new, new_b
    return w * ratio, float(b)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """All columns of ``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on) added.

    Null and empty texts are scored as texts without any feature; columns named score or
    predicted are replaced and repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.score(t) for t in batch], dtype=float)

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"score", "predicted"}]
    return (docs.select(*kept, score(text_of()).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
