"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row for each language and one column for each
n-gram slot (2 MB for eight languages), that every scoring task receives.  It is fitted on
a bounded sample of labelled documents; scoring reads every whole text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import balanced_sample, letter_codes, ngram_slots, slot_counts, text_of

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, the slots' log-probabilities and the settings they were learned with."""

    languages: tuple[str, ...]
    log_probability: np.ndarray
    lengths: tuple[int, ...]
    bits: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability (equal priors).

        Text without a letter, and any text when no language was learned, is undetermined with
        score 0.  Equal likelihoods go to the first language in alphabetical order.
        """
        codes = letter_codes(text or "")
        if not self.languages or not (codes != 32).any():
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for slots in ngram_slots(codes, self.lengths, self.bits):
            total += [column[slots].sum() for column in self.log_probability]
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit_languages(labelled: DataFrame, per_language: int = 1500, lengths: tuple[int, ...] = (1, 2, 3),
                  bits: int = 16, smoothing: float = 0.5) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; rows with a null language are ignored.

    ``per_language`` bounds the sampled documents of each language.  An empty table gives a
    model without languages.
    """
    rows = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counts = slot_counts(balanced_sample(rows, "lang", per_language), "lang", lengths, bits, once=False)
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((1 << bits, len(languages)), smoothing)
    for column, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        table[own["slot"].to_numpy(), column] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).T.astype(np.float32, order="C"), lengths, bits)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with lang_pred and score added (a column so named is replaced).

    Null, empty and letterless texts get ``und`` and score 0; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in {"lang_pred", "score"}]
    return (docs.select(*(F.col(f"`{c}`") for c in kept), predict(text_of()).alias("_language"))
            .select(*(F.col(f"`{c}`") for c in kept), "_language.lang_pred", "_language.score"))
