"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every distinct shingle hash below a fixed fraction of the hash range (FracMinHash,
Irber et al. 2022), so its size follows the text's, and two sketches show how much of one text
stands in the other however unequal they are.  A text with few shingles also keeps its
``LEAST`` smallest hashes: short texts are described in full instead of by chance.

Both rules hold for any set of shingles, so the sketch of several texts together is made from
their sketches alone (:func:`merge`).  Sketches are binary values: sorted hashes of 8 bytes each,
highest first byte.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.common import text_of

WORDS = 5
#: One hash in ``SCALE`` is kept, and never fewer than the ``LEAST`` smallest.
SCALE, LEAST = 8, 16
LIMIT = np.uint64((1 << 64) // SCALE)


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased text's word shingles; a shorter text is one shingle."""
    words = text.lower().split()
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    factor = np.uint64(0x9E3779B97F4A7C15)
    length = min(WORDS, len(own))
    joined = np.zeros(len(own) - length + 1 if length else 0, dtype=np.uint64)
    for k in range(length):
        joined = joined * factor + own[k:k + len(joined)]
    # Mix all bits, as the fraction kept is cut off by the highest ones.
    joined ^= joined >> np.uint64(32)
    joined *= np.uint64(0xD6E8FEB86659FD93)
    return joined ^ (joined >> np.uint64(32))


def keep(hashes: np.ndarray) -> np.ndarray:
    """The part of a set of hashes that a sketch holds."""
    hashes = np.unique(hashes)
    return hashes[:max(LEAST, int(np.searchsorted(hashes, LIMIT)))]


def merge(*sketches: bytes) -> bytes:
    """The sketch of all texts together."""
    return keep(np.frombuffer(b"".join(sketches), dtype=">u8")).astype(">u8").tobytes()


def shared(one: bytes, other: bytes) -> tuple[int, int, int]:
    """(hashes of one, of the other, of both) in the range that both sketches cover."""
    a, b = (np.frombuffer(s, dtype=">u8").astype(np.uint64) for s in (one, other))
    for sketch in (a, b):
        # A sketch that is only its smallest hashes says nothing about larger ones.
        if len(sketch) >= LEAST:
            end = max(LIMIT - np.uint64(1), sketch[-1])
            a, b = a[a <= end], b[b <= end]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two texts without words."""
    a, b, both = shared(one, other)
    return both / (a + b - both) if a + b else 1.0


def containment(one: bytes, other: bytes) -> float:
    """Estimated share of one text's shingles that the other has too; 1 for a text without words."""
    a, _, both = shared(one, other)
    return both / a if a else 1.0


def sketch_column(text: str | Column = "text") -> Column:
    """The sketch of each row's whole text; null counts as the empty text, whose sketch is empty."""

    @F.pandas_udf("binary")
    def sketches(texts: pd.Series) -> pd.Series:
        return pd.Series([keep(shingle_hashes(t)).astype(">u8").tobytes() for t in texts], dtype=object)

    return sketches(text_of(text))


def _compared(measure: Callable[[bytes, bytes], float], one: str | Column, other: str | Column) -> Column:

    @F.pandas_udf("double")
    def values(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else measure(x, y) for x, y in zip(a, b)], dtype="float64")

    return values(one, other)


def likeness_column(one: str | Column, other: str | Column) -> Column:
    """:func:`likeness` of two sketch columns; null where one is null."""
    return _compared(likeness, one, other)


def containment_column(one: str | Column, other: str | Column) -> Column:
    """:func:`containment` of the first column's text in the second's; null where one is null."""
    return _compared(containment, one, other)
