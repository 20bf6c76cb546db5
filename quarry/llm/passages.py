"""Removal of repeated passages with a compressed FM-index per shard.

A passage is repeated if ``WINDOW`` consecutive words also start earlier in the corpus.  Equal
windows have equal anchors (the least hash among their short word sequences), so every text is
cut where its windows' anchor changes, and only segments with the same anchor need comparing.
Segments equal from end to end are settled by their digest.  The first of each of the others
goes to a shard by its anchor.

An anchor with very many different segments, such as that of a passage that stands in a large
share of the corpus in ever other surroundings, would overfill its shard.  Its segments are cut
into single windows instead, whose first places are a grouped minimum that any number of tasks share.

A shard's segments, in corpus order, form the text of an FM-index: the Burrows-Wheeler
transform in a wavelet matrix of packed bits.  Backward search extends the match that ends at
each word to the left, and stops where the match is unique, which gives the matching statistics
up to the window's length.  Matches that reach it are located, and those with an earlier
occurrence are reported as intervals of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD, text_of, written

WINDOW = 20
#: Words whose joint hash can be an anchor; a window has a power of two of them.
ANCHOR = 5
SEGMENTS_PER_SHARD = 2000
#: Different segments from which on an anchor is common, and how many of them a sample should show.
COMMON, SEEN = 8000, 500

SEGMENT = "doc_id bigint, start int, n int, anchor bigint, content bigint, again boolean"

_WORD = re.compile(WORD)


def word_hashes(text: str) -> np.ndarray:
    words = _WORD.findall(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def cut(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, anchor, may repeat itself) of each run of windows with one anchor.

    Windows of one run can only be equal if the anchor stands at several places of the text.
    """
    factor = np.uint64(0x9E3779B97F4A7C15)
    n = len(words) - ANCHOR + 1
    sequence = words[:n].copy()
    for k in range(1, ANCHOR):
        sequence = sequence * factor + words[k:n + k]
    sequence = (sequence ^ (sequence >> np.uint64(31))) * factor
    least, step = sequence, 1
    while step < WINDOW - ANCHOR + 1:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    in_order = np.sort(sequence)
    return first, least[first], np.isin(least[first], in_order[1:][in_order[1:] == in_order[:-1]])


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted and not empty."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _segments(batches: Iterator[pd.DataFrame], common: np.ndarray) -> Iterator[pd.DataFrame]:
    """The segments of every text but those with a common anchor."""
    for batch in batches:
        for lo in range(0, len(batch), 500):
            found = []
            for doc_id, text in zip(batch["doc_id"][lo:lo + 500], batch["text"][lo:lo + 500]):
                words = word_hashes(text)
                if len(words) < WINDOW:
                    continue
                first, anchor, again = cut(words)
                size = np.diff(first, append=len(words) - WINDOW + 1)
                if len(common):
                    rare = ~among(anchor, common)
                    first, anchor, again, size = first[rare], anchor[rare], again[rare], size[rare]
                whole = words.tobytes()
                content = np.fromiter(
                    (xxhash.xxh64_intdigest(whole[8 * a:8 * (a + s + WINDOW - 1)])
                     for a, s in zip(first.tolist(), size.tolist())), dtype=np.uint64, count=len(first))
                found.append((np.full(len(first), doc_id), first, size, anchor.view(np.int64), content.view(np.int64), again))
            if found:
                yield pd.DataFrame(dict(zip(("doc_id", "start", "n", "anchor", "content", "again"),
                                            map(np.concatenate, zip(*found)))))


def _common_windows(batches: Iterator[pd.DataFrame], common: np.ndarray) -> Iterator[pd.DataFrame]:
    """Every single window with a common anchor, and its digest."""
    for batch in batches:
        for lo in range(0, len(batch), 500):
            found = []
            for doc_id, text in zip(batch["doc_id"][lo:lo + 500], batch["text"][lo:lo + 500]):
                words = word_hashes(text)
                if len(words) < WINDOW:
                    continue
                first, anchor, _ = cut(words)
                size = np.diff(first, append=len(words) - WINDOW + 1)
                asked = np.repeat(among(anchor, common), size)
                start, whole = np.flatnonzero(asked), words.tobytes()
                content = np.fromiter((xxhash.xxh64_intdigest(whole[8 * a:8 * (a + WINDOW)]) for a in start.tolist()),
                                      dtype=np.uint64, count=len(start))
                found.append((np.full(len(start), doc_id), start, np.repeat(anchor, size)[asked].view(np.int64),
                              content.view(np.int64)))
            if found:
                yield pd.DataFrame(dict(zip(("doc_id", "start", "anchor", "content"), map(np.concatenate, zip(*found)))))


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The word hashes of the segments asked for."""
    for batch in batches:
        for lo in range(0, len(batch), 500):
            rows = []
            for doc_id, text, parts in zip(*(batch[c][lo:lo + 500] for c in ("doc_id", "text", "parts"))):
                words = word_hashes(text).view(np.int64)
                rows += [(p["anchor"], doc_id, p["start"], words[p["start"]:p["start"] + p["n"] + WINDOW - 1])
                         for p in parts]
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "words"])


class PackedBits:
    """Bits in 64-bit words with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)]).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones among the first ``end`` bits."""
        word = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Backward search over a text of symbols 0 to ``symbols`` - 1, exact up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        self.suffixes = self._sorted_suffixes(text, depth)
        transform = text[self.suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels = []
        for level in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bit = (transform >> level & 1).astype(bool)
            self.levels.append((level, PackedBits(bit), len(bit) - int(bit.sum())))
            transform = np.concatenate([transform[~bit], transform[bit]])

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Rotations sorted by at least ``depth`` symbols, by doubling the compared length."""
        rank, length = text.astype(np.int64), 1
        while True:
            pair = rank * (int(rank.max()) + 1) + np.roll(rank, -length)
            order = np.argsort(pair, kind="stable")
            length *= 2
            if length >= depth:
                return order
            own = pair[order]
            rank = np.empty(len(text), dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(own[1:] != own[:-1])])

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with ``symbol`` followed by what [low, high) start with."""
        start = np.zeros_like(low)
        for level, bits, zeros in self.levels:
            one = (symbol >> level & 1).astype(bool)
            start, low, high = (np.where(one, zeros + r, at - r) for at, r in ((x, bits.ones(x)) for x in (start, low, high)))
        return self.first[symbol] + low - start, self.first[symbol] + high - start


def repeated_windows(text: np.ndarray, symbols: int, ends: np.ndarray) -> np.ndarray:
    """Those of the windows (by the position of their last word) that also start earlier in ``text``."""
    index = FMIndex(text, symbols, WINDOW)
    low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(text), dtype=np.int64)
    for back in range(WINDOW):
        low, high = index.extend(text[ends - back], low, high)
        # A match that occurs once is the window itself.
        again = high - low > 1
        ends, low, high = ends[again], low[again], high[again]
    if not len(ends):
        return ends
    ranges, where = np.unique(low, return_inverse=True)
    # Equal windows have equal ranges, so the least position is taken once for each.
    till = np.zeros(len(ranges), dtype=np.int64)
    till[where] = high
    earliest = np.minimum.reduceat(np.append(index.suffixes, len(text)), np.stack([ranges, till], axis=1).ravel())[::2]
    return ends[earliest[where] < ends - WINDOW + 1]


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Repeated intervals (doc_id, start, n windows) among the segments of a shard."""
    group = group.drop_duplicates(["doc_id", "start"]).sort_values(["doc_id", "start"])
    size = group["words"].map(len).to_numpy()
    known, symbol = np.unique(np.concatenate(group["words"].to_list()), return_inverse=True)
    # Symbol 0 ends every segment, so that no window runs on into the next.
    at = np.cumsum(size + 1) - size - 1
    text = np.zeros(int(size.sum()) + len(group), dtype=np.int64)
    inside = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
    text[inside] = symbol + 1
    windows = size - WINDOW + 1
    own = np.repeat(np.arange(len(group)), windows)
    begins = np.repeat(at - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    found = np.sort(repeated_windows(text, len(known) + 1, begins + WINDOW - 1)) - WINDOW + 1
    # Consecutive windows of a segment make one interval.
    of = own[np.searchsorted(begins, found)]
    head = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(of) != 0)]))[:len(found)]
    return pd.DataFrame({"doc_id": group["doc_id"].to_numpy()[of[head]],
                         "start": group["start"].to_numpy()[of[head]] + found[head] - at[of[head]],
                         "n": np.diff(head, append=len(found))})


def common_anchors(texts: DataFrame, common: int) -> np.ndarray:
    """Sorted anchors with about ``common`` different segments or more, judged by a sample of the documents.

    The choice decides only how segments are compared, not what is found.
    """
    every = max(1, common // SEEN)
    sample = texts.where(F.pmod(F.xxhash64(F.lit("anchors"), "doc_id"), F.lit(every)) == 0)
    none = np.zeros(0, dtype=np.uint64)
    found = (sample.mapInPandas(lambda batches: _segments(batches, none), SEGMENT).select("anchor", "content").distinct()
             .groupBy("anchor").count().where(F.col("count") >= common // every).select("anchor").collect())
    return np.sort(np.array([r[0] for r in found], dtype=np.int64).view(np.uint64))


def repeated_common_windows(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, start, n = 1): windows with a common anchor that also start earlier."""
    windows = written(texts.mapInPandas(lambda batches: _common_windows(batches, common),
                                        "doc_id bigint, start int, anchor bigint, content bigint"), "common-windows")
    place = F.struct("doc_id", "start")
    firsts = (windows.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first < last").drop("last"))
    return windows.join(firsts, ["anchor", "content"]).where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("n"))


def repeated_intervals(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """(doc_id, start, n): runs of n windows, from word ``start`` on, that also start earlier.

    ``common`` is the number of different segments from which on an anchor's windows are compared singly.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", text_of().alias("text"))
    anchors = common_anchors(texts, common)
    cuts = texts.mapInPandas(lambda batches: _segments(batches, anchors), SEGMENT)
    anchor, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    place = F.struct("doc_id", "start")
    marked = (cuts.withColumn("several", F.min("content").over(anchor) != F.max("content").over(anchor))
              .withColumn("later", place > F.min(place).over(same))
              .where("later OR several OR again").select("doc_id", "start", "n", "anchor", "later"))
    marked = written(marked, "shared-segments")
    asked = (marked.where("NOT later").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set(F.struct("anchor", "start", "n")).alias("parts")))
    shards = marked.where("NOT later").count() // SEGMENTS_PER_SHARD + 1
    compared = (texts.join(asked, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "parts")
                .mapInPandas(_cut_out, "anchor bigint, doc_id bigint, start int, words array<bigint>")
                .groupBy(F.pmod(F.hash("anchor"), F.lit(shards)).alias("shard"))
                .applyInPandas(_compare, "doc_id bigint, start int, n int"))
    found = marked.where("later").select("doc_id", "start", "n").unionByName(compared)
    return found.unionByName(repeated_common_windows(texts, anchors)) if len(anchors) else found


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    A word goes if a window of ``WINDOW`` words around it also starts earlier: in a document
    with a smaller id or before it in its own.  The kept words are joined by single spaces.
    Null texts have no words; rows without an id keep theirs and count for no other, and rows
    that repeat an id and its text keep what one of them would.
    """
    intervals = (repeated_intervals(docs).groupBy(F.col("doc_id").alias("_id"))
                 .agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes")))

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text string")
    def without(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at, size in zip(texts, starts, sizes):
            words = _WORD.findall(text)
            kept = words
            if at is not None:
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, np.asarray(at) + size + WINDOW - 1, -1)
                kept = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
            rows.append((len(words), len(words) - len(kept), " ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    joined = docs.select("doc_id", text_of().alias("text")).join(intervals, F.col("doc_id") == F.col("_id"), "left")
    return joined.select("doc_id", without("text", "starts", "sizes").alias("r")).select("doc_id", "r.*")
