"""Near-duplicate groups by SimHash with pigeonring filtering.

Every text gets a 64-bit fingerprint (Charikar 2002), and texts whose fingerprints differ in at
most three bits are linked.  Candidates follow the pigeonring principle (Qin and Xiao 2018): with
four 16-bit segments in a ring and three differing bits, some segment starts a chain whose
first l segments differ in at most 3l/4 bits together, so in 0, 1, 2 and 3 bits.  The chain's
first two segments are the join key: a fingerprint stands at its own key and visits those
where one set bit of the second segment is cleared.  What meets there passes the chain of three
and then the full distance check.

Only distinct fingerprints are compared.  Those that meet at a key are linked by a spanning
forest instead of by all their pairs, so the links grow with the fingerprints, not with the
square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, text_of, written

_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_SPACE = str.maketrans(SPACES, " " * len(SPACES))
SEGMENTS, SEGMENT_BITS = 4, 16


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased (A to Z) text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 values.  A text shorter than
    a shingle counts as one shingle; a text without words has fingerprint 0.
    """
    tokens = text.translate(_UPPER).translate(_SPACE).split(" ")
    tokens = [t for t in tokens if t]
    if not tokens:
        return 0
    shingles = map(" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[lo:lo + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, print): the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words, seed) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", of(text_of()).alias("print"))


def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The keys of each (node, print): for each start of a chain its own and those it visits."""
    for batch in batches:
        for lo in range(0, len(batch), 20_000):
            part = batch.iloc[lo:lo + 20_000]
            prints, at = part["print"].to_numpy(np.int64).view(np.uint64), np.arange(len(part))
            keys, rows = [], []
            for start in range(SEGMENTS):
                first, second = ((prints >> np.uint64(SEGMENT_BITS * (s % SEGMENTS))) & np.uint64(0xFFFF)
                                 for s in (start, start + 1))
                for bit in (0, *(1 << b for b in range(SEGMENT_BITS))):
                    own = (second & np.uint64(bit)) == bit
                    keys.append((np.uint64(start << 32) | first << np.uint64(16) | second ^ np.uint64(bit))[own])
                    rows.append(at[own])
            rows = np.concatenate(rows)
            yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "node": part["node"].to_numpy()[rows],
                                "print": part["print"].to_numpy()[rows]})


def _close(a: np.ndarray, b: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Whether fingerprints that share a key pass the chain of three segments and the full check."""
    differ = a ^ b
    turn = (start * SEGMENT_BITS).astype(np.uint64)
    ring = (differ >> turn) | np.where(turn > 0, differ << ((np.uint64(64) - turn) & np.uint64(63)), np.uint64(0))
    chain = np.bitwise_count(ring & np.uint64((1 << 3 * SEGMENT_BITS) - 1)) <= 3 * distance // SEGMENTS
    return chain & (np.bitwise_count(differ) <= distance)


def forest(key: np.ndarray, node: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each key, the same nodes as all close pairs do.

    ``key`` is sorted.  Rows are compared with those 1, 2, 3 ... places on; a close pair whose
    rows are connected already adds no link, so a key with n rows gives less than n.
    """
    label = np.arange(len(key))
    left, right = [], []
    rows = np.flatnonzero(key[1:] == key[:-1])
    step = 1
    start = key >> 32
    while len(rows):
        other = rows + step
        apart = label[rows] != label[other]
        a, b = rows[apart], other[apart]
        close = _close(prints[a], prints[b], start[a], distance)
        for i, j in zip(a[close].tolist(), b[close].tolist()):
            while label[i] != i:
                i = label[i]
            while label[j] != j:
                j = label[j]
            if i != j:
                label[max(i, j)] = min(i, j)
                left.append(i)
                right.append(j)
        if close.any():
            while (label != label[label]).any():
                label = label[label]
        step += 1
        rows = rows[rows + step < len(key)]
        rows = rows[key[rows] == key[rows + step]]
    return node[np.array(left, dtype=np.int64)], node[np.array(right, dtype=np.int64)]


def links(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b) links whose components equal those of all (node, print) rows within ``distance`` bits."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def found(rows: pd.DataFrame) -> pd.DataFrame:
            a, b = forest(rows["key"].to_numpy(), rows["node"].to_numpy(),
                          rows["print"].to_numpy(np.int64).view(np.uint64), distance)
            return pd.DataFrame({"a": a, "b": b})

        for batch in batches:
            # Rows come sorted; the last key may go on in the next batch.
            whole = int(np.searchsorted(batch["key"].to_numpy(), batch["key"].iloc[-1])) if len(batch) else 0
            if whole:
                yield found(pd.concat([*held, batch.iloc[:whole]], ignore_index=True))
                held = []
            held.append(batch.iloc[whole:])
        if held:
            yield found(pd.concat(held, ignore_index=True))

    return (nodes.mapInPandas(keys_of, "key bigint, node bigint, print bigint")
            .repartition("key").sortWithinPartitions("key", "print")
            .mapInPandas(link, "a bigint, b bigint"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an (a, b) edge; a component is named by its smallest node.

    Alternating large-star and small-star steps (Kiveris et al. 2014) until no edge moves; each
    round is written to the shared checkpoint folder.  Only linked nodes take part.
    """

    def star(e: DataFrame, large: bool) -> DataFrame:
        both = e if not large else e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a")
        if large:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = least.where("m < a").select("a", F.col("m").alias("b"))
        return moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own)

    def tidy(e: DataFrame) -> DataFrame:
        return e.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head())

    now = written(tidy(edges), "component-edges")
    before, seen = None, state(now)
    while seen != before:
        now = written(tidy(star(tidy(star(now, True)), False)), "component-edges")
        before, seen = seen, state(now)
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, the row's own included.  Null and
    empty texts have fingerprint zero and are linked like any other.  Rows without an id link
    nothing: they take the component of their fingerprint, or null if no other row has it.
    ``distance`` may be at most 3, which the chains are built for.
    """
    if not 0 <= distance < SEGMENTS:
        raise ValueError("distance must be 0 to 3")
    rows = written(fingerprints(docs, words, seed), "fingerprints")
    nodes = written(rows.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = written(components(links(nodes.where("node IS NOT NULL"), distance)), "components")
    named = written(nodes.join(groups, "node", "left")
                    .select("print", F.coalesce("component", "node").alias("component_id")), "named-fingerprints")
    return rows.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                                            "component_id")


def keep_first(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: the smallest doc_id of each
    group stays.  Rows without an id stay; of rows that repeat a staying id one stays."""
    first = (near_duplicates(docs, words, distance).where("doc_id = component_id")
             .select(F.col("doc_id").alias("_id")))
    known = docs.where("doc_id IS NOT NULL")
    return (known.join(first, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))
