"""Exact deduplication through a minimal perfect hash over the digests of known texts.

Texts are equal when they agree after their white space is deleted; only their SHA-256 digests
travel.  The distinct digests are dealt into shards, and each shard gets a minimal perfect hash
(hash and displace, Belazzougui et al. 2009): n digests fill n slots without a gap, and a slot
holds the whole digest and the row that stays for it.  A lookup reads one slot and compares all
32 bytes, so a digest that was never indexed is recognised.

Rows of a shard are split by doc_id into parts of bounded size, and each part meets its own copy
of the shard's index: a text copied into a third of the corpus is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, text_of, written

KEYS_PER_SHARD = 1000
#: Bounds the table of shard sizes (1 MB) that every task receives; beyond it shards grow.
MAX_SHARDS = 1 << 16
#: Rows that one lookup task holds at once, and the least number of rows per indexed digest.
ROWS_PER_PART, ROWS_PER_KEY = 4000, 4

_INDEX = ("shards int, shard int, n_rows bigint, seeds array<int>, digests binary, keep_ids array<bigint>, "
          "sizes array<bigint>")
_FOUND = "doc_id bigint, digest binary, n_chars bigint, keep_id bigint, group_size bigint, member boolean"


def _digest() -> Column:
    return F.sha2(F.translate(text_of(), SPACES, ""), 256)


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_chars): digest of the text without white space, code points of the original."""
    return docs.select("doc_id", F.unhex(_digest()).alias("digest"),
                       F.length(text_of()).cast("bigint").alias("n_chars"))


def _words(values: pa.Array | bytes) -> np.ndarray:
    """Digests as rows of four unsigned 64-bit words."""
    joined = values if isinstance(values, bytes) else b"".join(values.to_pylist())
    return np.frombuffer(joined, dtype="<u8").reshape(-1, 4)


def _slot(words: np.ndarray, seed: np.ndarray, n: int) -> np.ndarray:
    """Slot of each digest under its bucket's seed; a negative seed names the slot itself."""
    h = (words[..., 1] ^ (seed.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * (words[..., 2] | np.uint64(1))
    return np.where(seed < 0, -seed - 1, ((h >> np.uint64(32)) % np.uint64(n)).astype(np.int64))


def perfect_hash(words: np.ndarray) -> np.ndarray:
    """Seeds of n/2 buckets that send n distinct digests to n different slots.

    Large buckets choose first; a bucket tries seeds until all its digests fall into free
    slots, and buckets of one digest are given the slots that remain.
    """
    n = len(words)
    seeds = np.zeros(n // 2 + 1, dtype=np.int64)
    bucket = (words[:, 0] % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first = np.searchsorted(bucket[order], np.arange(len(seeds) + 1))
    size = np.diff(first)
    free = np.ones(n, dtype=bool)
    for b in np.argsort(-size, kind="stable")[:np.count_nonzero(size > 1)]:
        own, start = words[order[first[b]:first[b + 1]]], 0
        while True:
            tries = np.arange(start, start + 32)
            slots = np.sort(_slot(own[None], tries[:, None], n), axis=1)
            fits = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
            if fits.any():
                seeds[b] = tries[fits.argmax()]
                free[slots[fits.argmax()]] = False
                break
            start += 32
    seeds[size == 1] = -1 - np.flatnonzero(free)
    return seeds


def _build(group: pa.Table) -> pa.Table:
    """One index row from the distinct digests of a shard."""
    words = _words(group["digest"])
    seeds = perfect_hash(words)
    slot = _slot(words, seeds[(words[:, 0] % np.uint64(len(seeds))).astype(np.int64)], len(words))
    at = pa.array(np.argsort(slot))
    return pa.table({
        "shards": group["shards"][:1], "shard": group["shard"][:1],
        "n_rows": [sum(group["group_size"].to_pylist())], "seeds": pa.array([seeds.astype(np.int32)]),
        "digests": [words[at.to_numpy()].tobytes()], "keep_ids": [group["keep_id"].take(at).to_pylist()],
        "sizes": [group["group_size"].take(at).to_pylist()],
    })


def build_index(rows: DataFrame) -> DataFrame:
    """Index the distinct digests of (doc_id, digest, n_chars) rows, one row for each shard.

    Of equal texts the row with the most code points stays, then the one with the smallest id; a
    row whose id is null stays only if no other can.
    """
    first = F.min(F.struct((-F.col("n_chars")).alias("c"), F.col("doc_id").isNull().alias("u"), "doc_id"))
    groups = written(rows.groupBy("digest").agg(first.alias("f"), F.count(F.lit(1)).alias("group_size"))
                     .select("digest", F.col("f.doc_id").alias("keep_id"), "group_size"), "digest-groups")
    shards = min(MAX_SHARDS, groups.count() // KEYS_PER_SHARD + 1)
    return written(groups.withColumns({"shards": F.lit(shards), "shard": _shard(shards)})
                   .groupBy("shard").applyInArrow(_build, _INDEX), "digest-index")


def _shard(shards: int):
    return F.pmod(F.hash("digest"), F.lit(shards)).cast("int")


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    """Read each row's slot and compare the digests; only the compared ones are members."""
    out = rows.select(["doc_id", "digest", "n_chars"])
    if not len(rows) or not len(index):
        nothing = pa.nulls(len(rows), pa.int64())
        return (out.append_column("keep_id", nothing).append_column("group_size", nothing)
                .append_column("member", pa.array(np.zeros(len(rows), dtype=bool))))
    words, known = _words(rows["digest"]), _words(index["digests"][0].as_py())
    seeds = index["seeds"].chunk(0).flatten().to_numpy().astype(np.int64)
    slot = _slot(words, seeds[(words[:, 0] % np.uint64(len(seeds))).astype(np.int64)], len(known))
    member = (known[slot] == words).all(axis=1)
    at = pa.array(slot, mask=~member)
    return (out.append_column("keep_id", index["keep_ids"].chunk(0).flatten().take(at))
            .append_column("group_size", index["sizes"].chunk(0).flatten().take(at))
            .append_column("member", pa.array(member)))


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Each (doc_id, digest, n_chars) row with keep_id, group_size and whether the index knows it."""
    known = index.select("shards").head()
    if known is None:
        return rows.select("*", F.lit(None).cast("bigint").alias("keep_id"),
                           F.lit(None).cast("bigint").alias("group_size"), F.lit(False).alias("member"))
    n_keys = F.size("keep_ids")
    parts = F.ceil(F.col("n_rows") / F.greatest(F.lit(ROWS_PER_PART), n_keys * ROWS_PER_KEY)).cast("int")
    layout = index.select("shard", parts.alias("parts"))
    left = (rows.withColumn("shard", _shard(known[0])).join(F.broadcast(layout), "shard", "left")
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "n_chars"), F.coalesce("parts", F.lit(1))).cast("int")))
    right = index.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInArrow(_look_up, _FOUND)


def deduplicate(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row for each row of ``docs``.

    ``history`` is an index of texts published before (see ``build_index``): rows it knows are
    repeats, point at the row that stayed then and are not kept.  All others are grouped among
    themselves through an index of their own.  Null counts as the empty text, and texts of
    white space alone are equal to it.  Rows that repeat the staying row's id and text are all
    marked kept; ``keep_rows`` leaves one of them.
    """
    rows = written(digests(docs), "digests")
    answer = ["doc_id", "keep_id", "group_size"]
    old = None
    if history is not None:
        found = written(look_up(rows, history), "known-digests")
        old = found.where("member").select(*answer, F.lit(False).alias("kept"), "digest")
        rows = found.where("NOT member").select("doc_id", "digest", "n_chars")
    found = look_up(rows, build_index(rows))
    new = found.select(*answer, F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    out = new if old is None else old.unionByName(new)
    return out.select(*answer, "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def keep_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that stay: exactly one for each distinct text."""
    kept = deduplicate(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_key"))
    same = F.col("_own").eqNullSafe(F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return (docs.withColumn("_own", _digest()).join(kept, same, "left_semi")
            .dropDuplicates(["_own", "doc_id"]).drop("_own"))
