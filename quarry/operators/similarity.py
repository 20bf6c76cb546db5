"""Exact self-join of sets by Jaccard similarity: every pair at or above the threshold, no chance involved.

Prefix filtering (Chaudhuri et al. 2006): all sets order their members alike, rare ones first, and
two similar sets then share one among the first few of each.  Only these prefixes are joined.
Any common order gives the same pairs; this one keeps the most frequent members, as counted in a
sample, out of the prefixes.  Of the places where a pair meets, the ones that its sizes and
positions rule out are skipped (Xiao et al. 2008), and so are those right after another.
What remains is confirmed with the whole sets.

Rows that meet under a frequent key are cut into blocks, and every two blocks are compared
under a key of their own, so that one large group is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.text import bounded_broadcast
from quarry.session import stored

#: Rows of one key that are compared in one place.
BLOCK = 1000
#: One set in so many is counted to find frequent members, of which at most so many are told to every task (16 MB).
SAMPLED, FREQUENT = 16, 1 << 20
#: Ids that are told to every task at most, to find their sets without moving the others.
TOLD = 2_000_000


def pairs_by_key(rows: DataFrame, key: str, by: str, block: int = BLOCK) -> DataFrame:
    """(key, a, b): every two rows that share ``key``, once, as structs.

    ``by`` tells the rows of a key apart.  A key with more than ``block`` rows is cut into blocks.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block)
    dealt = rows.join(counts, key).select(key, F.struct(*rows.columns).alias("row"), blocks.alias("_blocks"),
                                          F.pmod(F.xxhash64(by), blocks).alias("_own"))
    a = dealt.select(key, F.col("row").alias("a"), F.col("_own").alias("_i"),
                     F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_j"))
    b = dealt.select(key, F.col("row").alias("b"), F.col("_own").alias("_j"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), "_own")).alias("_i"))
    return (a.join(b, [key, "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col(f"a.{by}") < F.col(f"b.{by}")))
            .select(key, "a", "b"))


def frequent_members(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Members that a sample of the sets shares most often, sorted, and their counts there."""
    sample = sets.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select(F.explode("members").alias("member"))
    top = (sample.groupBy("member").count().where("count > 1").orderBy(F.desc("count"), "member").limit(FREQUENT).toPandas()
           .sort_values("member"))
    return top["member"].to_numpy(np.int64), top["count"].to_numpy(np.int64)


def prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """(member, doc_id, size, at, before): the first members of each set in the common order.

    ``at`` is a member's place and ``before`` the member that precedes it.
    """
    known, counts = frequent_members(sets)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, members in zip(batch["doc_id"], batch["members"]):
                n = len(members)
                often = np.zeros(n, dtype=np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, members), len(known) - 1)
                    often = np.where(known[at] == members, counts[at], 0)
                first = members[np.lexsort((members, often))][:n - math.ceil(threshold * n - 1e-9) + 1]
                found.append((first, np.full(len(first), doc_id), np.full(len(first), n), np.arange(len(first)),
                              np.concatenate([first[:1], first[:-1]])))
            if found:
                yield pd.DataFrame(dict(zip(("member", "doc_id", "size", "at", "before"), map(np.concatenate, zip(*found)))))

    return (sets.where(F.size("members") > 0).select("doc_id", "members")
            .mapInPandas(rows, "member bigint, doc_id bigint, size int, at int, before bigint"))


def _sizes_allow(a: str, b: str, threshold: float) -> Column:
    """Whether sets of these sizes can reach the threshold."""
    return F.least(a, b) >= threshold * F.greatest(a, b) - 1e-9


def _may_be_similar(threshold: float) -> Column:
    """Whether rows a and b, whose first common member this could be, can reach the threshold."""
    sizes = F.col("a.size") + F.col("b.size")
    overlap = F.ceil(threshold / (1 + threshold) * sizes - 1e-9)
    meets_anew = (F.col("a.at") == 0) | (F.col("b.at") == 0) | (F.col("a.before") != F.col("b.before"))
    return (_sizes_allow("a.size", "b.size", threshold)
            & (F.col("a.at") + F.col("b.at") <= sizes - 2 * overlap) & meets_anew)


def _confirmed(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    return with_jaccard(candidates, sets).where(F.col("jaccard") >= threshold)


def with_jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b, any others) with the exact Jaccard similarity of their sets.

    Only the sets of some pair are moved, as most sets are in none.
    """
    pairs = pairs.transform(stored)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = sets.join(bounded_broadcast(paired, TOLD), "doc_id", "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("members").alias(f"_{side}")), side)
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.withColumn("jaccard", both / (F.size("_a") + F.size("_b") - both)).drop("_a", "_b")


def _candidates(met: DataFrame) -> DataFrame:
    return met.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b, jaccard): all pairs a < b of the (doc_id, members array<bigint>) sets that reach ``threshold``.

    ``members`` are distinct, as hashes of 64 bits; empty sets are in no pair.
    """
    met = pairs_by_key(prefixes(sets, threshold).transform(stored), "member", "doc_id").where(_may_be_similar(threshold))
    return _confirmed(_candidates(met), sets, threshold)


def similar_set_links(sets: DataFrame, threshold: float, components) -> DataFrame:
    """(a, b) links whose components equal those of all pairs from :func:`similar_sets`.

    Each set is first compared with the smallest id at each of its keys only.  ``components`` turns
    the (src, dst) links found into (node, label) rows, and then only pairs between different components
    are sought: a group of a million near copies costs about as much as its members, not as its pairs.
    """
    rows = prefixes(sets, threshold).transform(stored)
    leaders = (rows.groupBy("member").agg(F.min("doc_id").alias("a"), F.min_by("size", "doc_id").alias("a_size"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").drop("n"))
    shared = rows.join(leaders.transform(stored), "member").transform(stored)
    with_leader = (shared.where((F.col("doc_id") > F.col("a")) & _sizes_allow("size", "a_size", threshold))
                   .select("a", F.col("doc_id").alias("b")).distinct())
    near = _confirmed(with_leader, sets, threshold).select("a", "b").transform(stored)
    groups = components(near.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    apart = (shared.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select(*rows.columns, F.coalesce("label", "doc_id").alias("label")).transform(stored))
    mixed = apart.groupBy("member").agg(F.min("label").alias("l"), F.max("label").alias("m")).where("l < m").select("member")
    met = pairs_by_key(apart.join(mixed, "member", "left_semi"), "member", "doc_id")
    between = met.where((F.col("a.label") != F.col("b.label")) & _may_be_similar(threshold))
    return near.unionByName(_confirmed(_candidates(between), sets, threshold).select("a", "b"))
