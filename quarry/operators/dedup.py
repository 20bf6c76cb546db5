"""Near-duplicate detection (MinHash LSH, Broder 1997) and duplicate clusters (connected components).

Documents with the same shingle set are first collapsed to one representative, so a text
copied many times never enters a join more than once.  For near-duplicate pairs, representatives are
signed with ``rows * bands`` min-hashes of their shingle hashes, grouped by band, and every
candidate pair is confirmed with the exact Jaccard of the shingle sets; false candidates are
dropped, so precision is exact and recall is governed by the banding.  Clusters and
:func:`all_near_duplicates` may miss nothing and use the exact join of :mod:`quarry.operators.similarity`.

Components are labelled by iterated min-label propagation over an edge list that links each
copy to its representative and each confirmed pair; every round is checkpointed to the
shared checkpoint folder, and a run that has not converged within the limit fails.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators.similarity import TOLD, pairs_by_key, similar_set_links, similar_sets
from quarry.operators.text import normalized, text_key
from quarry.session import stored


def shingles(docs: DataFrame, n: int = 5) -> DataFrame:
    """(doc_id, shingles): distinct word n-grams of lower-cased normalized text; short texts left out."""
    d = normalized(docs).select("doc_id", T.words(F.lower("text")).alias("_w"))
    return (d.where(F.size("_w") >= n)
            .select("doc_id", F.array_distinct(T.ngrams(F.col("_w"), n)).alias("shingles")))


def _hash_family(count: int, seed: int = 20_240_601) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` re-hash functions, fixed for reproducible signatures."""
    rng = np.random.default_rng(seed)
    mult = rng.integers(0, 2**64, size=count, dtype=np.uint64, endpoint=False) | np.uint64(1)
    add = rng.integers(0, 2**64, size=count, dtype=np.uint64, endpoint=False)
    return mult, add


def minhash_signature(count: int, chunk: int = 32):
    """Pandas UDF: ``count`` min-hash values of an array of 64-bit shingle hashes.

    Each value is the minimum over the shingles of ``mult * h + add`` (mod 2^64) followed by an
    xor-shift, a bijection of the 64-bit hashes.  The work for a document is a vectorized
    (values x shingles) product, done ``chunk`` values at a time to bound memory for long texts.
    """
    mult, add = _hash_family(count)
    shift = np.uint64(31)
    empty = np.full(count, np.iinfo(np.int64).max, dtype=np.int64)

    @F.pandas_udf("array<bigint>")
    def signature(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            x = np.asarray(h, dtype=np.int64).view(np.uint64)
            if x.size == 0:
                out.append(empty)
                continue
            sig = np.empty(count, dtype=np.uint64)
            for lo in range(0, count, chunk):
                m = x[None, :] * mult[lo:lo + chunk, None] + add[lo:lo + chunk, None]
                m ^= m >> shift
                sig[lo:lo + chunk] = m.min(axis=1)
            out.append(sig.view(np.int64))
        return pd.Series(out)
    return signature


def _jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(docs: DataFrame, n: int = 5, threshold: float = 0.8,
                         bands: int = 32, rows: int = 5) -> DataFrame:
    """Pairs doc_a < doc_b whose shingle sets have exact Jaccard >= ``threshold``.

    With 32 bands of 5 rows a pair at Jaccard 0.8 is a candidate with probability
    1 - (1 - 0.8^5)^32 > 0.99999, and at 0.9 with probability above 1 - 1e-12.
    """
    sh = _keyed_shingles(docs, n)
    members = _members(sh, "_set").withColumnRenamed("src", "rep").withColumnRenamed("dst", "doc_id")
    reps = sh.join(members.where(F.col("rep") == F.col("doc_id")).select("doc_id"), "doc_id", "left_semi") \
        .select("doc_id", "shingles")
    return _expanded(_confirmed_pairs(reps, threshold, bands, rows), members)


def _expanded(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """All pairs of documents from the (a, b, jaccard) pairs of sets and the (rep, doc_id) members of each set."""
    within = (pairs_by_key(members, "rep", "doc_id")
              .select(F.least("a.doc_id", "b.doc_id").alias("doc_a"), F.greatest("a.doc_id", "b.doc_id").alias("doc_b"),
                      F.lit(1.0).alias("jaccard")))
    across = (pairs.join(members.withColumnRenamed("rep", "a").withColumnRenamed("doc_id", "da"), "a")
              .join(members.withColumnRenamed("rep", "b").withColumnRenamed("doc_id", "db"), "b")
              .select(F.least("da", "db").alias("doc_a"), F.greatest("da", "db").alias("doc_b"), "jaccard"))
    return within.unionByName(across)


def _representatives(keyed: DataFrame, members: DataFrame) -> DataFrame:
    """(doc_id, members): the hashed shingles of the first document with each shingle set.

    The sets are the bulk of the data, so they are not written again where the later documents are few enough to
    be left out while reading.
    """
    later = (members.groupBy(F.col("dst").alias("doc_id")).agg(F.bool_and(F.col("src") != F.col("dst")).alias("_later"))
             .where("_later").select("doc_id").transform(stored))
    rows = keyed.where(F.col("doc_id").isNotNull()).select("doc_id", "members")
    if later.count() > TOLD:
        return rows.join(later, "doc_id", "left_anti").transform(stored)
    return rows.join(F.broadcast(later), "doc_id", "left_anti")


def duplicate_edges(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Edges (src, dst) whose components equal the near-duplicate graph's, without all-pairs blow-up.

    Identical texts and identical shingle sets become stars around their smallest doc_id;
    representatives of different sets are linked by the exact similarity join.
    """
    d = docs.where(F.col("text").isNotNull() & (F.col("text") != ""))
    exact_edges = _members(d.select("doc_id", text_key("text").alias("_k")), "_k") \
        .where(F.col("src") != F.col("dst"))
    sh = _keyed_shingles(d, n, hashed=True)
    members = _members(sh, "_set").transform(stored)
    set_edges = members.where(F.col("src") != F.col("dst"))
    near = similar_set_links(_representatives(sh, members), threshold, connected_components)
    return exact_edges.unionByName(set_edges).unionByName(near.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def all_near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(doc_a, doc_b, jaccard) for all pairs doc_a < doc_b that reach ``threshold``, copies included, and the
    (doc_id, rep, members) shingle sets that they were found in: ``rep`` is the first document with the same set."""
    sh = _keyed_shingles(docs, n, hashed=True)
    members = _members(sh, "_set").transform(stored)
    sets = _representatives(sh, members)
    copies = members.select(F.col("src").alias("rep"), F.col("dst").alias("doc_id"))
    return _expanded(similar_sets(sets, threshold), copies), copies.join(sets.withColumnRenamed("doc_id", "rep"), "rep")


def _keyed_shingles(docs: DataFrame, n: int, hashed: bool = False) -> DataFrame:
    """(doc_id, shingles, _set) with a digest of the shingle set, checkpointed once.

    With ``hashed`` there are ``members``, the shingles' 64-bit hashes, in place of the shingles, which
    repeat each word ``n`` times and are then never put together.

    Grouping, representative selection and signing each read these rows; the checkpoint in
    the shared folder keeps normalization and shingling to one pass over the corpus.
    """
    if not hashed:
        return (shingles(docs, n)
                .select("doc_id", "shingles", F.sha2(F.array_join(F.array_sort("shingles"), "\u0001"), 256).alias("_set")).transform(stored))
    w = F.col("_w")
    members = F.transform(F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.xxhash64(F.slice(w, i, n)))
    rows = (normalized(docs).select("doc_id", T.words(F.lower("text")).alias("_w"))
            .select("doc_id", F.when(F.size(w) >= n, F.array_distinct(members)).alias("members")))
    digest = F.sha2(F.array_join(F.array_sort("members").cast("array<string>"), ","), 256)
    # Short texts are left out while reading: Spark would move the filter before the words, and normalize each text twice.
    return rows.select("doc_id", "members", digest.alias("_set")).transform(stored).where(F.col("members").isNotNull())


def _members(rows: DataFrame, key: str) -> DataFrame:
    """(src, dst): every row's doc_id (dst) beside the smallest doc_id sharing its ``key`` (src).

    The smallest id is a grouped minimum (combined map-side) joined back to the rows, so a
    group as large as a third of the corpus is never gathered into one array or one task.  The
    minima are checkpointed: adaptive execution splits a hot key only where both sides of the
    join are plain shuffles, not where one is an aggregate by the same key.
    """
    rep = rows.groupBy(key).agg(F.min("doc_id").alias("src")).transform(stored)
    return rows.select(key, "doc_id").join(rep, key).select("src", F.col("doc_id").alias("dst"))


def _confirmed_pairs(reps: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """(a, b, jaccard) for representatives a < b sharing a band and passing the exact check."""
    hashes = F.transform("shingles", lambda s: F.xxhash64(s))
    sig = reps.select("doc_id", minhash_signature(bands * rows)(hashes).alias("_mh"))
    banded = sig.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.xxhash64(j, F.slice("_mh", j * rows + 1, rows)))).alias("_band")).distinct()
    cand = (pairs_by_key(banded.transform(stored), "_band", "doc_id")
            .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct())
    s = reps.select("doc_id", "shingles")
    return (cand.join(s.withColumnRenamed("doc_id", "a").withColumnRenamed("shingles", "sa"), "a")
            .join(s.withColumnRenamed("doc_id", "b").withColumnRenamed("shingles", "sb"), "b")
            .select("a", "b", _jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
            .where(F.col("jaccard") >= threshold))


class NotConverged(RuntimeError):
    """Label propagation did not settle within its round limit."""


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, label) for every node on an edge; label = smallest node id of its component.

    Each round every node takes the smallest label among itself and its neighbours, and each
    edge's endpoints are then re-pointed at their labels (pointer jumping), which shortens
    long chains quickly.  Rounds are checkpointed so lineage stays short.
    """
    spark = edges.sparkSession
    e = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct().transform(stored)
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).transform(stored)
    for _ in range(max_rounds):
        both = e.select(F.col("src").alias("a"), F.col("dst").alias("b")).union(
            e.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        # smallest label among neighbours
        offer = (both.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy("a").agg(F.min("label").alias("offer")))
        new = (labels.join(offer.withColumnRenamed("a", "node"), "node", "left")
               .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        # pointer jumping: a node adopts its label's label
        jumped = (new.alias("n").join(new.alias("l"), F.col("n.label") == F.col("l.node"), "left")
                  .select(F.col("n.node").alias("node"),
                          F.least(F.col("n.label"), F.coalesce(F.col("l.label"), F.col("n.label"))).alias("label")))
        jumped = jumped.transform(stored)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
    raise NotConverged(f"connected components not settled after {max_rounds} rounds")


def duplicate_clusters(docs: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Documents in components of two or more, labelled by the component's smallest doc_id."""
    comp = connected_components(duplicate_edges(docs), max_rounds)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "label")
            .select(F.col("node").alias("doc_id"), F.col("label").alias("cluster_id"), "cluster_size"))


def duplicate_share_by_source(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per source: documents with text, those in clusters, and the redundant ones (not their
    cluster's first).  A source whose texts are all null or empty has a row with zeros."""
    j = docs.select("doc_id", "source", "text").join(clusters, "doc_id", "left")
    n = F.count(F.nullif("text", F.lit("")))
    return j.groupBy("source").agg(
        n.alias("n_docs"), F.count_if(F.col("cluster_id").isNotNull()).alias("n_in_clusters"),
        F.count_if(F.col("cluster_id").isNotNull() & (F.col("cluster_id") != F.col("doc_id"))).alias("n_redundant")
    ).select("source", "n_docs", "n_in_clusters", "n_redundant",
             F.when(F.col("n_docs") > 0, F.col("n_redundant") / F.col("n_docs")).alias("redundant_share"))
