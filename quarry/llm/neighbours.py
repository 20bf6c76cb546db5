"""Approximate nearest neighbours over balanced posting lists (after SPANN, Chen et al. 2021).

A bounded sample is split into balanced clusters; their centroids, at most ``MAX_LISTS``, go to
every task with a neighbour graph.  A beam search walks it from the nearest of its top layer, centroids
far from each other, as the graph alone does not lead from one group of vectors to the next.  Every vector is filed under its
nearest centroid and, if it lies near a boundary, under others almost as near.  A query reads
the lists whose centroids are at most a certain ratio farther than its nearest one; that ratio
is measured on the sample so that the wanted share of true neighbours is in reach.  Clustered
vectors so read few lists, while vectors without structure read many.

Largest inner products are found as nearest points: vectors get one more component that brings
all to the same length (Bachrach et al. 2014).

Neighbouring lists lie in one block, so that a query is sent to a block once for all the lists that it
reads there; large blocks are split into parts of bounded size.  The k nearest of the sample are found first.
In the lists only vectors at least as near count, which leaves few to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import written

#: Sampled vectors that fit the index, and centroids that every task holds.
SAMPLE, MAX_LISTS = 40_000, 8192
LIST_SIZE = 1000
#: Vectors that are compared in one place: a 64th of all, within these bounds.
LEAST_PART, LARGEST_PART = 4000, 1 << 16
#: Scores that a task holds at once (32 MB), and candidates that it compares exactly at once.
SCORES, EXACT = 1 << 22, 1 << 16
#: The top layer has a third of the centroids, and at least this many.
TOP = 1024


@dataclass
class ListIndex:
    """Centroids, their neighbour graph and top layer, the vectors' longest length and the ratio for pruning.

    ``block`` is the number of lists in a block, ``ids`` and ``sample`` are the vectors that fitted the index.
    """

    centroids: np.ndarray
    graph: np.ndarray
    top: np.ndarray
    longest: float
    ratio: float = 1.0
    filing_ratio: float = 1.02
    block: int = 1
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sample: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.float32))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes their length equal the longest."""
        rest = np.maximum(self.longest ** 2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)]).astype(np.float32)

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Queries scaled to the same length, without that component: order by distance is then
        order by inner product."""
        length = np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
        return np.column_stack([queries / np.maximum(length, 1e-300) * self.longest,
                                np.zeros(len(queries))]).astype(np.float32)

    def search(self, points: np.ndarray, ratio: float, beam: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each point the lists whose centroid's distance is at most ``ratio`` times the least.

        A beam of the nearest centroids found so far is expanded along the graph, for all
        points of a batch together.  If the farthest of the beam is within the ratio, the beam
        was too narrow and the point is searched again with a wider one.
        """
        n, todo = len(self.centroids), np.arange(len(points))
        beam = min(beam, n)
        while len(todo):
            best, distance = self._walk(points[todo], beam)
            limit = distance[:, :1] * ratio
            short = (distance[:, -1] <= limit[:, 0]) & (beam < n)
            for at in np.flatnonzero(~short):
                yield int(todo[at]), best[at][distance[at] <= limit[at]]
            todo, beam = todo[short], min(n, beam * 4)

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest centroids found for each point, nearest first, and their distances."""
        n = len(self.centroids)
        norms = (self.centroids ** 2).sum(axis=1)
        own = (points ** 2).sum(axis=1, keepdims=True)
        if beam * self.graph.shape[1] >= n:
            square = np.maximum(own + norms - 2 * points @ self.centroids.T, 0)
            best = np.argsort(square, axis=1, kind="stable")[:, :beam]
            return best, np.sqrt(np.take_along_axis(square, best, axis=1))
        rows = np.arange(len(points))[:, None]
        seen = np.zeros((len(points), n), dtype=bool)
        square = np.maximum(own + norms[self.top] - 2 * points @ self.centroids[self.top].T, 0)
        near = np.argpartition(square, beam - 1, axis=1)[:, :beam]
        best, square = self.top[near], np.take_along_axis(square, near, axis=1)
        seen[:, self.top] = True
        expanded = np.zeros(best.shape, dtype=bool)
        while not expanded.all():
            at = np.argmin(np.where(expanded, np.inf, square), axis=1)[:, None]
            expanded[rows, at] = True
            new = self.graph[np.take_along_axis(best, at, axis=1)[:, 0]]
            fresh = np.where(seen[rows, new], np.inf,
                             np.maximum(own + norms[new] - 2 * np.einsum("pd,pgd->pg", points, self.centroids[new]), 0))
            seen[rows, new] = True
            every = np.concatenate([square, fresh], axis=1)
            order = np.argsort(every, axis=1, kind="stable")[:, :beam]
            square = np.take_along_axis(every, order, axis=1)
            best = np.take_along_axis(np.concatenate([best, new], axis=1), order, axis=1)
            expanded = np.take_along_axis(np.concatenate([expanded, np.zeros(new.shape, dtype=bool)], axis=1), order, axis=1)
            expanded |= np.isinf(square)
        return best, np.sqrt(square)

    def file(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each lifted vector its lists: the nearest, and at a boundary up to three more."""
        for at, lists in self.search(points, self.filing_ratio, 16):
            yield at, lists[:4]


def _balanced_clusters(points: np.ndarray, lists: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of ``lists`` clusters of near-equal size: halves along the line between two means."""
    todo, centroids = [(points, lists)], []
    while todo:
        own, k = todo.pop()
        if k == 1 or len(own) < 2:
            centroids.append(own.mean(axis=0))
            continue
        means = own[rng.choice(len(own), 2, replace=False)]
        for _ in range(8):
            side = own @ (means[1] - means[0])
            order = np.argsort(side, kind="stable")
            cut = len(own) * (k // 2) // k
            means = np.stack([own[order[:cut]].mean(axis=0), own[order[cut:]].mean(axis=0)])
        todo += [(own[order[:cut]], k // 2), (own[order[cut:]], k - k // 2)]
    return np.stack(centroids).astype(np.float32)


def link(centroids: np.ndarray, longest: float) -> ListIndex:
    """An index of centroids: each linked to its 24 nearest, and a top layer chosen farthest first."""
    lists, norms = len(centroids), (centroids ** 2).sum(axis=1)
    degree = min(lists, 24)
    graph = np.concatenate([
        np.argpartition(norms - 2 * centroids[lo:lo + 512] @ centroids.T, degree - 1, axis=1)[:, :degree]
        for lo in range(0, lists, 512)])
    top, gap = [], np.full(lists, np.inf)
    while len(top) < min(lists, max(TOP, lists // 3)):
        top.append(int(np.argmax(gap)))
        gap = np.minimum(gap, ((centroids - centroids[top[-1]]) ** 2).sum(axis=1))
        gap[top[-1]] = -1
    return ListIndex(centroids, graph, np.array(top), longest)


def fit_index(vectors: DataFrame, k: int, recall: float = 0.97, seed: int = 7) -> ListIndex | None:
    """Fit centroids, graph and pruning ratio on at most about ``SAMPLE`` of the valid vectors.

    The ratio lets ``recall`` of the k nearest sampled vectors of 300 sampled queries be read.
    The sample's neighbours are farther than those among all rows, so the ratio errs on the safe side.
    Vectors near a boundary are filed more than once only if queries then read fewer rows in all.
    """
    n, longest = vectors.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))).head()
    if not n:
        return None
    chance = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = vectors.select("vec_id", "vector")
    taken = rows.where(chance < SAMPLE / n).toArrow()
    taken = (taken if len(taken) else rows.limit(1).toArrow()).sort_by("vec_id")
    ids, sample = taken["vec_id"].to_numpy(), _matrix(taken["vector"])
    lists = min(MAX_LISTS, max(1, n // LIST_SIZE), len(sample))
    rng = np.random.default_rng(seed)
    points = ListIndex(*[np.zeros((1, 1))] * 3, longest).lifted(sample)
    index = link(_balanced_clusters(points, lists, rng), longest)
    index.ids, index.sample = ids, sample
    index.block = max(1, part_size(n) * lists // n)
    if lists > 1:
        asked = rng.choice(len(sample), min(300, len(sample)), replace=False)
        distance = np.stack([np.linalg.norm(index.centroids - index.aimed(sample[q:q + 1]), axis=1) for q in asked])
        distance /= np.maximum(distance.min(axis=1, keepdims=True), 1e-30)
        near = [[i for i in np.argsort(-(sample @ sample[q]), kind="stable")[:k + 1] if i != q] for q in asked]
        several = [own for _, own in sorted(index.file(points), key=lambda x: x[0])]
        costs = []
        for filing, filed in ((index.filing_ratio, several), (1.0, [own[:1] for own in several])):
            needed = [d[filed[i]].min() for d, own in zip(distance, near) for i in own]
            ratio = float(np.quantile(needed, recall)) if needed else 1.0
            sizes = np.bincount(np.concatenate(filed), minlength=lists)
            costs.append((float(((distance <= ratio) @ sizes).mean()), ratio, filing))
        _, index.ratio, index.filing_ratio = min(costs)
    return index


def part_size(n: int) -> int:
    """How many of ``n`` vectors are compared in one place."""
    return min(LARGEST_PART, max(LEAST_PART, n // 64))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length, without nulls, as rows of a matrix."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return flat.reshape(len(vectors), -1)


def valid_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector): vectors with only finite components, not all zero, of the commonest length."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad
                        & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.col("embedding").alias("vector")))
    length = good.groupBy(F.size("vector").alias("s")).count().orderBy(F.desc("count"), "s").head()
    return good.where(F.size("vector") == (length[0] if length else 0))


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those copies of a vector that have ``most`` others with smaller ids."""
    _, same = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}")[:, 0], return_inverse=True)
    order = np.lexsort((ids, same))
    return np.sort(order[_places(same[order]) < most])


def _places(groups: np.ndarray) -> np.ndarray:
    """The place of each row (from 0) within its run of equal values."""
    begins = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])[:len(groups)]
    return np.arange(len(groups)) - np.repeat(begins, np.diff(np.r_[begins, len(groups)]))


def _near(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
          least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's row, vec_id, score) of stored vectors that may be among a query's k nearest, all k included.

    With ``least`` only scores that reach it count.  All vectors are in double precision.
    """
    found = []
    slack = 1e-12 * np.sqrt((vectors ** 2).sum(axis=1).max(initial=0))
    step = max(1, SCORES // max(1, len(ids)))
    for lo in range(0, len(queries), step):
        own = queries[lo:lo + step]
        score = own @ vectors.T
        if least is not None:
            bound = least[lo:lo + step]
        else:  # One more than k, as the query itself may be stored.
            bound = np.partition(score, -k - 1, axis=1)[:, -k - 1] if len(ids) > k else np.full(len(own), -np.inf)
        # What rounding cannot tell from the bound is kept, and compared exactly.
        at, row = np.nonzero(score >= (bound - slack * np.linalg.norm(own, axis=1))[:, None])
        other = ids[row] != query_ids[lo + at]
        at, row = at[other], row[other]
        exact = [(vectors[row[i:i + EXACT]] * own[at[i:i + EXACT]]).sum(axis=1) for i in range(0, len(at), EXACT)]
        found.append((at + lo, ids[row], np.concatenate([np.zeros(0), *exact])))
    return tuple(map(np.concatenate, zip(*found)))


def _best(at: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query, each vector once, ties to the smaller id."""
    order = np.lexsort((ids, -score, at))
    at, ids, score = at[order], ids[order], score[order]
    new = np.r_[True, (at[1:] != at[:-1]) | (ids[1:] != ids[:-1])][:len(at)]
    at, ids, score = at[new], ids[new], score[new]
    top = _places(at) < k
    return at[top], ids[top], score[top]


def _scan(k: int):
    """The k best vectors in one part of a block for each query that reads lists there."""
    def scan(stored: pa.Table, asking: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        query_ids = asking["query_id"].to_numpy()
        if len(stored) and len(asking):
            queries, least = _matrix(asking["vector"]).astype(np.float64), asking["least"].to_numpy()
            reads = asking["lists"].combine_chunks()
            reader, read = np.repeat(np.arange(len(reads)), reads.value_lengths().to_numpy()), reads.flatten().to_numpy()
            ids, vectors, lists = stored["vec_id"].to_numpy(), _matrix(stored["vector"]), stored["list"].to_numpy()
            for own in np.unique(lists):
                rows, asks = np.flatnonzero(lists == own), reader[read == own]
                if len(asks):
                    rows = rows[_first_copies(ids[rows], vectors[rows], k + 1)]
                    at, near, score = _near(ids[rows], vectors[rows].astype(np.float64), query_ids[asks], queries[asks], k, least[asks])
                    found.append(_best(asks[at], near, score, k))
        at, near, score = _best(*map(np.concatenate, zip(*found)), k)
        return pa.table({"query_id": query_ids[at], "vec_id": near, "score": score})
    return scan


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest found rows by largest inner product.

    ``table`` has vec_id and embedding, ``queries`` the same columns; a row is no neighbour of
    the query with its own id.  Vectors that are null, zero, not finite or of an uncommon length
    take no part; equal scores go to the smaller id.  Repeated rows count once.
    """
    stored = written(valid_vectors(table).dropDuplicates(["vec_id"]), "vectors")
    asked = valid_vectors(queries).dropDuplicates(["vec_id"])
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    index = fit_index(stored, k, recall)
    if index is None:
        return table.sparkSession.createDataFrame([], empty)
    shared = table.sparkSession.sparkContext.broadcast(index)

    def in_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        kept = _first_copies(own.ids, own.sample, k + 1)
        ids, vectors = own.ids[kept], own.sample[kept].astype(np.float64)
        for batch in batches:
            if len(batch):
                vector = np.stack(batch["vector"].to_numpy()).astype(np.float64)
                at, near, score = _best(*_near(ids, vectors, batch["vec_id"].to_numpy(), vector, k), k)
                cuts = np.searchsorted(at, np.arange(1, len(batch)))
                scores = np.split(score, cuts)
                yield pd.DataFrame({"query_id": batch["vec_id"], "vector": batch["vector"], "ids": np.split(near, cuts), "scores": scores,
                                    "least": [s[-1] if len(s) == k else -np.inf for s in scores]})

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.iloc[lo:lo + 1000]
                at, lists = zip(*own.file(own.lifted(np.stack(part["vector"].to_numpy()))))
                rows, lists = part.iloc[np.repeat(at, [len(i) for i in lists])], np.concatenate(lists)
                yield rows.assign(list=lists, block=lists // own.block)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for batch in batches:
            for lo in range(0, len(batch), 100):
                part = batch.iloc[lo:lo + 100]
                at, lists, blocks = [], [], []
                for row, found in own.search(own.aimed(np.stack(part["vector"].to_numpy())), own.ratio, 64):
                    found = np.sort(found)
                    cuts = np.flatnonzero(np.diff(found // own.block)) + 1
                    lists += np.split(found, cuts)
                    blocks.append(found[np.r_[0, cuts]] // own.block)
                    at.append(np.full(len(cuts) + 1, row))
                yield part.iloc[np.concatenate(at)].assign(lists=lists, block=np.concatenate(blocks))

    filed = written(stored.mapInPandas(file, "vec_id bigint, vector array<float>, list int, block int"), "posting-lists")
    asked = written(asked.mapInPandas(in_sample, "query_id bigint, vector array<float>, ids array<bigint>, scores array<double>, "
                                                 "least double"), "queries")
    size = part_size(filed.count())
    parts = F.broadcast(filed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts")))
    left = (filed.join(parts, "block")
            .select("block", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), "vec_id", "vector", "list"))
    right = (asked.select("query_id", "vector", "least")
             .mapInPandas(ask, "query_id bigint, vector array<float>, least double, lists array<int>, block int").join(parts, "block")
             .select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "query_id", "vector", "least", "lists"))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        _scan(k), "query_id bigint, vec_id bigint, score double")
    sampled = asked.select("query_id", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score"))))
    # Dealt out by query once, for both steps that follow.
    every = found.union(sampled).repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
