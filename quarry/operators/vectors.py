"""Embedding operators over ``(vec_id, doc_id, model, label, embedding array<float>)``.

Validation and normalization are array expressions.  Exact search against a small probe set
runs as a map-side top-k: every task scores its own vectors against the probe matrix with
NumPy and keeps only its local best ``k`` per probe, so no probe-vector pair table is built.
Approximate search reads a stored inverted file: vectors are written once by k-means cell, and
probes read and score only the cells nearest to them.  The near-duplicate self-join meets in boxes of a
few projections, which miss no pair, and confirms candidates with the exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import work_dir

DIM = 64
#: Probes that pass over the vectors together, and probes scored at a time within a task.
PROBE_BLOCK, PROBES_AT_ONCE = 10_000, 500


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def _norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _safe_scale(x: Column, norm: Column) -> Column:
    """x / norm as float, never null: Catalyst may evaluate it on rows a filter later removes."""
    return F.coalesce(F.try_divide(x, norm), F.lit(0.0)).cast("float")


def vector_problem(emb: Column, dim: int = DIM) -> Column:
    """Why a vector is unusable (null, wrong_length, non_finite, zero), or null when it is good."""
    finite = F.forall(emb, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.when(emb.isNull(), "null")
            .when(F.size(emb) != dim, "wrong_length")
            .when(~finite, "non_finite")
            .when(_norm(emb) == 0, "zero"))


def validate_vectors(vectors: DataFrame, dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """(good vectors with norm and unit embedding, bad vectors with their reason)."""
    v = vectors.withColumn("reason", vector_problem(F.col("embedding"), dim))
    # The projection is well-formed for bad rows too: predicates that Catalyst pushes below the
    # validity filter (model scoring, for one) then never see a null or short array.
    good = v.withColumn("norm", _norm(F.col("embedding")))
    good = good.where(F.col("reason").isNull()).select("vec_id", "doc_id", "model", "label", "norm",
                       F.when(F.col("reason").isNull(), F.transform("embedding", lambda x: _safe_scale(x, F.col("norm"))))
                       .otherwise(F.array_repeat(F.lit(0.0).cast("float"), dim)).alias("embedding"))
    bad = v.where(F.col("reason").isNotNull()).select("vec_id", "doc_id", "model", "label", "reason")
    return good, bad


_FILED = "vec_id bigint, embedding array<float>, cell int"
TOPK_SCHEMA = T.StructType([T.StructField("probe_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                            T.StructField("cosine", T.DoubleType())])


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms == 0, 1, norms)


def _local_top(probes: list, k: int, guests: dict[int, np.ndarray] | None = None):
    """For mapInPandas: the best ``k`` vectors of a partition for each of a block of probes.

    ``guests`` names the probes (by position) that the vectors of each cell are compared with.
    """
    ids = np.array([r["probe_id"] for r in probes], dtype=np.int64)
    mat = _unit(np.array([r["embedding"] for r in probes], dtype=np.float64).reshape(-1, DIM))

    def meetings(pdf: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows of the batch, probes) that are to be compared."""
        if guests is None:
            yield np.arange(len(pdf)), np.arange(len(ids))
            return
        cell = pdf["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            yield rows, guests[cell[rows[0]]]

    def local_top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: pd.DataFrame | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            emb = _unit(np.stack(pdf["embedding"].to_numpy()).astype(np.float64))
            vid = pdf["vec_id"].to_numpy()
            parts = [] if best is None else [best]
            for rows, guest in meetings(pdf):
                # A bounded number of probes at a time keeps the score matrix small.
                for lo in range(0, len(guest), PROBES_AT_ONCE):
                    some = guest[lo:lo + PROBES_AT_ONCE]
                    scores = emb[rows] @ mat[some].T
                    least = np.partition(scores, -k, axis=0)[-k] if len(rows) > k else -np.inf
                    row, probe = np.nonzero(scores >= least)
                    parts.append(pd.DataFrame({"probe_id": ids[some[probe]], "vec_id": vid[rows[row]],
                                               "cosine": scores[row, probe]}))
            if parts:
                best = (pd.concat(parts).sort_values(["probe_id", "cosine", "vec_id"], ascending=[True, False, True])
                        .groupby("probe_id", sort=False).head(k))
        if best is not None:
            yield best

    return local_top


def _best(local: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("probe_id").orderBy(F.col("cosine").desc(), F.col("vec_id"))
    return (local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("probe_id", "rank", "vec_id", "cosine"))


def _in_blocks(probes: DataFrame, block: int, search: Callable[[list], DataFrame]) -> DataFrame:
    """The local results of ``search`` for all probes, taken in blocks of about ``block`` rows.

    With more than one block the results are written as they are found.
    """
    spark, rows = probes.sparkSession, probes.select("probe_id", "embedding")
    blocks = max(1, -(-probes.count() // block))
    if blocks == 1:
        return search(rows.collect())
    out = work_dir(spark, "nearest")
    for b in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("probe_id"), F.lit(blocks)) == b).collect()
        search(own).write.parquet(f"{out}/block={b}")
    return spark.read.schema(TOPK_SCHEMA).parquet(*(f"{out}/block={b}" for b in range(blocks)))


def nearest_exact(vectors: DataFrame, probes: DataFrame, k: int = 10, block: int = PROBE_BLOCK) -> DataFrame:
    """For each probe, the ``k`` good vectors of highest cosine (ties: smaller vec_id).

    Every block of probes passes over the vectors once.
    """
    cand = vectors.select("vec_id", "embedding")
    return _best(_in_blocks(probes, block, lambda own: cand.mapInPandas(_local_top(own, k), TOPK_SCHEMA)), k)


@dataclass(frozen=True)
class InvertedFile:
    """Vectors stored by the k-means cell that they lie in, to be searched any number of times."""

    path: str
    #: Unit centroid and number of vectors of each cell.
    centers: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, path: str, seed: int = 17, sampled_per_cell: int = 64) -> InvertedFile:
        """Write all good ``vectors`` (vec_id, embedding) under ``path``.

        There are about sqrt(n)/2 cells.  Their centroids come from Spark ML k-means on a sample of about
        ``sampled_per_cell`` vectors for each; every vector is filed.
        """
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.functions import array_to_vector

        n = vectors.count()
        cells, centers = round(math.sqrt(n) / 2), np.ones((1, DIM)) / math.sqrt(DIM)
        if cells > 1:
            unit = F.transform("embedding", lambda x: _safe_scale(x, _norm(F.col("embedding"))))
            sample = vectors.sample(min(1.0, sampled_per_cell * cells / n), seed).select(array_to_vector(unit).alias("_f"))
            model = KMeans(k=cells, seed=seed, maxIter=20, featuresCol="_f").fit(sample)
            centers = _unit(np.array(model.clusterCenters(), dtype=np.float64))

        @F.pandas_udf("int")
        def nearest_cell(embs: pd.Series) -> pd.Series:
            found = [np.zeros(0, dtype=np.int32)]
            for lo in range(0, len(embs), PROBES_AT_ONCE):
                emb = np.stack(embs.iloc[lo:lo + PROBES_AT_ONCE].to_numpy()).astype(np.float64)
                found.append((emb @ centers.T).argmax(axis=1).astype(np.int32))
            return pd.Series(np.concatenate(found))

        # Small cells share a task and large ones are split, so no file holds too much.
        (vectors.select("vec_id", "embedding", nearest_cell("embedding").alias("cell")).hint("rebalance", "cell")
         .write.partitionBy("cell").parquet(path))
        sizes = np.zeros(len(centers), dtype=np.int64)
        for cell, held in vectors.sparkSession.read.schema(_FILED).parquet(path).groupBy("cell").count().collect():
            sizes[cell] = held
        return cls(path, centers, sizes)

    def cells_for(self, probes: np.ndarray, k: int, visits: int) -> list[np.ndarray]:
        """The closest cells of each unit vector: ``visits`` that hold vectors, and more until they hold ``k``."""
        held = np.flatnonzero(self.sizes)
        found = []
        for lo in range(0, len(probes), PROBES_AT_ONCE):
            order = held[np.argsort(-(probes[lo:lo + PROBES_AT_ONCE] @ self.centers[held].T), axis=1, kind="stable")]
            enough = (np.cumsum(self.sizes[order], axis=1) < k).sum(axis=1) + 1
            found += [cells[:max(n, visits)] for cells, n in zip(order, enough.tolist())]
        return found

    def search(self, probes: DataFrame, k: int = 10, block: int = PROBE_BLOCK, visits: int | None = None) -> DataFrame:
        """Approximate top ``k`` of all vectors for each probe, ranked by their true cosine.

        A block of probes reads only the cells that one of them visits: by default about twice the root of
        the number of cells each, a share that shrinks as the collection grows.
        """
        spark, visits = probes.sparkSession, visits or math.ceil(2 * math.sqrt(len(self.centers)))

        def visit(own: list) -> DataFrame:
            unit = _unit(np.array([r["embedding"] for r in own], dtype=np.float64).reshape(-1, DIM))
            cells = self.cells_for(unit, k, visits)
            at = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
            all_cells = np.concatenate([np.zeros(0, dtype=np.int64), *cells])
            guests = {int(c): at[all_cells == c] for c in np.unique(all_cells)}
            read = spark.read.schema(_FILED).parquet(self.path).where(F.col("cell").isin(list(guests)))
            return read.mapInPandas(_local_top(own, k, guests), TOPK_SCHEMA)

        return _best(_in_blocks(probes, block, visit), k)


def boxes(directions: np.ndarray, width: float, reach: float):
    """A pandas UDF: embedding -> keys of all boxes that lie within ``reach`` of its unit vector.

    The ``directions`` are orthonormal and cut into bins of ``width``, more than twice the reach,
    so that each direction adds one neighbouring bin at most.  Boxes across several borders are farther than
    any one of these, and most lie out of reach.
    """
    span = int(2 / width) + 4

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(embs: pd.Series) -> pd.Series:
        if len(embs) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(embs.to_numpy()).astype(np.float64)
        x = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ directions.T
        low, own, high = (np.floor((x + r) / width).astype(np.int64) for r in (-reach, 0, reach))
        gap = np.where(low < own, x - own * width, (own + 1) * width - x) ** 2
        row, key, left = np.arange(len(x)), np.zeros(len(x), dtype=np.int64), np.full(len(x), reach ** 2)
        for at, next_to, far, near in zip((own + span // 2).T, (low + high - own + span // 2).T, gap.T, (low != high).T):
            more = near[row] & (far[row] <= left)
            key = np.concatenate([key * span + at[row], key[more] * span + next_to[row[more]]])
            left = np.concatenate([left, left[more] - far[row[more]]])
            row = np.concatenate([row, row[more]])
        order = np.argsort(row, kind="stable")
        return pd.Series(np.split(key[order], np.searchsorted(row[order], np.arange(1, len(x)))))

    return keys


def projected(directions: np.ndarray):
    """A pandas UDF: embedding -> its unit vector's coordinates along the ``directions``."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def coordinates(embs: pd.Series) -> pd.Series:
        if len(embs) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list((_unit(np.stack(embs.to_numpy()).astype(np.float64)) @ directions.T).astype(np.float32)))

    return coordinates


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two vector columns; null if one is zero."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    # try_divide: predicates may be evaluated before the filter that removes zero vectors.
    return F.try_divide(_dot(a, b), _norm(a) * _norm(b))


def nearest_approx(vectors: DataFrame, probes: DataFrame, k: int = 10) -> DataFrame:
    """Approximate top ``k`` per probe from an :class:`InvertedFile` made for this search."""
    path = f"{work_dir(vectors.sparkSession, 'inverted-file')}/cells"
    return InvertedFile.build(vectors, path).search(probes, k)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.999, seed: int = 23) -> DataFrame:
    """All pairs vec_a < vec_b with exact cosine >= ``min_cosine``, with both doc_ids.

    Unit vectors that near lie within a small distance of each other, and so do their
    projections on any direction.  One side of the join stands in the box of its projections
    and the other in every box within that distance, so no pair is missed and each is found
    once.  The number of directions grows with the logarithm of the collection: it balances
    the boxes that a vector visits against the vectors that it meets there.
    """
    # The last term covers rounding.
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-6
    count = max(1, min(DIM, round(math.log2(vectors.count() + 1) / 1.8)))
    directions = np.linalg.qr(np.random.default_rng(seed).standard_normal((DIM, count)))[0].T
    near = projected(directions)("embedding")
    a, b = (vectors.select(F.struct("vec_id", near.alias("near")).alias(s),
                           F.explode(boxes(directions, 4 * reach, r)("embedding")).alias("_box"))
            for s, r in (("a", 0.0), ("b", reach)))
    apart = F.aggregate(F.zip_with("a.near", "b.near", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)
    # Only projections travel with the boxes; the vectors are fetched for pairs that these leave possible.
    pairs = (a.join(b, "_box").where((F.col("a.vec_id") < F.col("b.vec_id")) & (apart <= reach * reach))
             .select(F.col("a.vec_id").alias("vec_a"), F.col("b.vec_id").alias("vec_b")))
    for side in ("a", "b"):
        pairs = pairs.join(vectors.select(F.col("vec_id").alias(f"vec_{side}"), F.col("doc_id").alias(f"doc_{side}"),
                                          F.col("embedding").alias(f"_{side}")), f"vec_{side}")
    return (pairs.select("vec_a", "vec_b", "doc_a", "doc_b", cosine("_a", "_b").alias("cosine"))
            .where(F.col("cosine") >= min_cosine))


def mean_vector(df: DataFrame, by: str, emb: str = "embedding", dim: int = DIM) -> DataFrame:
    """Element-wise mean of the vectors of each group, as array<double> (partial aggregation per element)."""
    sums = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"),
                              *[F.sum(F.col(emb)[i].cast("double")).alias(f"_s{i}") for i in range(dim)])
    return sums.select(by, "_n", F.array(*[F.col(f"_s{i}") / F.col("_n") for i in range(dim)]).alias("_mean"))


def label_centroids(good: DataFrame) -> DataFrame:
    """Per label: count, unit centroid, and mean and smallest cosine of members to it."""
    lv = good.where(F.col("label").isNotNull()).select("label", "embedding")
    means = mean_vector(lv, "label")
    cent = means.select("label", F.col("_n").alias("n_vectors"),
                        F.transform("_mean", lambda x: F.try_divide(x, _norm(F.col("_mean")))).alias("_c"))
    cos = lv.join(cent.select("label", "_c"), "label").select("label", cosine(F.col("embedding"), F.col("_c")).alias("c"))
    stats = cos.groupBy("label").agg(F.avg("c").alias("mean_cosine"), F.min("c").alias("min_cosine"))
    return cent.join(stats, "label").select(
        "label", "n_vectors", F.transform("_c", lambda x: x.cast("float")).alias("centroid"), "mean_cosine", "min_cosine")
