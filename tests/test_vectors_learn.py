"""Vector and learning jobs: SQL where it states the answer, otherwise the bounds each job promises."""

import math

import numpy as np
import pytest
from quarry.operators import vectors as V
from quarry.plans import vectors
from quarry.sources.tables import read_table
from tests.oracle import data_dir


def test_bad_vectors_are_quarantined_with_reasons(spark):
    # Made-up vectors: good, null, short, NaN, zero.
    good = [0.0] * 63 + [2.0]
    rows = [(1, good), (2, None), (3, [1.0] * 63), (4, [float("nan")] + [1.0] * 63), (5, [0.0] * 64)]
    df = spark.createDataFrame([(i, 10 + i, "m", 1, e) for i, e in rows],
                               "vec_id bigint, doc_id bigint, model string, label int, embedding array<float>")
    ok, bad = V.validate_vectors(df)
    assert [(r["vec_id"], r["norm"], r["embedding"][-1]) for r in ok.collect()] == [(1, 2.0, 1.0)]
    assert {r["vec_id"]: r["reason"] for r in bad.collect()} == {
        2: "null", 3: "wrong_length", 4: "non_finite", 5: "zero"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_search_recall(spark, scale):
    root = data_dir(scale)
    exact = vectors.nearest_exact(spark, root)
    approx = vectors.nearest_approx(spark, root)
    hit = exact.join(approx.select("probe_id", "vec_id"), ["probe_id", "vec_id"]).count()
    assert hit / exact.count() >= 0.9
    assert approx.groupBy("probe_id", "vec_id").count().where("count > 1").count() == 0


def test_every_probe_gets_all_its_rows(spark, tmp_path):
    """Made-up vectors: most in one direction and a few outliers, whose cells hold less than a probe asks for."""
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 64)) * 0.02 + np.eye(64)[0]
    rows[:8] = -np.eye(64)[1:9]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<float>")
    probes = spark.createDataFrame([(i, (-np.eye(64)[i]).tolist()) for i in range(1, 30)], "probe_id bigint, embedding array<float>")
    index = V.InvertedFile.build(table, str(tmp_path / "cells"))
    assert len(index.sizes) > 5 and index.sizes.sum() == 300
    found = index.search(probes, 10, visits=1)
    assert found.count() == 290 and found.select("probe_id", "vec_id").distinct().count() == 290
    assert index.search(probes, 500).count() == 29 * 300
    # Blocks of probes search the same files, and read only cells that they visit.
    assert {tuple(r) for r in index.search(probes, 10, block=10, visits=1).collect()} == {tuple(r) for r in found.collect()}
    read = index.search(spark.createDataFrame([(1, np.eye(64)[0].tolist())], probes.schema), 10, visits=1)
    assert "PartitionFilters: [isnotnull(cell" in read._jdf.queryExecution().executedPlan().toString()
    nothing = V.InvertedFile.build(table.limit(0), str(tmp_path / "empty"))
    assert nothing.search(probes).count() == 0


def test_probes_in_blocks_give_the_same_neighbours(spark):
    root = data_dir("odd")
    good, probes = V.validate_vectors(read_table(spark, root, "doc_vectors"))[0], read_table(spark, root, "probe_vectors")
    whole = {tuple(r) for r in V.nearest_exact(good, probes).collect()}
    assert {tuple(r) for r in V.nearest_exact(good, probes, block=30).collect()} == whole


def test_clusters_are_consistent_and_pure(spark):
    root = data_dir("sf0.01")
    clusters = vectors.cluster_vectors(spark, root)
    good = V.validate_vectors(read_table(spark, root, "doc_vectors"))[0]
    rows = clusters.join(good, "vec_id").select("vec_id", "cluster", "label", "embedding").collect()
    assert {r["cluster"] for r in rows} == set(range(16))
    emb = np.array([r["embedding"] for r in rows], dtype=np.float64)
    lab = np.array([r["cluster"] for r in rows])
    centers = np.array([emb[lab == c].mean(axis=0) for c in range(16)])
    nearest = np.argmin(((emb[:, None, :] - centers[None]) ** 2).sum(axis=2), axis=1)
    assert (nearest == lab).all()
    by = {}
    for r in rows:
        if r["label"] is not None:
            by.setdefault(r["cluster"], []).append(r["label"])
    purity = sum(max(ls.count(x) for x in set(ls)) for ls in by.values()) / sum(len(ls) for ls in by.values())
    assert purity >= 0.9
    again = vectors.cluster_vectors(spark, root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clusters.collect()))


def test_boxes_out_of_reach_are_left_out(spark):
    """A made-up vector 0.9 of the reach from two borders: the box across both is farther than the reach."""
    reach, width = 0.1, 0.4
    v = [width - 0.9 * reach, width - 0.9 * reach] + [0.0] * 62
    v[63] = (1 - v[0] ** 2 - v[1] ** 2) ** 0.5
    keys = V.boxes(np.eye(2, 64), width, reach)
    df = spark.createDataFrame([(v,)], "embedding array<double>")
    assert len(set(df.select(keys("embedding")).first()[0])) == 3
