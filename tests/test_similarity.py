"""The exact similarity join against all pairs compared one by one, on made-up sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from quarry.operators import dedup, similarity


def made_up_sets(seed: int) -> dict[int, set[int]]:
    """Sets at and around the threshold: common and rare members, chains of near copies, tiny and large ones."""
    rng = random.Random(seed)
    sets, common = [], list(range(-30, 0))
    for size in (1, 2, 4, 5, 8, 9, 10, 18, 45, 90, 400):
        for _ in range(6):
            base = {rng.getrandbits(63) for _ in range(size - size // 3)} | set(rng.sample(common, min(30, size // 3)))
            sets.append(base)
            for changed in {1, size // 10, size // 9, size // 8, size // 5}:
                gone = set(rng.sample(sorted(base), min(changed, len(base) - 1)))
                sets.append(base - gone)
                sets.append(base - gone | {rng.getrandbits(63) for _ in gone})
    chain = {rng.getrandbits(63) for _ in range(60)}
    for _ in range(40):
        chain = set(rng.sample(sorted(chain), 57)) | {rng.getrandbits(63) for _ in range(3)}
        sets.append(chain)
    rng.shuffle(sets)
    return {i * 3: s for i, s in enumerate([*sets, set()])}


@pytest.mark.parametrize("seed, block", [(1, 1000), (2, 5)])
def test_no_pair_is_missed(spark, seed, block, monkeypatch):
    monkeypatch.setattr(similarity.pairs_by_key, "__defaults__", (block,))
    sets = made_up_sets(seed)
    expected = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2)
                if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0}
    assert len(expected) > 300 and 0.8 in expected.values()
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "doc_id bigint, members array<bigint>")
    found = similarity.similar_sets(df, 0.8).collect()
    assert len(found) == len(expected) and {(r.a, r.b): r.jaccard for r in found} == expected

    label = {i: i for i in sets}
    while True:
        before = dict(label)
        for a, b in expected:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    links = similarity.similar_set_links(df, 0.8, dedup.connected_components)
    assert {tuple(r) for r in links.select("a", "b").collect()} <= set(expected)
    got = dict(dedup.connected_components(links.toDF("src", "dst")).collect())
    assert {i: got.get(i, i) for i in sets} == label


def test_blocks_meet_once(spark):
    rows = spark.createDataFrame([(k, i) for k, n in ((1, 53), (2, 1), (3, 10)) for i in range(n)], "key int, id int")
    got = [(r.key, *sorted((r.a.id, r.b.id))) for r in similarity.pairs_by_key(rows, "key", "id", 10).collect()]
    assert len(got) == len(set(got)) == 53 * 52 // 2 + 45


def test_only_paired_sets_are_moved(spark, monkeypatch):
    told = []
    monkeypatch.setattr(similarity, "bounded_broadcast", lambda ids, most: told.extend(ids.collect()) or ids)
    sets = spark.createDataFrame([(i, [i, 7, 8]) for i in range(6)], "doc_id bigint, members array<bigint>")
    pairs = spark.createDataFrame([(1, 2), (1, 4)], "a bigint, b bigint")
    assert {tuple(r) for r in similarity.with_jaccard(pairs, sets).select("a", "b", "jaccard").collect()} == {(1, 2, 0.5), (1, 4, 0.5)}
    assert sorted(r.doc_id for r in told) == [1, 2, 4]
