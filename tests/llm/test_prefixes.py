"""The prefix tree against a plain version on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from quarry.llm import prefixes

TURNS = "conv_id bigint, turn int, role string, text string, depth string, part int"
WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_tree(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        """(leaves, saved tokens) of the subtree."""
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        found = [below(c) for c in children[node]]
        return sum(f[0] for f in found) or 1, own + sum(f[1] for f in found)

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def conversations(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations with common openings, one repeated many times, one long, some without turns."""
    rng = random.Random(seed)
    texts = ["", "a b", "a b c\nd", "x" * 300, "é ß"]
    convs = {c: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randint(0, 6))] for c in range(n)}
    for c in range(n, n + n // 3):
        convs[c * 7] = [("user", "a b"), ("bot", "x y z")]
    convs[-3] = [("user", "a b")] * 70
    return convs


@pytest.mark.parametrize("per_part", [3, 40, 5000])
def test_tree_equals_plain_one(spark, per_part):
    """Whatever the number of parts that conversations with common openings are dealt over."""
    convs = conversations(per_part, 120)
    rows = [(c, i, r or None, t or None, "x", 1) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 0, "user", "belongs to no conversation", "x", 1)]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*convs, 5, None]], "conv_id bigint")
    got = [tuple(r) for r in prefixes.prefix_tree(turns, ids, per_part).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(convs)


def test_tree_of_odd_turns(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(1, None, "user", "first", "", 0), (1, 3, "user", "then", "", 0), (1, 3, "user", "then", "", 0)]
    got = prefixes.prefix_tree(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [(r.depth, r.n_convs, r.n_leaves) for r in got] == [(d, 1, 1) for d in range(4)]
    one = plain_tree({1: [("user", "first"), ("user", "then"), ("user", "then")]})
    assert {tuple(r) for r in got} == one


def test_branches_of_nested_paths():
    """Paths a, ab, abc, abd, b: ends at nodes 0 to 4, a branch below the root for a and b."""
    depth, first, last, up = prefixes.branches([1, 2, 3, 3, 1], [1, 2, 2, 0]).tolist()
    assert depth == [1, 2, 3, 3, 1, 0] and up == [5, 0, 1, 1, 5, -1]
    assert (first, last) == ([0, 1, 2, 3, 4, 0], [3, 3, 2, 3, 4, 4])
