"""Prefix tree of conversations: which openings they share, and how much text that saves.

Every conversation becomes a path of turn digests, whose byte order puts conversations with equal
openings side by side.  The paths, each once, are dealt in that order over parts of bounded size.
In a part, the number of turns that neighbours share is an edge between them, and union-find takes
the edges from the deepest on: each merge makes the node where the two sides branch.  Nodes between
branches have one child each and are filled in afterwards.

A node is whole within its part unless it lies on the path of the part's first or last
conversation.  Only such nodes are sent on, contracted to their sums, and merged by the digest of
their prefix.  What must be counted once (a node itself, a child, a leaf) is counted in the last part
that has it, which the path that follows the part tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WORD, in_key_order, text_of, written

#: Bytes of a turn on a path: 16 of its digest and 4 for its number of words.
TURN = 20
#: Conversation ids whose decimal forms are joined in one row before they are digested.
IDS_PER_ROW = 1024

_PATHS = "path binary, n_convs bigint, conv_id bigint, ends_sha256 string"
_NODES = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
NOTHING = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the digests of each conversation's turns in order, one after the other."""
    role, text = text_of("role"), text_of("text")
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.concat(F.left(digest, F.lit(32)), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))
    own = (turns.where("conv_id IS NOT NULL").groupBy("conv_id")
           .agg(F.sort_array(F.collect_list(F.struct("turn", turn.alias("digest")))).alias("t"))
           .select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path")))
    if conversations is None:
        return own
    ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    return ids.join(own, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each path once, with the number, the smallest and the digest of its conversations' ids.

    Ids are first joined in rows of bounded length, so a much repeated conversation is spread over
    many tasks; the digest then takes its few rows in order without holding them.
    """
    ids = F.sort_array(F.collect_list("conv_id"))
    rows = (paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("range")).agg(ids.alias("ids"))
            .select("path", "range", F.size("ids").alias("n"), F.col("ids")[0].alias("first"),
                    F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, count, first, sha = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for p, n, f, ids in zip(batch["path"], batch["n"], batch["first"], batch["ids"]):
                if p == path:
                    sha.update(b"," + ids.encode())
                    count += n
                    continue
                if path is not None:
                    done.append((path, count, first, sha.hexdigest()))
                path, count, first, sha = p, n, f, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["path", "n_convs", "conv_id", "ends_sha256"])
        if path is not None:
            yield pd.DataFrame([(path, count, first, sha.hexdigest())], columns=["path", "n_convs", "conv_id", "ends_sha256"])

    return rows.repartition("path").sortWithinPartitions("path", "range").mapInPandas(digest, _PATHS)


def common_turns(a: bytes, b: bytes) -> int:
    """Turns that two paths share from the start."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return (int(differ.argmax()) if differ.any() else n) // TURN


def branches(lengths: list[int], common: list[int]) -> np.ndarray:
    """Nodes where sorted paths end or branch, as rows of (depth, first path, last path, parent node).

    ``common`` are the turns that each path shares with the next.  The first nodes are the paths'
    own ends; a parent always follows the edge that joined its children, and the top has parent -1.
    """
    depth, first, last, up = list(lengths), list(range(len(lengths))), list(range(len(lengths))), [-1] * len(lengths)
    head, top = list(range(len(lengths))), list(range(len(lengths)))

    def find(i: int) -> int:
        while head[i] != i:
            head[i] = i = head[head[i]]
        return i

    for i in sorted(range(len(common)), key=common.__getitem__, reverse=True):
        left, right = find(i), find(i + 1)
        node, child = top[left], top[right]
        if depth[node] != common[i]:
            up[node] = len(depth)
            depth.append(common[i])
            first.append(first[node])
            last.append(last[node])
            up.append(-1)
            node = up[node]
        up[child], last[node] = node, last[child]
        head[right], top[left] = left, node
    return np.array([depth, first, last, up], dtype=np.int64)


def _prefix_digests(path: bytes) -> list[bytes]:
    sha, found = hashlib.sha256(), []
    for at in range(0, len(path) + 1, TURN):
        found.append(sha.digest()[:16])
        sha.update(path[at:at + TURN])
    return found


def part_nodes(group: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one part.  ``node`` is set for those that other parts may have too, ``parent``
    for those whose parent is such a node."""
    group = group.sort_values("path", ignore_index=True)
    after = group["path"][group["guest"]].tolist()
    group = group[~group["guest"]]
    paths, m = group["path"].tolist(), len(group)
    if not m:
        return pd.DataFrame(columns=[c.split()[0] for c in _NODES.split(", ")])
    depth, first, last, up = branches([len(p) // TURN for p in paths], [common_turns(a, b) for a, b in zip(paths, paths[1:])])
    continued = common_turns(paths[-1], after[0]) if after else -1
    before = bool(group["part"].iloc[0])

    # One row for each depth between a node and its parent; the top's reach up to the root.
    begin = np.where(up < 0, 0, depth[up] + 1)
    size = depth - begin + 1
    node = np.repeat(np.arange(len(depth)), size)
    end = np.cumsum(size)
    level = begin[node] + np.arange(len(node)) - (end - size)[node]

    def goes_on(node: np.ndarray, level: np.ndarray) -> np.ndarray:
        return (last[node] == m - 1) & (level <= continued)

    def is_open(node: np.ndarray, level: np.ndarray) -> np.ndarray:
        return goes_on(node, level) | (before & (first[node] == 0))

    members = np.concatenate([[0], np.cumsum(group["n_convs"].to_numpy(np.int64))])
    n_convs = members[last + 1] - members[first]
    turns = np.frombuffer(b"".join(paths), dtype=np.uint8).reshape(-1, TURN)
    words = np.append(turns[:, 16:].copy().view(">u4").ravel().astype(np.int64), 0)
    starts = np.cumsum([0, *(len(p) // TURN for p in paths)])
    words = np.where(level > 0, words[starts[first[node]] + level - 1], 0)
    gain = (n_convs[node] - ~goes_on(node, level)) * words
    saved = np.cumsum(gain)
    own = np.diff(saved[end - 1], prepend=0)

    # Sums of whole subtrees, children before their parents.
    least = np.full(len(depth), np.iinfo(np.int64).max)
    least[:m] = group["conv_id"]
    below, leaves, children = np.zeros_like(depth), np.zeros_like(depth), np.zeros_like(depth)
    fresh, ends_here = (~goes_on(np.arange(len(depth)), at) for at in (begin, depth))
    for v in np.argsort(-depth, kind="stable").tolist():
        if not leaves[v] and not children[v]:
            leaves[v] = ends_here[v]
        u = up[v]
        if u >= 0:
            below[u] += below[v] + own[v]
            leaves[u] += leaves[v]
            children[u] += fresh[v]
            least[u] = min(least[u], least[v])

    at_end = level == depth[node]
    above = np.where(level > begin[node], node, up[node])
    ours, theirs = is_open(node, level), (level > 0) & is_open(above, level - 1)
    keys = _prefix_digests(paths[0]), _prefix_digests(paths[-1])

    def key(node: np.ndarray, level: np.ndarray, wanted: np.ndarray) -> list[bytes | None]:
        return [keys[f > 0][d] if w else None for f, d, w in zip(first[node].tolist(), level.tolist(), wanted.tolist())]

    ends = np.array([*group["ends_sha256"], None], dtype=object)
    return pd.DataFrame({
        "node": key(node, level, ours), "parent": key(above, level - 1, theirs), "conv_id": least[node], "depth": level,
        "parent_conv_id": pd.array(least[above], dtype="Int64"), "n_convs": n_convs[node],
        "n_children": np.where(at_end, children[node], ~goes_on(node, level + 1)), "n_leaves": leaves[node],
        "saved_tokens": below[node] + saved[end - 1][node] - saved + gain,
        "ends_sha256": ends[np.where(at_end & (node < m), node, m)],
    }).assign(parent_conv_id=lambda d: d["parent_conv_id"].mask(theirs | (level == 0)))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, paths_per_part: int = 2000) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``depth`` is its number of turns, 0 for the root that all share.  ``conv_id`` is the smallest
    conversation that starts with it, ``n_convs`` their number, and ``parent_conv_id`` that of the opening one
    turn shorter.  ``n_children`` counts openings one turn longer, ``n_leaves`` those below it (itself
    included) that none goes beyond.  ``saved_tokens`` are the words of the subtree's turns that need no
    second reading when each opening is read once.  ``ends_sha256`` digests the sorted ids of the conversations that end there.

    ``turn`` gives the order, nulls first and equal ones by digest; a null role or text counts as empty.  ``conversations``
    may name further ones without turns, which end at the root.  Turns without a conv_id are left out,
    and without any conversation there is no root.
    """
    paths = written(distinct_paths(conversation_paths(turns, conversations)), "conversation-paths")
    parts = in_key_order(paths, "path", paths_per_part)
    nodes = written(parts.groupBy("part").applyInPandas(part_nodes, _NODES), "prefix-nodes")
    total = {c: F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    merged = (nodes.where("node IS NOT NULL").groupBy("node")
              .agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                   *(s.alias(c) for c, s in total.items()), F.max("ends_sha256").alias("ends_sha256")))
    merged = written(merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")), "merged-nodes")
    whole = nodes.where("node IS NULL").unionByName(merged.select(nodes.columns)).drop("node")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
