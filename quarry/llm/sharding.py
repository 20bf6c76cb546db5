"""Balanced shards by best-fit-decreasing bin packing of indivisible groups.

Rows with equal texts form a group that must not be divided.  Groups larger than a small share
of the corpus are packed one by one; there can only be a bounded number of them.  All smaller
groups are first dealt by digest into a fixed number of parcels.  Both are sorted by size and
each enters the shard whose remaining capacity is the tightest that holds it.  The planner sees
at most two times ``PARCELS`` sizes, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import text_of, written

PARCELS = 4096
#: Rows are numbered in chunks of about this many rows; the number of chunks is bounded too.
ROWS_PER_CHUNK, MAX_CHUNKS = 500, 4096


class CapacityTree:
    """Remaining capacities in order, as a balanced tree of two levels (leaves of bounded size)."""

    def __init__(self, leaf: int = 128):
        self.leaf, self.leaves = leaf, [[]]

    def _at(self, item: tuple[int, int]) -> int:
        return min(bisect_left(self.leaves, item, key=lambda x: x[-1] if x else item), len(self.leaves) - 1)

    def add(self, remaining: int, shard: int) -> None:
        at = self._at((remaining, shard))
        insort(self.leaves[at], (remaining, shard))
        if len(self.leaves[at]) > self.leaf:
            half = self.leaf // 2
            self.leaves[at:at + 1] = [self.leaves[at][:half], self.leaves[at][half:]]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (remaining, shard) with the least remaining capacity >= size."""
        at = self._at((size, -1))
        inside = bisect_left(self.leaves[at], (size, -1))
        if inside == len(self.leaves[at]):
            return None
        found = self.leaves[at].pop(inside)
        if not self.leaves[at] and len(self.leaves) > 1:
            del self.leaves[at]
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Shard of each size, using as few shards of ``capacity`` as the rule finds.

    A size above the capacity gets a shard of its own.  Equal sizes are packed in list order.
    """
    tree, shard_of, used = CapacityTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        remaining, shard = tree.take(sizes[i]) or (max(capacity, sizes[i]), used)
        used += shard == used
        shard_of[i] = shard
        tree.add(remaining - sizes[i], shard)
    return shard_of


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size for the smallest capacity at which ``shards`` shards suffice.

    A size above an even share of what is left gets a shard of its own first, so that one
    large group does not widen all shards.
    """
    order, left, alone = sorted(range(len(sizes)), key=lambda i: -sizes[i]), sum(sizes), 0
    while alone < min(shards - 1, len(sizes)) and sizes[order[alone]] * (shards - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]
    low, high = max([-(-left // (shards - alone)), *rest[:1]]), 2 * max([left // (shards - alone) + 1, *rest[:1]])
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(rest, middle), default=0) < shards - alone:
            high = middle
        else:
            low = middle + 1
    shard_of = dict(zip(order, [*range(alone), *(alone + s for s in best_fit_decreasing(rest, low))]))
    return [shard_of[i] for i in range(len(sizes))]


def numbered(rows: DataFrame, key: str, order: list[Column], n_rows: int, number: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without a gap, in ``order`` within hashed chunks.

    A key may hold any share of the rows: chunks are dealt by doc_id and numbered apart, and
    each starts where the chunks before it end.
    """
    chunks = max(1, min(MAX_CHUNKS, n_rows // ROWS_PER_CHUNK))
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(F.lit("chunk"), "doc_id"), F.lit(chunks)))
    counts = dealt.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.selectExpr(f"`{key}`", "_chunk", f"sum(_n) OVER (PARTITION BY `{key}` ORDER BY _chunk) - _n AS _start")
    inside = F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(starts, [key, "_chunk"])
            .withColumn(number, F.col("_start") + F.col("_inside") - 1).drop("_chunk", "_inside", "_start"))


def pack(docs: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row: whole groups of equal texts in shards.

    Give either ``shards``, a number of shards to be filled evenly, or ``capacity``, the bytes
    that a shard may hold.  A row's size is its text's UTF-8 bytes plus 1.  Null texts are
    grouped with empty ones.  Slots number a shard's rows from 0 without a gap.
    """
    text = text_of()
    rows = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"),
                               F.unhex(F.sha2(text, 256)).alias("_group")), "shard-rows")
    n_rows, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).head()
    parcels = PARCELS if capacity is None else max(PARCELS, 16 * (total // capacity + 1))
    # Fewer groups than parcels can each hold over 1/parcels of all bytes.
    large = (rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
             .where(F.col("_bytes") * parcels > total).collect())
    spark = docs.sparkSession
    alone = spark.createDataFrame([(bytes(g), -1 - i) for i, (g, _) in enumerate(large)], "_group binary, _large bigint")
    dealt = (rows.join(F.broadcast(alone), "_group", "left")
             .withColumn("_item", F.coalesce("_large", F.pmod(F.xxhash64("_group"), F.lit(parcels)))))
    small = dealt.where("_item >= 0").groupBy("_item").agg(F.sum("size")).orderBy("_item").collect()
    items = [-1 - i for i in range(len(large))] + [r[0] for r in small]
    sizes = [r[1] for r in large] + [r[1] for r in small]
    shard_of = even_shards(sizes, shards) if capacity is None else best_fit_decreasing(sizes, capacity)
    plan = spark.createDataFrame(list(zip(items, shard_of)), "_item bigint, shard int")
    placed = dealt.join(F.broadcast(plan), "_item").select("doc_id", "size", "text_crc32", "shard")
    return numbered(placed, "shard", [F.col("doc_id"), F.col("text_crc32"), F.col("size")], n_rows, "slot")
