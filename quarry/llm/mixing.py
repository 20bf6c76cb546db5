"""Mixing sources to target weights by Pfair scheduling (Baruah et al. 1996).

Each source is cut into blocks of documents.  With target weight w, a source's i-th block (from
0) is released at time i/w and due at (i+1)/w; one block is placed at a time, always the
released one with the earliest deadline.  Every prefix of the mix then differs from the target
by less than one block for each source.

Weights are taken exactly, as ratios of whole numbers, so the bound holds however long the mix is.
The schedule is one pass over all blocks, written in pieces of bounded size as it is made: its
time grows with the number of blocks, its memory only with the number of sources.  When a source
runs out, the others start anew with their weights in proportion, until every document has its
place; the bound then counts from that start.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.llm.sharding import numbered
from quarry.session import work_dir

#: Blocks whose places one row of the plan holds, and rows that are written at a time.
RUN, RUNS_AT_ONCE = 1024, 1024

_PLAN = "_source string, _run bigint, _places array<bigint>"


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportion of the weights."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * unit) for s, w in exact.items()}
    common = math.gcd(*whole.values())
    return {s: w // common for s, w in whole.items()}


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[str]:
    """Source of each block of the mix: the earliest deadline among the released blocks.

    Sources without a positive weight follow when all others are placed, in proportion to their size.
    """
    left = {s: n for s, n in blocks.items() if n}
    while left:
        weight = whole_weights({s: weights[s] for s in left if weights.get(s, 0) > 0} or left)
        total = sum(weight.values())
        # Block i is released at slot i * total // w and due at the end of slot ceil((i + 1) * total / w) - 1.
        ready = [(-(-total // w), s, 0) for s, w in weight.items()]
        heapq.heapify(ready)
        waiting: list[tuple[int, str, int]] = []
        slot = 0
        while True:
            while waiting and waiting[0][0] <= slot:
                _, source, i = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(i + 1) * total // weight[source]), source, i))
            _, source, i = heapq.heappop(ready)
            if not left[source]:
                del left[source]
                break
            yield source
            left[source] -= 1
            slot += 1
            heapq.heappush(waiting, ((i + 1) * total // weight[source], source, i + 1))


def plan_mix(blocks: Mapping[str, int], weights: Mapping[str, float]) -> Iterator[tuple[str, int, list[int]]]:
    """(source, run, places): block b of a source is placed at places[b % RUN] of its run b // RUN."""
    run, places = dict.fromkeys(blocks, 0), {s: [] for s in blocks}
    for at, source in enumerate(schedule(blocks, weights)):
        places[source].append(at)
        if len(places[source]) == RUN:
            yield source, run[source], places[source]
            run[source] += 1
            places[source] = []
    yield from ((s, run[s], p) for s, p in places.items() if p)


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = 8,
        size_power: float = 0.5) -> DataFrame:
    """(doc_id, source, block, block_place, position): the place of every row in the mix.

    ``weights`` are target shares of documents; left out, a source weighs its number of
    documents to the power ``size_power``, which lifts small sources.  A null source counts as
    the source named by the empty text.  Rows are ordered by a hash of their id within a
    source; ``position`` orders the whole mix, with gaps only after a source's short last block.
    """
    rows = written(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source")), "mix-rows")
    sizes = {r[0]: r[1] for r in rows.groupBy("source").count().collect()}
    weights = weights or {s: n ** size_power for s, n in sizes.items()}
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "mix-plan")
    spark.createDataFrame([], _PLAN).write.parquet(path)
    for part in batched(plan_mix({s: -(-n // block_rows) for s, n in sizes.items()}, weights), RUNS_AT_ONCE):
        spark.createDataFrame(part, _PLAN, verifySchema=False).write.mode("append").parquet(path)
    runs = spark.read.schema(_PLAN).parquet(path)
    order = [F.xxhash64(F.lit("order"), "doc_id"), F.col("doc_id")]
    placed = (numbered(rows, "source", order, sum(sizes.values()), "_number")
              .withColumn("block", F.floor(F.col("_number") / block_rows)))
    own = (F.col("source") == F.col("_source")) & (F.floor(F.col("block") / RUN) == F.col("_run"))
    place = F.element_at("_places", (F.col("block") % RUN + 1).cast("int"))
    return (placed.join(runs, own).withColumn("block_place", place)
            .select("doc_id", "source", "block", "block_place",
                    (F.col("block_place") * block_rows + F.col("_number") % block_rows).alias("position")))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, **settings) -> DataFrame:
    """The rows of ``docs``, all columns and none dropped, sorted into the mix's order.

    The files of a written result follow each other in that order.  Rows that repeat an id
    share the places of that id.
    """
    places = (mix(docs, weights, **settings).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.min("position").alias("_position")))
    return (docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .orderBy("_position").drop("_id", "_position"))
