"""Carted items that are not bought in time, reported once no purchase can still come.

A cart waits for ``WAIT`` after its event time, and a purchase counts if it arrives within the
lateness bound, so a cart is settled when the newest arrival is later than both together.
Each micro-batch writes the carts and purchases that later ones can need, and its own result,
to folders of its own.  It reads only the folder of the batch before it, so a repeated batch gives
the same result, and what is kept grows with the arrivals of ``SETTLED``, not with the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.events import clean_text_key, props_columns
from quarry.functions.time import MICROS_PER_MINUTE, micros
from quarry.operators.events import first_arrivals
from quarry.streaming.events import LATENESS_MICROS, on_time

WAIT = 90 * MICROS_PER_MINUTE
SETTLED = WAIT + LATENESS_MICROS

ABANDONED = "event_id bigint, user_id bigint, sku string, ts timestamp"
_OPEN = f"{ABANDONED}, is_cart boolean, latest bigint"


def item_events(events: DataFrame) -> DataFrame:
    """Counted carts and purchases of a batch, one row per event_id."""
    kind = clean_text_key("event_type")
    return (on_time(first_arrivals(events)).where(F.col("user_id").isNotNull() & kind.isin("add_to_cart", "purchase"))
            .select("event_id", "user_id", props_columns("props")["sku"].alias("sku"), "ts",
                    (kind == "add_to_cart").alias("is_cart"))
            .where(F.col("sku").isNotNull()))


def unsold(rows: DataFrame, latest: int) -> DataFrame:
    """Carts among ``rows`` that are settled at arrival time ``latest`` (microseconds) without a purchase."""
    carts = rows.where(F.col("is_cart") & (micros("ts") + SETTLED < latest)).select("event_id", "user_id", "sku", "ts")
    buys = rows.where(~F.col("is_cart")).select(
        F.col("user_id").alias("_user"), F.col("sku").alias("_sku"), micros("ts").alias("_at"))
    since = F.col("_at") - micros("ts")
    return carts.join(buys, (F.col("user_id") == F.col("_user")) & (F.col("sku") == F.col("_sku"))
                      & (since >= 0) & (since <= WAIT), "left_anti")


def settle_carts(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing ``out``/abandoned and ``out``/open for a stream in arrival order.

    ``open`` has one more row, without an event, that carries the newest arrival on.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = item_events(batch)
        latest = batch.agg(F.max(micros("received_at"))).head()[0]
        if batch_id:
            before = spark.read.schema(_OPEN).parquet(f"{out}/open/batch_id={batch_id - 1}")
            latest = max((x for x in (latest, before.agg(F.max("latest")).head()[0]) if x is not None), default=None)
            kept = before.where(F.col("event_id").isNotNull()).drop("latest")
            new = kept.unionByName(new).dropDuplicates(["event_id"])
        latest = latest or 0
        rows = new.persist()
        try:
            unsold(rows, latest).write.mode("overwrite").parquet(f"{out}/abandoned/batch_id={batch_id}")
            clock = spark.createDataFrame([(None,) * 5 + (latest,)], _OPEN)
            (rows.where(micros("ts") + SETTLED >= latest).withColumn("latest", F.lit(None).cast("bigint"))
             .unionByName(clock).write.mode("overwrite").parquet(f"{out}/open/batch_id={batch_id}"))
        finally:
            rows.unpersist()
    return write
