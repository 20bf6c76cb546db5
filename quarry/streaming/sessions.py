"""User sessions of an event stream, kept as short rows of intervals.

Events of a user that fall into one slot as wide as the gap always share a session, so each
micro-batch is first grouped into one interval per user and slot.  That grouping is partial before
the shuffle, and a very active user leaves at most 48 intervals a day to be merged.

Each micro-batch writes one folder with the sessions it closed and those still open, and reads only
the open ones of the folder before it.  A repeated batch so gives the same result, and what is
read again grows with the users active in the last hours, not with the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import MICROS_PER_HOUR, micros
from quarry.streaming.events import EVENT_WATERMARK_HOURS
from quarry.streaming.sinks import path_exists

SESSIONS = "user_id bigint, start bigint, last bigint, n bigint, open boolean"


def intervals(events: DataFrame, gap_micros: int) -> DataFrame:
    """(user_id, start, last, n): the events of each user and slot of ``gap_micros``, times in microseconds."""
    t = micros("ts")
    return (events.groupBy("user_id", F.floor(t / gap_micros).alias("_slot"))
            .agg(F.min(t).alias("start"), F.max(t).alias("last"), F.count(F.lit(1)).alias("n")).drop("_slot"))


def merge_intervals(parts: DataFrame, gap_micros: int) -> DataFrame:
    """Sessions out of intervals: one that starts more than ``gap_micros`` after all before it opens a new one."""
    order = Window.partitionBy("user_id").orderBy("start", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") - F.col("_reach") <= gap_micros, 0).otherwise(1)
    return (parts.withColumn("_reach", reach)
            .withColumn("_session", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "_session")
            .agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("_session"))


def keep_sessions(spark: SparkSession, path: str, gap_micros: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for counted events with a user; writes ``path``/batch_id=N.

    A session closes when its gap ends before the watermark that held before the batch, as later
    batches can still bring events that old.  The session with the newest event so stays open.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parts, closing = intervals(batch, gap_micros), F.lit(False)
        if batch_id:
            before = spark.read.schema(SESSIONS).parquet(f"{path}/batch_id={batch_id - 1}").where("open").drop("open")
            newest = before.agg(F.max("last")).head()[0]
            if newest is not None:
                closing = F.col("last") + gap_micros < newest - EVENT_WATERMARK_HOURS * MICROS_PER_HOUR
            parts = before.unionByName(parts)
        (merge_intervals(parts, gap_micros).withColumn("open", ~closing)
         .write.mode("overwrite").partitionBy("open").parquet(f"{path}/batch_id={batch_id}"))
    return write


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All closed sessions and those open after the last batch that had any."""
    columns = [F.col("user_id"), F.timestamp_micros("start").alias("session_start"),
               F.timestamp_micros("last").alias("last_event_at"), F.col("n").alias("n_events")]
    if not path_exists(spark, path):
        return spark.createDataFrame([], SESSIONS).select(*columns)
    found = spark.read.schema(f"{SESSIONS}, batch_id bigint").option("basePath", path).parquet(path)
    last = found.agg(F.max("batch_id")).head()[0]
    return found.where(~F.col("open") | (F.col("batch_id") == F.lit(last))).select(*columns)
