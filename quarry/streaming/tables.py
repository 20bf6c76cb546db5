"""Event tables kept current by micro-batches (``foreachBatch``), exact and safe to replay.

Structured Streaming may run a micro-batch again after a failure, so every write here is
idempotent: a batch first removes the events already stored, and a side output of a batch
goes to that batch's own folder, overwritten on replay.

* :func:`append_first_arrivals` -- an append-only table with the first copy of every event,
  for a stream read in arrival order.  Within a batch the earliest copy wins (a grouped
  minimum); across batches an event already stored is skipped.  Only the stored events of the
  last few arrival days are consulted, because copies arrive within a day of each other.
* :func:`merge_clean_events` -- a validated event table partitioned by event date that is the
  same for any file order: a copy that arrives later but was received earlier replaces the
  stored row by rewriting only the date partitions it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.events import clean_text_key, is_known_type, props_columns
from quarry.functions.time import utc_date
from quarry.operators.events import EVENT_COLUMNS, first_arrivals
from quarry.session import checkpoint_root
from quarry.sources.tables import SCHEMAS
from quarry.streaming.sinks import path_exists

ARRIVALS_SCHEMA = T.StructType(SCHEMAS["app_events"].fields + [T.StructField("arrival_date", T.DateType())])

CLEAN_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("page", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("device", T.StringType()),
    T.StructField("sku", T.StringType()), T.StructField("q", T.StringType()),
    T.StructField("code", T.IntegerType()), T.StructField("event_date", T.DateType()),
])
QUARANTINE_SCHEMA = T.StructType(SCHEMAS["app_events"].fields + [T.StructField("reason", T.StringType())])


def append_first_arrivals(spark: SparkSession, path: str, copy_days: int = 2) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each event's first copy to ``path`` (by arrival date).

    ``copy_days`` is how far back stored arrivals are checked: the promised day between copies
    plus one day for a batch that straddles midnight.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        cached = first_arrivals(batch.select(*EVENT_COLUMNS)).withColumn("arrival_date", utc_date("received_at")).persist()
        try:
            low = cached.agg(F.min("arrival_date")).first()[0]
            if low is None:
                return
            first = cached
            if path_exists(spark, path):
                since = low - dt.timedelta(days=copy_days)
                stored = (spark.read.schema(ARRIVALS_SCHEMA).parquet(path)
                          .where(F.col("arrival_date") >= F.lit(since)).select("event_id"))
                first = first.join(stored, "event_id", "left_anti")
            first.write.mode("append").partitionBy("arrival_date").parquet(path)
        finally:
            cached.unpersist()
    return write


def read_first_arrivals(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["app_events"])
    return spark.read.schema(ARRIVALS_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def rejection_reason() -> F.Column:
    """Why a raw event is rejected, or null for a valid row."""
    props_valid = props_columns("props")["props_valid"]
    return (F.when(~is_known_type("event_type"), F.lit("unknown_event_type"))
            .when(props_valid.isNotNull() & ~props_valid, F.lit("malformed_props")))


def clean_rows(events: DataFrame) -> DataFrame:
    """Typed form of valid raw rows: normalized type, props keys as columns, UTC event date."""
    props = props_columns("props")
    return events.select(
        "event_id", "ts", "received_at", "user_id", clean_text_key("event_type").alias("event_type"),
        "page", "value", *[props[k].alias(k) for k in ("device", "sku", "q", "code")],
        utc_date("ts").alias("event_date"))


def merge_clean_events(spark: SparkSession, path: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function merging a batch of raw events into the clean table at ``path``.

    Invalid rows go to ``<quarantine>/batch_id=<id>`` with their reason.  Copies share
    ``ts``, so an event always lives in the same date partition; a batch reads only the
    stored ids and arrival times of the dates it touches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select(*EVENT_COLUMNS).withColumn("reason", rejection_reason()).persist()
        try:
            (checked.where(F.col("reason").isNotNull())
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
            valid = clean_rows(first_arrivals(checked.where(F.col("reason").isNull()).drop("reason")))
            _merge(spark, path, valid.persist())
        finally:
            checked.unpersist()
    return write


def _dates(df: DataFrame) -> list[dt.date]:
    # Distinct calendar dates of a batch: bounded by the time span, not by the data volume.
    return [r[0] for r in df.select("event_date").distinct().collect()]


def _merge(spark: SparkSession, path: str, batch: DataFrame) -> None:
    try:
        dates = _dates(batch)
        if not dates:
            return
        if not path_exists(spark, path):
            batch.write.mode("append").partitionBy("event_date").parquet(path)
            return
        stored = (spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(path).where(F.col("event_date").isin(dates))
                  .select("event_id", F.col("received_at").alias("_stored_at")))
        joined = batch.join(stored, "event_id", "left").persist()
        earlier = _dates(joined.where(F.col("received_at") < F.col("_stored_at")))
        fresh = joined.where(F.col("_stored_at").isNull()).drop("_stored_at")
        if earlier:
            checkpoint_root(spark)
            redo = (spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(path).where(F.col("event_date").isin(earlier))
                    .unionByName(batch.where(F.col("event_date").isin(earlier))))
            # The rewrite replaces the files it reads, so cut the lineage first.
            redo = first_arrivals(redo).checkpoint()
            (redo.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date").parquet(path))
            fresh = fresh.where(~F.col("event_date").isin(earlier))
        fresh.write.mode("append").partitionBy("event_date").parquet(path)
        joined.unpersist()
    finally:
        batch.unpersist()


def read_clean_events(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], CLEAN_EVENTS_SCHEMA)
    return spark.read.schema(CLEAN_EVENTS_SCHEMA).parquet(path).select(*CLEAN_EVENTS_SCHEMA.fieldNames())
