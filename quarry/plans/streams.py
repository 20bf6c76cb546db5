"""Streaming jobs over the raw event table and the profile change feed.

Each job reads its table as a file stream, runs until the input available now is processed
(``availableNow``) and returns its result table read back as a batch DataFrame.  Every job
keeps its checkpoint and outputs in one folder, ``out``; running a job again with the same
folder after more files arrived (or after a stop) resumes from the checkpoint without losing
or repeating rows.  A fresh folder under the shared checkpoint folder is used by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.time import MICROS_PER_MINUTE, utc_hour
from quarry.plans.events import _KNOWN, _OBJ, _ONE_COPY, _str_key
from quarry.plans.profiles import APPLIED_PROFILES_SQL
from quarry.plans.tables import load
from quarry.session import prepare, work_dir
from quarry.sources import profile_store
from quarry.sources.tables import SCHEMAS
from quarry.streaming import events as se
from quarry.streaming import carts, sessions, sinks, tables
from quarry.streaming.sources import table_stream


def _folder(spark: SparkSession, job: str, out: str | None) -> str:
    prepare(spark)
    return out or work_dir(spark, job)


def _events(spark: SparkSession, root: str, files_per_batch: int | None) -> DataFrame:
    return table_stream(spark, root, "app_events", files_per_batch)


def _run_versioned(spark: SparkSession, result: DataFrame, out: str, name: str) -> None:
    sinks.run_available(result.writeStream.outputMode("update").foreachBatch(sinks.versioned_log(f"{out}/{name}")),
                        f"{out}/_checkpoints/{name}")


# Rows counted by the windowed jobs: on time (at most an hour after ts), one copy per event.
_COUNTED = f"""SELECT * FROM ({_ONE_COPY}) WHERE received_at - ts <= INTERVAL 1 HOUR"""

STREAM_DEDUP_SQL = """
SELECT DISTINCT ON (event_id) * FROM app_events
ORDER BY event_id, received_at, ts NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST, page NULLS FIRST,
         value NULLS FIRST, props NULLS FIRST
"""


def _first_arrivals(spark: SparkSession, root: str, out: str, files_per_batch: int | None) -> str:
    """Append the first arrival of every event to ``out``/events; returns that folder.

    Nothing is dropped for being late: files may come in any order.
    """
    writer = _events(spark, root, files_per_batch).writeStream.foreachBatch(
        tables.append_first_arrivals(spark, f"{out}/events"))
    sinks.run_available(writer, f"{out}/_checkpoints/dedup")
    return f"{out}/events"


def _each_event_once(spark: SparkSession, root: str, out: str, files_per_batch: int | None) -> DataFrame:
    """A stream over the first arrivals, which holds no deduplication state of its own."""
    path = _first_arrivals(spark, root, out, files_per_batch)
    return spark.readStream.schema(tables.ARRIVALS_SCHEMA).parquet(path)


def stream_dedup(spark: SparkSession, root: str, out: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """The first arrival of every event, appended once, from a stream in arrival order."""
    out = _folder(spark, "stream_dedup", out)
    return tables.read_first_arrivals(spark, _first_arrivals(spark, root, out, files_per_batch))


STREAM_WINDOWS_SQL = f"""
WITH c AS ({_COUNTED}),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start, event_type
      FROM c, range(4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS n_events
FROM w GROUP BY ALL
"""

WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("event_type", T.StringType()), T.StructField("n_events", T.LongType())])
LATE_ROWS = T.StructType(SCHEMAS["app_events"].fields + [T.StructField("delay_seconds", T.DoubleType())])


def stream_windows(spark: SparkSession, root: str, out: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Sliding hourly counts per event type (every 15 minutes); late rows to a side output."""
    out = _folder(spark, "stream_windows", out)
    _run_versioned(spark, se.sliding_type_counts(_events(spark, root, files_per_batch)), out, "counts")
    late = se.late(_events(spark, root, files_per_batch))
    sinks.run_available(late.writeStream.foreachBatch(sinks.batch_folder(f"{out}/late")),
                        f"{out}/_checkpoints/late")
    return sinks.latest_versions(spark, f"{out}/counts", WINDOW_COUNTS, ["window_start", "event_type"])


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The late side output of :func:`stream_windows` run with folder ``out``."""
    return sinks.read_side_output(spark, f"{out}/late", LATE_ROWS)


STREAM_ERROR_ALERTS_SQL = f"""
WITH c AS ({_COUNTED}),
h AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS n_events,
             count(*) FILTER (WHERE event_type = 'error') AS n_errors FROM c GROUP BY 1)
SELECT window_start, n_events, n_errors, n_errors / n_events AS error_share FROM h
WHERE n_events >= 5 AND n_errors / n_events > 0.15
"""

ERROR_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("n_events", T.LongType()),
    T.StructField("n_errors", T.LongType())])


def stream_error_alerts(spark: SparkSession, root: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Tumbling UTC hours with at least five counted events and an error share above 15%."""
    out = _folder(spark, "stream_error_alerts", out)
    _run_versioned(spark, se.hourly_error_counts(_events(spark, root, files_per_batch)), out, "counts")
    return se.error_alerts(sinks.latest_versions(spark, f"{out}/counts", ERROR_COUNTS, ["window_start"]))


STREAM_TOP_PAGES_SQL = f"""
WITH c AS (SELECT * FROM ({_COUNTED}) WHERE event_type = 'view' AND page IS NOT NULL),
v AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, page, count(*) AS n_views FROM c GROUP BY ALL)
SELECT hour_start, rank, page, n_views FROM (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n_views DESC, page)::INT AS rank FROM v)
WHERE rank <= 5
"""

PAGE_VIEWS = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("page", T.StringType()),
    T.StructField("n_views", T.LongType())])


def stream_top_pages(spark: SparkSession, root: str, out: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """The five most viewed pages of every UTC hour."""
    out = _folder(spark, "stream_top_pages", out)
    _run_versioned(spark, se.hourly_page_views(_events(spark, root, files_per_batch)), out, "views")
    return se.top_pages(sinks.latest_versions(spark, f"{out}/views", PAGE_VIEWS, ["hour_start", "page"]))


HOURLY_USERS = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("approx_users", T.LongType())])

# Exact distinct users per hour over the rows the estimate counts; the estimate must stay
# within 5% of it.
EXACT_HOURLY_USERS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(DISTINCT user_id) AS n_users
FROM app_events WHERE received_at - ts <= INTERVAL 1 HOUR AND user_id IS NOT NULL GROUP BY 1
"""


def stream_distinct_users_approx(spark: SparkSession, root: str, out: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Estimated distinct users per UTC hour (HyperLogLog++ in the aggregation state)."""
    out = _folder(spark, "stream_distinct_users", out)
    _run_versioned(spark, se.hourly_distinct_users(_events(spark, root, files_per_batch)), out, "users")
    return sinks.latest_versions(spark, f"{out}/users", HOURLY_USERS, ["hour_start"])


STREAM_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_COUNTED}) WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS last_event_at, count(*) AS n_events
FROM s GROUP BY user_id, sid
"""


def stream_sessions(spark: SparkSession, root: str, out: str | None = None,
                    files_per_batch: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """User sessions closed by more than ``gap_minutes`` without an event."""
    out = _folder(spark, "stream_sessions", out)
    events = se.counted(_events(spark, root, files_per_batch), with_user=True).select("user_id", "ts")
    writer = events.writeStream.foreachBatch(
        sessions.keep_sessions(spark, f"{out}/sessions", gap_minutes * MICROS_PER_MINUTE))
    sinks.run_available(writer, f"{out}/_checkpoints/sessions")
    return sessions.read_sessions(spark, f"{out}/sessions")


STREAM_ENRICH_SQL = f"""
SELECT e.event_id, e.ts, e.user_id, e.event_type, upper(trim(p.country)) AS country, p.plan
FROM ({_ONE_COPY}) e LEFT JOIN user_profiles p ON e.user_id = p.user_id
"""

ENRICHED = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("plan", T.StringType())])


def stream_enrich(spark: SparkSession, root: str, out: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Each event once, with its user's country and plan from the static profile table."""
    out = _folder(spark, "stream_enrich", out)
    enriched = se.enrich_stream(_each_event_once(spark, root, out, files_per_batch), load(spark, root, "user_profiles"))
    sinks.run_available(enriched.writeStream.format("parquet").option("path", f"{out}/enriched"),
                        f"{out}/_checkpoints/enrich")
    return spark.read.schema(ENRICHED).parquet(f"{out}/enriched")


STREAM_INTERVAL_JOIN_SQL = f"""
WITH c AS (SELECT *, {_str_key(_OBJ, 'sku')} AS sku FROM ({_COUNTED}) WHERE user_id IS NOT NULL),
p AS (SELECT * FROM c WHERE event_type = 'purchase' AND sku IS NOT NULL),
a AS (SELECT * FROM c WHERE event_type = 'add_to_cart' AND sku IS NOT NULL)
SELECT p.event_id AS purchase_event_id, a.event_id AS cart_event_id, p.user_id, p.sku,
       (epoch_us(p.ts) - epoch_us(a.ts)) / 1e6 AS seconds_between
FROM p JOIN a ON a.user_id = p.user_id AND a.sku = p.sku
             AND a.ts >= p.ts - INTERVAL 1 HOUR AND a.ts <= p.ts
"""

CART_PAIRS = T.StructType([
    T.StructField("purchase_event_id", T.LongType()), T.StructField("cart_event_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("sku", T.StringType()),
    T.StructField("seconds_between", T.DoubleType())])


def stream_interval_join(spark: SparkSession, root: str, out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Purchases paired with the same user's carts of the same item in the hour before."""
    out = _folder(spark, "stream_interval_join", out)
    pairs = se.carts_before_purchases(_events(spark, root, files_per_batch), _events(spark, root, files_per_batch))
    sinks.run_available(pairs.writeStream.format("parquet").option("path", f"{out}/pairs"),
                        f"{out}/_checkpoints/pairs")
    return spark.read.schema(CART_PAIRS).parquet(f"{out}/pairs")


STREAM_RUNNING_STATE_SQL = f"""
SELECT user_id, count(*) AS n_events, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       sum(value) FILTER (WHERE event_type = 'purchase') AS revenue, max(ts) AS last_ts
FROM ({_ONE_COPY}) WHERE user_id IS NOT NULL GROUP BY 1
"""

USER_TOTALS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("n_events", T.LongType()),
    T.StructField("n_purchases", T.LongType()), T.StructField("revenue", T.DoubleType()),
    T.StructField("last_ts", T.TimestampType())])


def stream_running_state(spark: SparkSession, root: str, out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per-user event count, purchases, revenue and last event time, kept in streaming state."""
    out = _folder(spark, "stream_running_state", out)
    _run_versioned(spark, se.running_user_totals(_each_event_once(spark, root, out, files_per_batch)), out, "totals")
    return sinks.latest_versions(spark, f"{out}/totals", USER_TOTALS, ["user_id"])


INGESTED_EVENTS_SQL = f"""
WITH v AS (SELECT *, {_OBJ} AS obj FROM ({_ONE_COPY})
           WHERE event_type IN {_KNOWN} AND (props IS NULL OR {_OBJ} IS NOT NULL))
SELECT event_id, ts, received_at, user_id, event_type, page, value,
       {_str_key('obj', 'device')} AS device, {_str_key('obj', 'sku')} AS sku, {_str_key('obj', 'q')} AS q,
       CASE WHEN json_type(obj, '$.code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(obj, '$.code') AS INTEGER) END AS code,
       ts::DATE AS event_date
FROM v
"""


def ingest_event_stream(spark: SparkSession, root: str, out: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Validated, deduplicated events in a table partitioned by event date; rejects quarantined."""
    out = _folder(spark, "ingest_events", out)
    writer = _events(spark, root, files_per_batch).writeStream.foreachBatch(
        tables.merge_clean_events(spark, f"{out}/events", f"{out}/quarantine"))
    sinks.run_available(writer, f"{out}/_checkpoints/ingest")
    return tables.read_clean_events(spark, f"{out}/events")


def quarantined_events(spark: SparkSession, out: str) -> DataFrame:
    """Rows rejected by :func:`ingest_event_stream` run with folder ``out``, with their reason."""
    return sinks.read_side_output(spark, f"{out}/quarantine", tables.QUARANTINE_SCHEMA)


STREAM_PROFILE_UPSERT_SQL = APPLIED_PROFILES_SQL


def stream_profile_upsert(spark: SparkSession, root: str, out: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """The profile table after merging the change feed batch by batch, exactly once."""
    out = _folder(spark, "stream_profile_upsert", out)
    table_dir = f"{out}/profiles"
    if not profile_store.exists(spark, table_dir):
        profile_store.create(spark, table_dir, load(spark, root, "user_profiles"))
    changes = table_stream(spark, root, "profile_changes", files_per_batch)
    writer = changes.writeStream.foreachBatch(lambda batch, _: profile_store.merge(spark, table_dir, batch))
    sinks.run_available(writer, f"{out}/_checkpoints/changes")
    return profile_store.current(spark, table_dir)


LATE_HOURS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS arrival_hour, count(*) AS n_late,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM app_events WHERE received_at - ts > INTERVAL 1 HOUR GROUP BY 1
"""

LATE_HOURS = T.StructType([
    T.StructField("arrival_hour", T.TimestampType()), T.StructField("n_late", T.LongType()),
    T.StructField("max_delay_seconds", T.DoubleType())])


def stream_late_arrivals_by_hour(spark: SparkSession, root: str, out: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Late rows to a side output, and how many arrived in each hour with their worst delay."""
    out = _folder(spark, "stream_late_arrivals", out)

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.batch_folder(f"{out}/late")(se.late(batch), batch_id)
        late = spark.read.schema(LATE_ROWS).parquet(f"{out}/late/batch_id={batch_id}")
        hours = late.groupBy(utc_hour("received_at").alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("n_late"), F.max("delay_seconds").alias("max_delay_seconds"))
        sinks.batch_folder(f"{out}/hours")(hours, batch_id)

    sinks.run_available(_events(spark, root, files_per_batch).writeStream.foreachBatch(write), f"{out}/_checkpoints/late")
    return (sinks.read_side_output(spark, f"{out}/hours", LATE_HOURS).groupBy("arrival_hour")
            .agg(F.sum("n_late").alias("n_late"), F.max("max_delay_seconds").alias("max_delay_seconds")))


ABANDONED_CARTS_SQL = f"""
WITH c AS (SELECT event_id, user_id, event_type, ts, {_str_key(_OBJ, 'sku')} AS sku FROM ({_COUNTED})
           WHERE user_id IS NOT NULL)
SELECT event_id, user_id, sku, ts FROM c
WHERE event_type = 'add_to_cart' AND sku IS NOT NULL
  AND ts + INTERVAL 150 MINUTE < (SELECT max(received_at) FROM app_events)
  AND NOT EXISTS (SELECT 1 FROM c b WHERE b.event_type = 'purchase' AND b.user_id = c.user_id AND b.sku = c.sku
                  AND b.ts BETWEEN c.ts AND c.ts + INTERVAL 90 MINUTE)
"""


def stream_cart_abandonment(spark: SparkSession, root: str, out: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Carted items that their user did not buy within 90 minutes."""
    out = _folder(spark, "stream_carts", out)
    sinks.run_available(_events(spark, root, files_per_batch).writeStream.foreachBatch(carts.settle_carts(spark, out)),
                        f"{out}/_checkpoints/carts")
    return sinks.read_side_output(spark, f"{out}/abandoned", T.StructType.fromDDL(carts.ABANDONED))
