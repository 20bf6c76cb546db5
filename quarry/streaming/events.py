"""Streaming operators over raw client events.

Lateness.  A row *counts* for the windowed and session jobs when it arrived at most one hour
after its event time.  The event-time watermark trails the newest event time by two hours:
the lateness bound plus a margin for client clocks that run ahead of the server, so a counted
row is never older than the watermark when it arrives and the watermark only ever expires
state that no counted row can touch again.

Copies.  Redelivered copies of an event share ``event_id`` and ``ts``.  Counted rows are
deduplicated with ``dropDuplicatesWithinWatermark`` on the event-time watermark; a copy that
arrives after the state of its event expired is more than two hours late and does not count.
Jobs without a lateness bound deduplicate on arrival time instead, with a watermark of one
day, the promised maximum distance between copies.

Results that keep changing while the input grows (window counts, running totals) are written
in update mode to a versioned log (:mod:`quarry.streaming.sinks`); results that never change once
emitted (deduplicated rows, joined pairs, enriched rows) go to append-only sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.events import clean_text_key, props_columns
from quarry.functions.time import MICROS_PER_HOUR, micros

# Counted rows arrive at most this long after their event time.
LATENESS_MICROS = MICROS_PER_HOUR
# Event-time watermark delay: the lateness bound plus one hour for clocks ahead of arrival.
EVENT_WATERMARK_HOURS = 2
EVENT_WATERMARK = f"{EVENT_WATERMARK_HOURS} hours"
# Arrival-time watermark for deduplication without a lateness bound: copies arrive within a day.


def delay_micros() -> F.Column:
    return micros("received_at") - micros("ts")


def on_time(stream: DataFrame) -> DataFrame:
    """Rows that arrived within the lateness bound (early rows from fast clocks included)."""
    return stream.where(delay_micros() <= LATENESS_MICROS)


def late(stream: DataFrame) -> DataFrame:
    """Rows that arrived after the lateness bound, with their delay in seconds."""
    return (stream.where(delay_micros() > LATENESS_MICROS)
            .withColumn("delay_seconds", delay_micros() / F.lit(1e6)))


def counted(stream: DataFrame, with_user: bool = False) -> DataFrame:
    """On-time rows, one per event_id, event type trimmed and lower-cased.

    Filtering before deduplication is safe: copies share ``ts`` and the first copy arrives
    first, so when the first copy is late every copy is.
    """
    df = on_time(stream).withColumn("event_type", clean_text_key("event_type"))
    if with_user:
        df = df.where(F.col("user_id").isNotNull())
    return df.withWatermark("ts", EVENT_WATERMARK).dropDuplicatesWithinWatermark(["event_id"])


# --------------------------------------------------------------------------- window counts

def sliding_type_counts(stream: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Counted events per event type in sliding windows aligned to 00:00 UTC."""
    w = F.window("ts", size, slide)
    return (counted(stream).groupBy(w.alias("w"), "event_type").agg(F.count("*").alias("n_events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "n_events"))


def hourly_error_counts(stream: DataFrame) -> DataFrame:
    """Counted events and errors per tumbling UTC hour."""
    return (counted(stream).groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count("*").alias("n_events"),
                 F.count_if(F.col("event_type") == "error").alias("n_errors"))
            .select(F.col("w.start").alias("window_start"), "n_events", "n_errors"))


def error_alerts(counts: DataFrame, min_events: int = 5, min_share: float = 0.15) -> DataFrame:
    """Hours with at least ``min_events`` counted events and an error share above ``min_share``."""
    share = F.col("n_errors") / F.col("n_events")
    return (counts.where(F.col("n_events") >= min_events).withColumn("error_share", share)
            .where(F.col("error_share") > min_share))


def hourly_page_views(stream: DataFrame) -> DataFrame:
    """Counted views per UTC hour and page."""
    views = counted(stream).where((F.col("event_type") == "view") & F.col("page").isNotNull())
    return (views.groupBy(F.window("ts", "1 hour").alias("w"), "page").agg(F.count("*").alias("n_views"))
            .select(F.col("w.start").alias("hour_start"), "page", "n_views"))


def top_pages(views: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed pages of each hour; ties go to the smaller page (byte order).

    The per-hour ranking runs as a window limited to the first ``k`` rows, which Spark plans
    as a per-partition group limit before the shuffle, so only ``k`` rows per hour move.
    """
    w = Window.partitionBy("hour_start").orderBy(F.col("n_views").desc(), F.col("page").asc())
    return (views.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour_start", "rank", "page", "n_views"))


def hourly_distinct_users(stream: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC hour over on-time rows with a user.

    The sketch merges by register maxima, so the estimate is the same for any batch split.
    A relative standard deviation of 1% keeps every hour well inside a 5% error; small hours
    are counted exactly by the sketch's sparse mode.
    """
    rows = on_time(stream).where(F.col("user_id").isNotNull()).withWatermark("ts", EVENT_WATERMARK)
    return (rows.groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
            .select(F.col("w.start").alias("hour_start"), "approx_users"))


# --------------------------------------------------------------------------- joins

def enrich_stream(arrivals: DataFrame, profiles: DataFrame) -> DataFrame:
    """A stream with one row per event joined with the static profile table (left outer: unknown users stay)."""
    dims = profiles.select("user_id", F.upper(F.trim("country")).alias("country"), "plan")
    events = arrivals.select(
        "event_id", "ts", "user_id", clean_text_key("event_type").alias("event_type"))
    return events.join(dims, "user_id", "left").select(
        "event_id", "ts", "user_id", "event_type", "country", "plan")


def _sku_events(stream: DataFrame, event_type: str, prefix: str) -> DataFrame:
    rows = counted(stream, with_user=True).withColumn("sku", props_columns("props")["sku"])
    rows = rows.where((F.col("event_type") == event_type) & F.col("sku").isNotNull())
    return rows.select(F.col("event_id").alias(f"{prefix}_event_id"), F.col("user_id").alias(f"{prefix}_user"),
                       F.col("sku").alias(f"{prefix}_sku"), F.col("ts").alias(f"{prefix}_ts"))


def carts_before_purchases(purchase_stream: DataFrame, cart_stream: DataFrame,
                           within: str = "1 hour") -> DataFrame:
    """Stream-stream inner join: each purchase with the same user's carts of the same item
    in ``[purchase ts - within, purchase ts]``.

    Both sides carry the event-time watermark, and the time bound lets Spark drop a cart
    from state once no future purchase can match it, so state stays bounded.
    """
    p = _sku_events(purchase_stream, "purchase", "p")
    c = _sku_events(cart_stream, "add_to_cart", "c")
    cond = ((F.col("p_user") == F.col("c_user")) & (F.col("p_sku") == F.col("c_sku"))
            & (F.col("c_ts") >= F.col("p_ts") - F.expr(f"INTERVAL {within}"))
            & (F.col("c_ts") <= F.col("p_ts")))
    return p.join(c, cond, "inner").select(
        F.col("p_event_id").alias("purchase_event_id"), F.col("c_event_id").alias("cart_event_id"),
        F.col("p_user").alias("user_id"), F.col("p_sku").alias("sku"),
        ((micros("p_ts") - micros("c_ts")) / F.lit(1e6)).alias("seconds_between"))


# --------------------------------------------------------------------------- running state

def running_user_totals(arrivals: DataFrame) -> DataFrame:
    """Per-user totals of a stream with one row per event, kept in the streaming aggregation state (update mode).

    The aggregation is partial before the shuffle, so a user with a large share of the
    events sends one partial row per task, not every event, to its state partition.
    """
    rows = arrivals.where(F.col("user_id").isNotNull())
    is_purchase = clean_text_key("event_type") == "purchase"
    return rows.groupBy("user_id").agg(
        F.count("*").alias("n_events"), F.count_if(is_purchase).alias("n_purchases"),
        F.sum(F.when(is_purchase, F.col("value"))).alias("revenue"), F.max("ts").alias("last_ts"))
