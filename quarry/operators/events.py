"""Operators over client events (``event_id, ts, received_at, user_id, event_type, page, value, props``).

Redelivered copies share an ``event_id`` and agree in every column but ``received_at``, so
"one copy per event" is a hash aggregation on ``event_id`` with map-side combining.  Per-user
ordered work goes through :mod:`quarry.operators.ordered` or through time-bucket replication,
so that a user holding a large share of all events is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.events import KNOWN_EVENT_TYPES, clean_text_key, props_columns
from quarry.functions.time import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, bucket, micros,
                                   monday_of, seconds_between, utc_date, utc_hour)
from quarry.operators import ordered
from quarry.operators.similarity import pairs_by_key
from quarry.session import stored

EVENT_COLUMNS = ["event_id", "ts", "received_at", "user_id", "event_type", "page", "value", "props"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest ``received_at``.

    Copies are promised to agree in every other column; should they not, the rest of the row
    breaks the tie, so the choice never depends on task or file order.  The minimum of a struct
    is a partial (map-side) aggregation on event_id.
    """
    others = [c for c in events.columns if c not in ("event_id", "received_at")]
    agg = events.groupBy("event_id").agg(
        F.min(F.struct(*[F.col(c) for c in ["received_at", *others]])).alias("_row"))
    return agg.select("event_id", *[F.col("_row")[c].alias(c) for c in others],
                      F.col("_row.received_at").alias("received_at")).select(*events.columns)


def typed(events: DataFrame) -> DataFrame:
    """Event type trimmed and lower-cased in place."""
    return events.withColumn("event_type", clean_text_key("event_type"))


def clean_events(events: DataFrame, known_only: bool = False, with_user: bool = False) -> DataFrame:
    """One copy per event_id (:func:`first_arrivals`), normalized type, without ``received_at``.

    Optionally only known types or only rows with a user.  Those filters apply to the chosen
    copy, after deduplication, so that copies that disagree cannot change which copy counts.
    """
    df = typed(first_arrivals(events)).drop("received_at")
    if with_user:
        df = df.where(F.col("user_id").isNotNull())
    if known_only:
        df = df.where(F.col("event_type").isin(KNOWN_EVENT_TYPES))
    return df


def purchases(events: DataFrame, with_user: bool = True, with_value: bool = False) -> DataFrame:
    df = clean_events(events, with_user=with_user).where(F.col("event_type") == "purchase")
    return df.where(F.col("value").isNotNull()) if with_value else df


# --------------------------------------------------------------------------- properties

def extract_properties(events: DataFrame) -> DataFrame:
    """Typed JSON properties of every stored row; malformed or non-object props give nulls."""
    cols = props_columns("props")
    return events.select("event_id", "received_at", *[v.alias(k) for k, v in cols.items()])


# --------------------------------------------------------------------------- time grids

def resample_hourly(events: DataFrame) -> DataFrame:
    """Hourly count and mean value per known type on a full grid, mean filled forward.

    The grid has (hours in the span) x (seven types) rows, bounded by time, not by data;
    only the per-hour partial aggregate touches the events.
    """
    ev = clean_events(events, known_only=True).withColumn("hour_start", utc_hour("ts"))
    agg = ev.groupBy("event_type", "hour_start").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("value").alias("mean_value"))
    span = ev.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = (span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
            .select("hour_start", F.explode(F.array(*[F.lit(t) for t in KNOWN_EVENT_TYPES])).alias("event_type")))
    w = Window.partitionBy("event_type").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(agg, ["event_type", "hour_start"], "left")
            .select("event_type", "hour_start",
                    F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
                    "mean_value",
                    F.last("mean_value", ignorenulls=True).over(w).alias("filled_value")))


# --------------------------------------------------------------------------- per-user time windows

def _replicate_forward(df: DataFrame, ts: str, width: int) -> DataFrame:
    """Each row in its own bucket (``_own`` true) and again in the next bucket as context.

    A window of length <= ``width`` that ends at a row then lies inside that row's bucket
    partition, so range windows can run per (key, bucket) instead of per key.
    """
    b = F.floor(micros(ts) / width)
    return df.withColumn("_b", F.explode(F.array(
        F.struct(b.alias("bucket"), F.lit(True).alias("own")),
        F.struct((b + 1).alias("bucket"), F.lit(False).alias("own"))))) \
        .select("*", F.col("_b.bucket").alias(ordered.BUCKET), F.col("_b.own").alias("_own")).drop("_b")


def rolling_purchases(events: DataFrame, span_seconds: int = 24 * 3600) -> DataFrame:
    """Per purchase: the user's purchase count and value sum with ts in [ts - span, ts]."""
    p = purchases(events).select("user_id", "event_id", "ts", "value")
    width = max(span_seconds * MICROS_PER_SECOND, MICROS_PER_HOUR)
    r = _replicate_forward(p, "ts", width).withColumn("_us", micros("ts"))
    w = (Window.partitionBy("user_id", ordered.BUCKET).orderBy("_us")
         .rangeBetween(-span_seconds * MICROS_PER_SECOND, Window.currentRow))
    return (r.withColumn("n_24h", F.count(F.lit(1)).over(w))
            .withColumn("value_24h", F.sum("value").over(w))
            .where("_own")
            .select("user_id", "event_id", "ts", F.col("n_24h").cast("bigint"), "value_24h"))


def asof_latest_view(events: DataFrame, tolerance_seconds: int = 30 * 60) -> DataFrame:
    """Each purchase with the same user's latest view at or before it, within the tolerance.

    Views and purchases are merged into one ordered stream per (user, bucket); views are also
    copied into the next bucket so every view within the tolerance is in the purchase's bucket.
    Views sort before purchases at equal ts, and by event_id, so ``last`` picks the larger id.
    """
    ev = clean_events(events, with_user=True)
    views = ev.where(F.col("event_type") == "view").select(
        "user_id", "ts", "event_id", "page", F.lit(0).alias("_kind"))
    buys = ev.where(F.col("event_type") == "purchase").select(
        "user_id", "ts", "event_id", "page", F.lit(1).alias("_kind"))
    width = max(tolerance_seconds * MICROS_PER_SECOND, MICROS_PER_HOUR)
    b = F.floor(micros("ts") / width)
    v = _replicate_forward(views, "ts", width)
    p = buys.withColumn(ordered.BUCKET, b).withColumn("_own", F.lit(True))
    both = v.unionByName(p)
    w = (Window.partitionBy("user_id", ordered.BUCKET).orderBy("ts", "_kind", "event_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    view_rec = F.when(F.col("_kind") == 0, F.struct(F.col("ts").alias("vts"), F.col("event_id").alias("vid"),
                                                    F.col("page").alias("vpage")))
    out = (both.withColumn("_v", F.last(view_rec, ignorenulls=True).over(w))
           .where((F.col("_kind") == 1) & F.col("_own"))
           .withColumn("_gap", seconds_between("ts", "_v.vts")))
    ok = F.col("_v").isNotNull() & (F.col("_gap") <= tolerance_seconds)
    return out.select("event_id", "user_id", "ts",
                      F.when(ok, F.col("_v.vid")).alias("view_event_id"),
                      F.when(ok, F.col("_v.vpage")).alias("view_page"),
                      F.when(ok, F.col("_gap")).alias("seconds_since_view"))


def sessionize(events: DataFrame, gap_seconds: int = 30 * 60,
               bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Sessions per user that end after a pause longer than ``gap_seconds``.

    The gap to the previous event and the start of the open session are carried across
    hour buckets, so a very active user is processed by many tasks.
    """
    ev = (clean_events(events, with_user=True)
          .select("user_id", "event_id", "ts", (F.col("event_type") == "purchase").alias("_buy")))
    ev = ordered.with_bucket(ev, "ts", bucket_micros)
    order = ["ts", "event_id"]
    ev = ordered.previous_value(ev, ["user_id"], order, "ts", "_prev_ts")
    new = F.col("_prev_ts").isNull() | (seconds_between("ts", "_prev_ts") > gap_seconds)
    ev = ev.withColumn("_start", F.when(new, F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("id"))))
    ev = ordered.fill_forward(ev, ["user_id"], order, "_start", "_session")
    return (ev.groupBy("user_id", F.col("_session.id").alias("first_event_id"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count_if("_buy").alias("n_purchases"))
            .select("user_id", "first_event_id", "session_start", "session_end", "n_events", "n_purchases"))


# --------------------------------------------------------------------------- user journeys

def funnel(events: DataFrame, within_seconds: int = 24 * 3600) -> DataFrame:
    """Users reaching view -> add_to_cart -> purchase, in order, within a window of first view.

    Events meet a user's window by time slot (a quarter of the window), so a very active user
    is spread over many tasks and only events in the window's slots are compared.
    """
    ev = clean_events(events, with_user=True).select("user_id", "event_type", "ts")
    slot = max(within_seconds * MICROS_PER_SECOND // 4, MICROS_PER_SECOND)

    def inside(event_type: str, window: DataFrame, begin: str) -> DataFrame:
        slots = F.explode(F.sequence(bucket(begin, slot), bucket("until", slot)))
        return (ev.where(F.col("event_type") == event_type).withColumn("_slot", bucket("ts", slot))
                .join(window.withColumn("_slot", slots), ["user_id", "_slot"])
                .where(F.col("ts").between(F.col(begin), F.col("until"))))

    entry = (ev.where(F.col("event_type") == "view").groupBy("user_id").agg(F.min("ts").alias("entry"))
             .withColumn("until", F.col("entry") + F.make_dt_interval(secs=F.lit(within_seconds))))
    carts = (inside("add_to_cart", entry, "entry")
             .groupBy("user_id").agg(F.min("ts").alias("cart"), F.min("until").alias("until")))
    buys = inside("purchase", carts, "cart").select("user_id").distinct()
    counts = [entry.select(F.lit(1).alias("step"), F.lit("view").alias("step_name"), F.count(F.lit(1)).alias("n_users")),
              carts.select(F.lit(2), F.lit("add_to_cart"), F.count(F.lit(1))),
              buys.select(F.lit(3), F.lit("purchase"), F.count(F.lit(1)))]
    out = counts[0].unionAll(counts[1]).unionAll(counts[2])
    return out.select(F.col("step").cast("int"), "step_name", F.col("n_users").cast("bigint"))


def bought_together(events: DataFrame, k: int = 5) -> DataFrame:
    """For each item the ``k`` other items that most of its buyers also bought (ties: smaller sku).

    A user counts once for an item.  Pairs are made in one direction and counted before they
    are mirrored.  The items of a user who bought very many are paired in blocks, by many tasks.
    """
    buys = (purchases(events).select("user_id", props_columns("props")["sku"].alias("sku"))
            .where(F.col("sku").isNotNull()).distinct().transform(stored))
    buyers = buys.groupBy("sku").agg(F.count(F.lit(1)).alias("_buyers"))
    both = (pairs_by_key(buys, "user_id", "sku")
            .groupBy(F.least("a.sku", "b.sku").alias("sku"), F.greatest("a.sku", "b.sku").alias("other_sku")).agg(F.count(F.lit(1)).alias("n_users")))
    sides = F.explode(F.array(F.struct(F.col("sku").alias("a"), F.col("other_sku").alias("b")),
                              F.struct(F.col("other_sku").alias("a"), F.col("sku").alias("b"))))
    pairs = both.select(sides.alias("p"), "n_users").select(
        F.col("p.a").alias("sku"), F.col("p.b").alias("other_sku"), "n_users")
    w = Window.partitionBy("sku").orderBy(F.col("n_users").desc(), "other_sku")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).join(buyers, "sku")
            .select("sku", "rank", "other_sku", "n_users", (F.col("n_users") / F.col("_buyers")).alias("share")))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Active users by first-seen week (Monday) and whole weeks since."""
    uw = (events.where(F.col("user_id").isNotNull())
          .select("user_id", monday_of(utc_date("ts")).alias("week")).distinct())
    first = uw.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (uw.join(first, "user_id")
           .withColumn("age_weeks", (F.datediff("week", "cohort_week") / 7).cast("int"))
           .groupBy("cohort_week", "age_weeks").agg(F.count(F.lit(1)).alias("active_users")))
    return act.join(sizes, "cohort_week").select("cohort_week", "age_weeks", "cohort_size", "active_users")


def daily_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """DAU, trailing ``days``-day active users, and their ratio for every date in the span.

    Each distinct (user, date) is spread over the ``days`` dates whose trailing window holds it;
    this multiplies distinct user-days by a constant instead of ordering anything per user.
    """
    ud = (events.where(F.col("user_id").isNotNull())
          .select("user_id", utc_date("ts").alias("event_date")).distinct())
    span = ud.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    dau = ud.groupBy("event_date").agg(F.count(F.lit(1)).alias("dau"))
    wau = (ud.select("user_id", F.explode(F.sequence(F.col("event_date"),
                                                     F.date_add("event_date", days - 1))).alias("event_date"))
           .distinct().groupBy("event_date").agg(F.count(F.lit(1)).alias("wau")))
    out = grid.join(dau, "event_date", "left").join(wau, "event_date", "left")
    dau_c = F.coalesce("dau", F.lit(0)).cast("bigint")
    wau_c = F.coalesce("wau", F.lit(0)).cast("bigint")
    return out.select("event_date", dau_c.alias("dau"), wau_c.alias("wau"),
                      F.when(wau_c > 0, dau_c / wau_c).alias("stickiness"))


def late_arrival_report(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC event date: events, late events, their share, worst delay and redeliveries."""
    per_event = events.groupBy("event_id").agg(
        F.min("received_at").alias("arrival"), F.first("ts").alias("ts"),
        F.count(F.lit(1)).alias("copies"))
    delay = seconds_between("arrival", "ts")
    return (per_event.groupBy(utc_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(delay > late_seconds).alias("n_late"),
                 F.max(delay).alias("max_delay_seconds"),
                 F.count_if(F.col("copies") > 1).alias("n_redelivered"))
            .select("event_date", "n_events", "n_late", (F.col("n_late") / F.col("n_events")).alias("late_share"),
                    "max_delay_seconds", "n_redelivered"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """One row per user: first/last activity, counts, revenue, active days and main device."""
    ev = clean_events(events, with_user=True)
    buy = F.col("event_type") == "purchase"
    main = ev.groupBy("user_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"), F.count_if(buy).alias("n_purchases"),
        F.sum(F.when(buy, F.col("value"))).alias("revenue"),
        F.count_distinct(utc_date("ts")).alias("n_active_days"))
    devices = (ev.select("user_id", props_columns("props")["device"].alias("device"))
               .where(F.col("device").isNotNull())
               .groupBy("user_id", "device").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("user_id").agg(F.min_by("device", F.struct(-F.col("n"), F.col("device"))).alias("top_device")))
    return main.join(devices, "user_id", "left").select(
        "user_id", "first_seen", "last_seen", "n_events", "n_purchases", "revenue", "n_active_days", "top_device")


# --------------------------------------------------------------------------- lookups

def enrich_with_profiles(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left lookup of every event row on the profile table, flagging unknown users.

    Rows without a user match nothing; a hot user's rows can be split by adaptive execution.
    """
    prof = profiles.select("user_id", F.upper(F.trim("country")).alias("country"), "plan",
                           F.lit(True).alias("matched"))
    return events.select("event_id", "ts", "user_id").join(prof, "user_id", "left").select(
        "event_id", "ts", "user_id", "country", "plan", F.coalesce("matched", F.lit(False)).alias("matched"))


def membership(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every row with a user, flagged by whether the user has a profile (semi/anti split in one pass)."""
    keys = profiles.select("user_id", F.lit(True).alias("has_profile"))
    return (events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "event_type")
            .join(keys, "user_id", "left")
            .select("event_id", "user_id", "event_type", F.coalesce("has_profile", F.lit(False)).alias("has_profile")))


# --------------------------------------------------------------------------- aggregates

def summarize_by_type(events: DataFrame) -> DataFrame:
    """Rows, distinct events, distinct users, and value total and mean over one copy per event."""
    typed_events = typed(events)
    counts = typed_events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"))
    values = clean_events(events).groupBy("event_type").agg(
        F.sum("value").alias("total_value"), F.avg("value").alias("mean_value"))
    return counts.join(values, "event_type", "left").select(
        "event_type", "n_rows", "n_events", "n_users", "total_value", "mean_value")


def revenue_subtotals(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchase revenue by (country, plan), per country, and in total, tagged by level."""
    p = purchases(events, with_user=True).select("user_id", "value")
    prof = profiles.select("user_id", F.upper(F.trim("country")).alias("country"), "plan")
    j = p.join(prof, "user_id")
    gid = F.grouping_id("country", "plan")
    return (j.rollup("country", "plan")
            .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("value").alias("revenue"), gid.alias("_gid"))
            .select("country", "plan",
                    F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
                    "n_purchases", "revenue"))


def daily_type_counts_wide(events: DataFrame) -> DataFrame:
    """Distinct events per UTC date with any event, one column per known type.

    The pivot values are given explicitly, so Spark needs no extra pass to find them; other
    types keep their date in the output but are not counted.
    """
    long = typed(events).select(utc_date("ts").alias("event_date"), "event_type", "event_id").distinct()
    wide = long.groupBy("event_date").pivot("event_type", KNOWN_EVENT_TYPES).agg(F.count(F.lit(1)))
    return wide.select("event_date", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(f"n_{t}")
                                       for t in KNOWN_EVENT_TYPES])


def wide_to_long(wide: DataFrame) -> DataFrame:
    """Inverse of :func:`daily_type_counts_wide`: (event_date, event_type, n) rows, zeros dropped."""
    cols = [f"n_{t}" for t in KNOWN_EVENT_TYPES]
    long = wide.unpivot("event_date", cols, "column", "n")
    return (long.where(F.col("n") != 0)
            .select("event_date", F.expr("substring(column, 3)").alias("event_type"), "n"))


def exact_quantiles(df: DataFrame, by: str, value: str, probs: list[float]) -> DataFrame:
    """Exact percentiles (linear interpolation between closest ranks) per group.

    Values are first counted per (group, distinct value) with a partial aggregation.  Counts of
    range partitions then tell which of them hold each rank, and only those are sorted, so no
    task ever holds a group's values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    near = ordered.running_counts(counts, [by], value, "_c", probs)
    # A value occupies the 0-based ranks from _below on; rank r picks the value that holds it.
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_total") - 1)
        at_lo, at_hi = (F.max(F.when((F.col("_below") <= r) & (r < F.col("_below") + F.col("_c")), F.col(value)))
                        for r in (F.floor(pos), F.ceil(pos)))
        aggs.append((at_lo + (at_hi - at_lo) * F.max(pos - F.floor(pos))).alias(f"q{i}"))
    return near.groupBy(by).agg(*aggs)


def profile_values(events: DataFrame) -> DataFrame:
    """Exact profile of ``value`` per normalized event type over all stored rows."""
    ev = typed(events).select("event_type", "value")
    stats = ev.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("stddev_value"))
    q = exact_quantiles(ev, "event_type", "value", [0.5, 0.9]).select(
        "event_type", F.col("q0").alias("median_value"), F.col("q1").alias("p90_value"))
    return stats.join(q, "event_type", "left").select(
        "event_type", "n_rows", "n_null", "min_value", "max_value", "mean_value", "stddev_value",
        "median_value", "p90_value")


def daily_sketches(events: DataFrame, rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily distinct users (HyperLogLog++) and approximate median purchase value.

    Both are mergeable sketches built map-side; ``rsd`` 0.01 keeps the error far below 5%, and
    ``accuracy`` 10,000 bounds the median's rank error to 0.01% of the day's purchases.
    """
    ev = events.select("event_id", "ts", "received_at", "user_id", "event_type", "value")
    users = ev.groupBy(utc_date("ts").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    buys = (clean_events(ev).where((F.col("event_type") == "purchase") & F.col("value").isNotNull())
            .groupBy(utc_date("ts").alias("event_date"))
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("approx_median_value")))
    return users.join(buys, "event_date", "left").select("event_date", "approx_users", "approx_median_value")


def top_users_by_country(events: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the highest purchase revenue in each country (null country is a group)."""
    rev = purchases(events, with_user=True).groupBy("user_id").agg(F.sum("value").alias("revenue"))
    prof = profiles.select("user_id", F.upper(F.trim("country")).alias("country"))
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc_nulls_last(), F.col("user_id"))
    return (rev.join(prof, "user_id").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("country", "rank", "user_id", "revenue"))


def running_purchase_metrics(events: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Per user, in (ts, event_id) order: running total, 3-purchase moving mean, change from previous."""
    p = purchases(events, with_user=True, with_value=True).select("user_id", "event_id", "ts", "value")
    p = ordered.with_bucket(p, "ts", bucket_micros)
    order = ["ts", "event_id"]
    p = ordered.prefix_sum(p, ["user_id"], order, "value", "running_total")
    p = ordered.previous_values(p, ["user_id"], order, "value", 2, "_prev")
    window = F.concat("_prev", F.array("value"))
    return p.select(
        "user_id", "event_id", "ts", "value", "running_total",
        (F.aggregate(window, F.lit(0.0), lambda a, x: a + x) / F.size(window)).alias("moving_avg_3"),
        (F.col("value") - F.when(F.size("_prev") > 0, F.element_at("_prev", -1))).alias("delta"))


# --------------------------------------------------------------------------- data quality

def constraint_violations(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows (copies included) breaking each data-quality rule, one row per rule.

    Rule counts are first summed per event_id (the repeated-id rule needs that grouping
    anyway) and then over the whole table, both as partial aggregations.
    """
    keys = profiles.select("user_id", F.lit(True).alias("_known"))
    flagged = events.join(keys, "user_id", "left")
    props_valid = props_columns("props")["props_valid"]
    delay = micros("received_at") - micros("ts")
    rules = {
        "null_user": F.col("user_id").isNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("_known").isNull(),
        "bad_event_type": ~clean_text_key("event_type").isin(KNOWN_EVENT_TYPES),
        "bad_props": props_valid == F.lit(False),
        "late_arrival": delay > 3600 * MICROS_PER_SECOND,
        "clock_skew": F.col("ts") > F.col("received_at"),
        "negative_value": F.col("value") < 0,
    }
    per_id = flagged.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    totals = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("repeated_event_id"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in rules])
    names = ["repeated_event_id", *rules]
    return totals.unpivot([], names, "rule", "n_violations").select(
        "rule", F.col("n_violations").cast("bigint"))


def heavy_skus(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most purchased items with their counts and ranks.

    Counting per sku is a partial (map-side) aggregation whose state is one counter per item
    per task, so the counts are exact at the cost of a sketch; ties rank by sku.
    """
    p = clean_events(events).where(F.col("event_type") == "purchase")
    sku = props_columns("props")["sku"]
    counts = p.select(sku.alias("sku")).where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.count(F.lit(1)).alias("est_count"))
    top = counts.orderBy(F.col("est_count").desc(), F.col("sku")).limit(k)
    w = Window.orderBy(F.col("est_count").desc(), F.col("sku"))
    return top.withColumn("rank", F.row_number().over(w)).select("sku", "est_count", "rank")


def revenue_by_page(events: DataFrame, days: int = 7) -> DataFrame:
    """(page, n_purchases, revenue): every purchase shared evenly among its buyer's views in the ``days`` before.

    Purchases without such a view make up the row with page null.  A user's rows are cut into slots of
    ``days``; a purchase meets the views of its own slot and the one before, in windows over time, so
    neither pairs of views and purchases are built nor does a user's whole history meet in one task.
    Every window starts at the slot's first row (or its last, going back): Spark adds up such windows row by row,
    but begins anew at each row for one that moves at both ends.
    """
    span = days * MICROS_PER_DAY
    ev = clean_events(events, with_user=True).where(
        ((F.col("event_type") == "purchase") & F.col("value").isNotNull()) | ((F.col("event_type") == "view") & F.col("page").isNotNull()))
    ev = ev.select("user_id", "event_id", micros("ts").alias("t"), "page", "value", (F.col("event_type") == "view").alias("viewed"))
    slot = F.floor(F.col("t") / span)

    def dealt(rows: DataFrame, copied: Column, to: Column) -> DataFrame:
        """Each row in its own slot; the ``copied`` ones also, not counted again, in the slot ``to``."""
        slots = F.when(copied, F.array(slot, to)).otherwise(F.array(slot))
        return rows.select("*", F.posexplode(slots).alias("_copy", "_slot"))

    user = Window.partitionBy("user_id", "_slot").orderBy("t")
    bought = dealt(ev, F.col("viewed"), slot + 1).withColumn(
        "n_views", F.count_if("viewed").over(user.rangeBetween(Window.unboundedPreceding, 0))
        - F.count_if("viewed").over(user.rangeBetween(Window.unboundedPreceding, -span - 1)))
    bought = bought.where("NOT viewed AND _copy = 0").select("user_id", "event_id", "t", "value", "n_views")
    bought = bought.transform(stored)
    credited = bought.where("n_views > 0").select(
        "user_id", "event_id", "t", F.lit(None).cast("string").alias("page"), (F.col("value") / F.col("n_views")).alias("value"),
        F.lit(False).alias("viewed"))
    views = ev.where("viewed").withColumn("value", F.lit(0.0))
    # Views of the next slot are needed too: a purchase counts once for a page, at its last view before it.
    rows = dealt(views.unionByName(credited), F.lit(True), slot - 1)
    sold = F.count_if(~F.col("viewed"))
    # What follows a view within ``days``: the rest of its own slot, and the start of the next, whose rows are copies.
    back = Window.partitionBy("user_id", "_slot").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, 0)
    rest_of_slot = F.sum(F.when(F.col("_copy") == 0, F.col("value"))).over(back)
    next_slot = F.sum(F.when(F.col("_copy") == 1, F.col("value"))).over(user.rangeBetween(Window.unboundedPreceding, span))
    rows = (rows.withColumn("_rest", rest_of_slot)
            .withColumn("part", F.coalesce("_rest", F.lit(0.0)) + F.coalesce(next_slot, F.lit(0.0)))
            .withColumn("before", sold.over(user.rangeBetween(Window.unboundedPreceding, -1)))
            .withColumn("until", sold.over(user.rangeBetween(Window.unboundedPreceding, span))))
    again = F.lead("before").over(Window.partitionBy("user_id", "_slot", "page").orderBy("t", "event_id"))
    own = rows.where("viewed").withColumn("again", again).where("_copy = 0").select(
        "page", "part", (F.col("until") - F.col("before") - F.greatest(F.lit(0), F.col("until") - F.coalesce("again", "until"))).alias("n"))
    pages = (own.groupBy("page").agg(F.sum("n").alias("n_purchases"), F.sum("part").alias("revenue"))
             .where("n_purchases > 0"))
    rest = (bought.where("n_views = 0").groupBy(F.lit(None).cast("string").alias("page"))
            .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("value").alias("revenue")))
    return pages.unionByName(rest)
