"""Streaming jobs: exact against DuckDB for any split into micro-batches and across restarts.

The raw tables with nulls, copies and repeated keys are split into several files in arrival
order and streamed one file per micro-batch; the final results must equal the SQL over the
whole table.  A restart test stops the stream after half of the files and resumes it with the
same checkpoint folder once the rest has landed.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import streams as st
from quarry.streaming import sessions
from tests.oracle import compare, data_dir

N_FILES = 4


def _land_files(spark, src: str, dest: str, name: str, order: str, parts: list[int]) -> None:
    """Write the chosen arrival-ordered slices of a table as files of ``dest/<name>.parquet``."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    ranked = df.withColumn("_slice", F.ntile(N_FILES).over(Window.orderBy(order, df.columns[0])))
    folder = f"{dest}/{name}.parquet"
    for i in parts:
        part = tempfile.mkdtemp(dir=dest, prefix=f"slice{i}-")
        ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.mode("overwrite").parquet(part)
        os.makedirs(folder, exist_ok=True)
        for f in sorted(os.listdir(part)):
            if f.endswith(".parquet"):
                target = f"{folder}/slice-{i:03d}.parquet"
                os.replace(f"{part}/{f}", target)
                # Files are picked up by modification time; make the slice order explicit.
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _split_root(spark, parts: list[int], reverse: bool = False) -> str:
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    order_parts = parts if not reverse else list(reversed(parts))
    _land_files(spark, src, root, "app_events", "received_at", order_parts)
    _land_files(spark, src, root, "profile_changes", "change_id", parts)
    os.symlink(f"{src}/user_profiles.parquet", f"{root}/user_profiles.parquet")
    return root


@pytest.fixture(scope="module")
def split_root(spark):
    return _split_root(spark, list(range(N_FILES)))


@pytest.fixture(scope="module")
def con(split_root):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for name in ("app_events", "profile_changes"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{split_root}/{name}.parquet/*.parquet')")
    c.execute(f"CREATE VIEW user_profiles AS SELECT * FROM read_parquet('{split_root}/user_profiles.parquet')")
    return c


CASES = [
    ("stream_dedup", st.STREAM_DEDUP_SQL),
    ("stream_windows", st.STREAM_WINDOWS_SQL),
    ("stream_sessions", st.STREAM_SESSIONS_SQL),
    ("stream_enrich", st.STREAM_ENRICH_SQL),
    ("stream_interval_join", st.STREAM_INTERVAL_JOIN_SQL),
    ("stream_running_state", st.STREAM_RUNNING_STATE_SQL),
    ("stream_error_alerts", st.STREAM_ERROR_ALERTS_SQL),
    ("stream_top_pages", st.STREAM_TOP_PAGES_SQL),
    ("ingest_event_stream", st.INGESTED_EVENTS_SQL),
    ("stream_profile_upsert", st.STREAM_PROFILE_UPSERT_SQL),
    ("stream_late_arrivals_by_hour", st.LATE_HOURS_SQL),
    ("stream_cart_abandonment", st.ABANDONED_CARTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_one_file_per_batch_matches_sql(spark, split_root, con, name, sql):
    df = getattr(st, name)(spark, split_root, files_per_batch=1)
    assert compare(df, con, sql) == []


@pytest.mark.parametrize("name", ["stream_sessions", "stream_dedup", "stream_running_state",
                                  "ingest_event_stream", "stream_profile_upsert", "stream_late_arrivals_by_hour",
                                  "stream_cart_abandonment"])
def test_restart_resumes_without_loss_or_repeats(spark, con, name):
    root = _split_root(spark, [0, 1])
    out = tempfile.mkdtemp(prefix="quarry-restart-")
    getattr(st, name)(spark, root, out=out, files_per_batch=1)
    src = data_dir("odd")
    _land_files(spark, src, root, "app_events", "received_at", [2, 3])
    _land_files(spark, src, root, "profile_changes", "change_id", [2, 3])
    df = getattr(st, name)(spark, root, out=out, files_per_batch=1)
    assert compare(df, con, dict(CASES)[name]) == []


@pytest.mark.parametrize("name", ["stream_running_state", "stream_enrich"])
def test_no_event_is_too_late_when_files_come_newest_first(spark, con, name):
    root = _split_root(spark, list(range(N_FILES)), reverse=True)
    df = getattr(st, name)(spark, root, files_per_batch=1)
    assert compare(df, con, getattr(st, f"{name.upper()}_SQL")) == []


def test_ingest_is_the_same_for_files_in_reverse_arrival_order(spark, con):
    root = _split_root(spark, list(range(N_FILES)), reverse=True)
    df = st.ingest_event_stream(spark, root, files_per_batch=1)
    assert compare(df, con, st.INGESTED_EVENTS_SQL) == []


def test_ingest_quarantines_invalid_rows_with_a_reason(spark, split_root, con):
    out = tempfile.mkdtemp(prefix="quarry-ingest-")
    st.ingest_event_stream(spark, split_root, out=out, files_per_batch=1)
    got = {r["reason"]: r["n"] for r in
           st.quarantined_events(spark, out).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    bad_type, = con.execute(
        "SELECT count(*) FROM app_events WHERE lower(trim(event_type)) NOT IN "
        "('view', 'click', 'search', 'add_to_cart', 'purchase', 'signup', 'error')").fetchone()
    assert got.get("unknown_event_type", 0) == bad_type
    total, = con.execute("SELECT count(*) FROM app_events").fetchone()
    kept, = con.execute(f"SELECT count(*) FROM ({st.INGESTED_EVENTS_SQL})").fetchone()
    assert sum(got.values()) > 0 and kept < total


def test_late_rows_go_to_the_side_output(spark, split_root, con):
    out = tempfile.mkdtemp(prefix="quarry-late-")
    st.stream_windows(spark, split_root, out=out, files_per_batch=1)
    late = st.late_rows(spark, out)
    expected, = con.execute(
        "SELECT count(*) FROM app_events WHERE received_at - ts > INTERVAL 1 HOUR").fetchone()
    assert late.count() == expected
    assert late.where(F.col("delay_seconds") <= 3600).count() == 0


def test_distinct_users_estimate_is_within_five_percent(spark, split_root, con):
    est = {r["hour_start"]: r["approx_users"] for r in
           st.stream_distinct_users_approx(spark, split_root, files_per_batch=1).collect()}
    exact = dict(con.execute(f"SELECT hour_start::TIMESTAMP, n_users FROM ({st.EXACT_HOURLY_USERS_SQL})").fetchall())
    assert len(est) == len(exact)
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n


def test_distinct_users_estimate_holds_on_a_full_scale_table(spark):
    root = data_dir("sf0.01")
    est = {r["hour_start"]: r["approx_users"] for r in st.stream_distinct_users_approx(spark, root).collect()}
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    c.execute(f"CREATE VIEW app_events AS SELECT * FROM read_parquet('{root}/app_events.parquet')")
    exact = dict(c.execute(f"SELECT hour_start::TIMESTAMP, n_users FROM ({st.EXACT_HOURLY_USERS_SQL})").fetchall())
    assert set(est) == set(exact)
    assert all(abs(est[h] - n) <= 0.05 * n for h, n in exact.items())


def test_no_cached_rows_are_left_after_batches(spark, split_root):
    spark.catalog.clearCache()
    st.stream_dedup(spark, split_root, files_per_batch=1).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_sessions_merge_at_exactly_the_gap_and_across_slots(spark):
    minute = 60_000_000
    # One user pauses for exactly 30 minutes and then a microsecond longer; another has copies of one time.
    times = [(1, 0), (1, 29 * minute), (1, 59 * minute), (1, 89 * minute + 1), (2, 30 * minute), (2, 30 * minute)]
    events = spark.createDataFrame(times, "user_id bigint, t bigint").selectExpr("user_id", "timestamp_micros(t) AS ts")
    found = sessions.merge_intervals(sessions.intervals(events, 30 * minute), 30 * minute)
    assert {tuple(r) for r in found.select("user_id", "start", "last", "n").collect()} == {
        (1, 0, 59 * minute, 3), (1, 89 * minute + 1, 89 * minute + 1, 1), (2, 30 * minute, 30 * minute, 2)}
