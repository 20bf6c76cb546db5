"""Jobs that exercise storage: format round trips and partition-replacing corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.events import clean_text_key
from quarry.functions.time import utc_date
from quarry.plans.tables import load
from quarry.session import work_dir
from quarry.sources import formats
from quarry.sources.tables import SCHEMAS

FORMAT_ROUND_TRIP_SQL = """
SELECT f AS format, (SELECT count(*) FROM user_profiles) AS n_rows, (SELECT count(*) FROM user_profiles) AS n_matching
FROM (VALUES ('csv'), ('json'), ('orc'), ('xml')) v(f)
"""


def convert_format(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip the profile table through CSV, JSON Lines, ORC and XML."""
    profiles = load(spark, root, "user_profiles")
    return formats.round_trip_report(spark, profiles, work_dir(spark, "formats"))


CORRECTED_PARTITIONS_SQL = """
SELECT event_id, ts, received_at, user_id,
       CASE WHEN ts::DATE IN (DATE '2026-03-10', DATE '2026-03-11') THEN lower(trim(event_type)) ELSE event_type END
           AS event_type,
       page, value, props, ts::DATE AS event_date
FROM app_events
"""

CORRECTED_DATES = (dt.date(2026, 3, 10), dt.date(2026, 3, 11))


def write_partitioned(spark: SparkSession, root: str, dates: tuple[dt.date, ...] = CORRECTED_DATES) -> DataFrame:
    """Write events partitioned by UTC date, then replace only the corrected dates' partitions."""
    events = load(spark, root, "app_events").withColumn("event_date", utc_date("ts"))
    path = f"{work_dir(spark, 'events_by_date')}/events"
    formats.write_partitions(events, path, "event_date")
    # The range of ts reaches the scan, which then skips what lies outside the corrected days.
    since, until = (F.lit(day).cast("timestamp") for day in (min(dates), max(dates) + dt.timedelta(days=1)))
    correction = (events.where((F.col("ts") >= since) & (F.col("ts") < until) & F.col("event_date").isin(list(dates)))
                  .withColumn("event_type", clean_text_key("event_type")))
    formats.write_partitions(correction, path, "event_date", replace=True)
    schema = T.StructType(SCHEMAS["app_events"].fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)
