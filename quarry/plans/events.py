"""Jobs over the raw client event table ``app_events`` (and the ``user_profiles`` dimension)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import utc_date
from quarry.operators import daily
from quarry.operators import events as ev
from quarry.plans.tables import load
from quarry.session import work_dir

# Shared SQL fragments: one copy per event, typed props of a JSON object.
_ONE_COPY = ("SELECT DISTINCT ON (event_id) * REPLACE (lower(trim(event_type)) AS event_type) FROM app_events "
             "ORDER BY event_id, received_at, ts NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST, "
             "page NULLS FIRST, value NULLS FIRST, props NULLS FIRST")
_KNOWN = "('view', 'click', 'search', 'add_to_cart', 'purchase', 'signup', 'error')"
_OBJ = "CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props END"


def _str_key(obj: str, key: str) -> str:
    return (f"CASE WHEN json_type({obj}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({obj}, '$.{key}') END")


EXTRACT_PROPERTIES_SQL = f"""
WITH p AS (SELECT event_id, received_at, props, {_OBJ} AS obj FROM app_events)
SELECT event_id, received_at,
       CASE WHEN props IS NULL THEN NULL ELSE obj IS NOT NULL END AS props_valid,
       {_str_key('obj', 'device')} AS device, {_str_key('obj', 'sku')} AS sku, {_str_key('obj', 'q')} AS q,
       CASE WHEN json_type(obj, '$.code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(obj, '$.code') AS INTEGER) END AS code
FROM p
"""


def extract_properties(spark: SparkSession, root: str) -> DataFrame:
    return ev.extract_properties(load(spark, root, "app_events"))


HOURLY_RESAMPLE_SQL = f"""
WITH k AS (SELECT * FROM ({_ONE_COPY}) WHERE event_type IN {_KNOWN}),
agg AS (SELECT event_type, date_trunc('hour', ts) AS hour_start, count(*) AS n_events,
               avg(value) AS mean_value FROM k GROUP BY ALL),
hours AS (SELECT unnest(generate_series((SELECT min(date_trunc('hour', ts)) FROM k),
                                        (SELECT max(date_trunc('hour', ts)) FROM k),
                                        INTERVAL 1 HOUR)) AS hour_start),
grid AS (SELECT * FROM hours, (SELECT unnest(['view', 'click', 'search', 'add_to_cart', 'purchase',
                                              'signup', 'error']) AS event_type))
SELECT g.event_type, g.hour_start, coalesce(a.n_events, 0)::BIGINT AS n_events, a.mean_value,
       last_value(a.mean_value IGNORE NULLS) OVER (PARTITION BY g.event_type ORDER BY g.hour_start
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_value
FROM grid g LEFT JOIN agg a USING (event_type, hour_start)
"""


def resample(spark: SparkSession, root: str) -> DataFrame:
    return ev.resample_hourly(load(spark, root, "app_events"))


ROLLING_PURCHASES_SQL = f"""
WITH p AS (SELECT * FROM ({_ONE_COPY}) WHERE event_type = 'purchase' AND user_id IS NOT NULL)
SELECT a.user_id, a.event_id, a.ts, count(*) AS n_24h, sum(b.value) AS value_24h
FROM p a JOIN p b ON a.user_id = b.user_id AND b.ts BETWEEN a.ts - INTERVAL 24 HOUR AND a.ts
GROUP BY ALL
"""


def rolling_time(spark: SparkSession, root: str) -> DataFrame:
    return ev.rolling_purchases(load(spark, root, "app_events"))


LATEST_VIEW_SQL = f"""
WITH e AS (SELECT * FROM ({_ONE_COPY}) WHERE user_id IS NOT NULL),
p AS (SELECT * FROM e WHERE event_type = 'purchase'),
v AS (SELECT * FROM e WHERE event_type = 'view'),
m AS (SELECT p.event_id, v.event_id AS vid, v.page AS vpage, v.ts AS vts,
             row_number() OVER (PARTITION BY p.event_id ORDER BY v.ts DESC, v.event_id DESC) AS rn
      FROM p JOIN v ON p.user_id = v.user_id AND v.ts <= p.ts AND v.ts >= p.ts - INTERVAL 30 MINUTE)
SELECT p.event_id, p.user_id, p.ts, m.vid AS view_event_id, m.vpage AS view_page,
       (epoch_us(p.ts) - epoch_us(m.vts)) / 1e6 AS seconds_since_view
FROM p LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (event_id)
"""


def asof_join(spark: SparkSession, root: str) -> DataFrame:
    return ev.asof_latest_view(load(spark, root, "app_events"))


SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_ONE_COPY}) WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT user_id, first(event_id ORDER BY ts, event_id) AS first_event_id, min(ts) AS session_start,
       max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM s GROUP BY user_id, sid
"""


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    return ev.sessionize(load(spark, root, "app_events"))


FUNNEL_SQL = f"""
WITH e AS (SELECT * FROM ({_ONE_COPY}) WHERE user_id IS NOT NULL),
n AS (SELECT user_id, min(ts) AS entry FROM e WHERE event_type = 'view' GROUP BY 1),
c AS (SELECT n.user_id, n.entry, min(e.ts) AS cart FROM n JOIN e ON e.user_id = n.user_id
      AND e.event_type = 'add_to_cart' AND e.ts >= n.entry AND e.ts <= n.entry + INTERVAL 24 HOUR GROUP BY 1, 2),
b AS (SELECT DISTINCT c.user_id FROM c JOIN e ON e.user_id = c.user_id AND e.event_type = 'purchase'
      AND e.ts >= c.cart AND e.ts <= c.entry + INTERVAL 24 HOUR)
SELECT 1::INT AS step, 'view' AS step_name, (SELECT count(*) FROM n)::BIGINT AS n_users
UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM c)
UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM b)
"""


def funnel(spark: SparkSession, root: str) -> DataFrame:
    return ev.funnel(load(spark, root, "app_events"))


RETENTION_SQL = """
WITH uw AS (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS wk FROM app_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(wk) AS cohort_week FROM uw GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_week, ((uw.wk - f.cohort_week) // 7)::INT AS age_weeks, sz.cohort_size,
       count(*) AS active_users
FROM uw JOIN f USING (user_id) JOIN sz USING (cohort_week) GROUP BY ALL
"""


def retention(spark: SparkSession, root: str) -> DataFrame:
    return ev.weekly_retention(load(spark, root, "app_events"))


DAILY_ACTIVE_USERS_SQL = """
WITH ud AS (SELECT DISTINCT user_id, ts::DATE AS d FROM app_events WHERE user_id IS NOT NULL),
days AS (SELECT unnest(generate_series((SELECT min(d) FROM ud)::TIMESTAMP, (SELECT max(d) FROM ud)::TIMESTAMP,
                                       INTERVAL 1 DAY))::DATE AS event_date),
c AS (SELECT days.event_date, count(DISTINCT CASE WHEN ud.d = days.event_date THEN ud.user_id END) AS dau,
             count(DISTINCT ud.user_id) AS wau
      FROM days LEFT JOIN ud ON ud.d BETWEEN days.event_date - 6 AND days.event_date GROUP BY 1)
SELECT event_date, dau, wau, CASE WHEN wau > 0 THEN dau / wau END AS stickiness FROM c
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return ev.daily_active_users(load(spark, root, "app_events"))


LATE_ARRIVALS_SQL = """
WITH e AS (SELECT event_id, min(received_at) AS arrival, any_value(ts) AS ts, count(*) AS copies
           FROM app_events GROUP BY 1),
d AS (SELECT *, (epoch_us(arrival) - epoch_us(ts)) / 1e6 AS delay FROM e)
SELECT ts::DATE AS event_date, count(*) AS n_events, count(*) FILTER (WHERE delay > 3600) AS n_late,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE copies > 1) AS n_redelivered
FROM d GROUP BY 1
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.late_arrival_report(load(spark, root, "app_events"))


USER_ACTIVITY_SQL = f"""
WITH e AS (SELECT *, {_str_key(_OBJ, 'device')} AS device FROM ({_ONE_COPY}) WHERE user_id IS NOT NULL),
dc AS (SELECT user_id, device, count(*) AS n FROM e WHERE device IS NOT NULL GROUP BY 1, 2),
td AS (SELECT user_id, first(device ORDER BY n DESC, device) AS top_device FROM dc GROUP BY 1)
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
       sum(value) FILTER (WHERE event_type = 'purchase') AS revenue,
       count(DISTINCT ts::DATE) AS n_active_days, any_value(top_device) AS top_device
FROM e LEFT JOIN td USING (user_id) GROUP BY user_id
"""


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return ev.user_activity_summary(load(spark, root, "app_events"))


ENRICHED_EVENTS_SQL = """
SELECT e.event_id, e.ts, e.user_id, upper(trim(p.country)) AS country, p.plan,
       p.user_id IS NOT NULL AS matched
FROM app_events e LEFT JOIN user_profiles p ON e.user_id = p.user_id
"""


def enrich(spark: SparkSession, root: str) -> DataFrame:
    return ev.enrich_with_profiles(load(spark, root, "app_events"), load(spark, root, "user_profiles"))


PROFILE_MEMBERSHIP_SQL = """
SELECT e.event_id, e.user_id, e.event_type,
       e.user_id IN (SELECT user_id FROM user_profiles) AS has_profile
FROM app_events e WHERE e.user_id IS NOT NULL
"""


def filter_by_membership(spark: SparkSession, root: str) -> DataFrame:
    return ev.membership(load(spark, root, "app_events"), load(spark, root, "user_profiles"))


TYPE_SUMMARY_SQL = f"""
WITH a AS (SELECT lower(trim(event_type)) AS event_type, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
                  count(DISTINCT user_id) AS n_users FROM app_events GROUP BY 1),
b AS (SELECT event_type, sum(value) AS total_value, avg(value) AS mean_value FROM ({_ONE_COPY}) GROUP BY 1)
SELECT event_type, n_rows, n_events, n_users, total_value, mean_value FROM a LEFT JOIN b USING (event_type)
"""


def summarize(spark: SparkSession, root: str) -> DataFrame:
    return ev.summarize_by_type(load(spark, root, "app_events"))


REVENUE_SUBTOTALS_SQL = f"""
WITH p AS (SELECT * FROM ({_ONE_COPY}) WHERE event_type = 'purchase'),
j AS (SELECT upper(trim(u.country)) AS country, u.plan, p.value FROM p JOIN user_profiles u USING (user_id))
SELECT country, plan, 0 AS level, count(*) AS n_purchases, sum(value) AS revenue FROM j GROUP BY 1, 2
UNION ALL SELECT country, NULL, 1, count(*), sum(value) FROM j GROUP BY 1
UNION ALL SELECT NULL, NULL, 2, count(*), sum(value) FROM j
"""


def subtotals(spark: SparkSession, root: str) -> DataFrame:
    return ev.revenue_subtotals(load(spark, root, "app_events"), load(spark, root, "user_profiles"))


DAILY_TYPE_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT ts::DATE AS event_date, lower(trim(event_type)) AS et, event_id FROM app_events)
SELECT event_date,
       count(*) FILTER (WHERE et = 'view') AS n_view, count(*) FILTER (WHERE et = 'click') AS n_click,
       count(*) FILTER (WHERE et = 'search') AS n_search,
       count(*) FILTER (WHERE et = 'add_to_cart') AS n_add_to_cart,
       count(*) FILTER (WHERE et = 'purchase') AS n_purchase,
       count(*) FILTER (WHERE et = 'signup') AS n_signup, count(*) FILTER (WHERE et = 'error') AS n_error
FROM l GROUP BY 1
"""


def reshape(spark: SparkSession, root: str) -> DataFrame:
    return ev.daily_type_counts_wide(load(spark, root, "app_events"))


VALUE_PROFILE_SQL = """
SELECT lower(trim(event_type)) AS event_type, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, quantile_cont(value, 0.5) AS median_value,
       quantile_cont(value, 0.9) AS p90_value
FROM app_events GROUP BY 1
"""


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return ev.profile_values(load(spark, root, "app_events"))


def sketch_columns(spark: SparkSession, root: str) -> DataFrame:
    return ev.daily_sketches(load(spark, root, "app_events"))


TOP_USERS_BY_COUNTRY_SQL = f"""
WITH p AS (SELECT * FROM ({_ONE_COPY}) WHERE event_type = 'purchase' AND user_id IS NOT NULL),
r AS (SELECT user_id, sum(value) AS revenue FROM p GROUP BY 1),
j AS (SELECT upper(trim(u.country)) AS country, r.user_id, r.revenue FROM r JOIN user_profiles u USING (user_id))
SELECT country, rank, user_id, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, user_id)::INT AS rank
    FROM j) WHERE rank <= 10
"""


def top_k(spark: SparkSession, root: str) -> DataFrame:
    return ev.top_users_by_country(load(spark, root, "app_events"), load(spark, root, "user_profiles"))


RUNNING_PURCHASE_METRICS_SQL = f"""
WITH p AS (SELECT * FROM ({_ONE_COPY})
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND value IS NOT NULL)
SELECT user_id, event_id, ts, value,
       sum(value) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS running_total,
       avg(value) OVER (PARTITION BY user_id ORDER BY ts, event_id
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       value - lag(value) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS delta
FROM p
"""


def running_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.running_purchase_metrics(load(spark, root, "app_events"))


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH e AS (SELECT *, {_OBJ} AS obj FROM app_events)
SELECT 'repeated_event_id' AS rule, (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM app_events
                                     GROUP BY event_id HAVING count(*) > 1))::BIGINT AS n_violations
UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM e
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_id IS NOT NULL
                 AND user_id NOT IN (SELECT user_id FROM user_profiles)) FROM e
UNION ALL SELECT 'bad_event_type', count(*) FILTER (WHERE lower(trim(event_type)) NOT IN {_KNOWN}) FROM e
UNION ALL SELECT 'bad_props', count(*) FILTER (WHERE props IS NOT NULL AND obj IS NULL) FROM e
UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE received_at - ts > INTERVAL 1 HOUR) FROM e
UNION ALL SELECT 'clock_skew', count(*) FILTER (WHERE ts > received_at) FROM e
UNION ALL SELECT 'negative_value', count(*) FILTER (WHERE value < 0) FROM e
"""


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return ev.constraint_violations(load(spark, root, "app_events"), load(spark, root, "user_profiles"))


HEAVY_SKUS_SQL = f"""
WITH p AS (SELECT {_str_key(_OBJ, 'sku')} AS sku FROM ({_ONE_COPY}) WHERE event_type = 'purchase'),
c AS (SELECT sku, count(*) AS est_count FROM p WHERE sku IS NOT NULL GROUP BY 1)
SELECT sku, est_count, rank FROM (SELECT *, row_number() OVER (ORDER BY est_count DESC, sku)::INT AS rank FROM c)
WHERE rank <= 20
"""


def approx_heavy_skus(spark: SparkSession, root: str) -> DataFrame:
    return ev.heavy_skus(load(spark, root, "app_events"))


BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, {_str_key(_OBJ, 'sku')} AS sku FROM ({_ONE_COPY})
           WHERE event_type = 'purchase' AND user_id IS NOT NULL),
n AS (SELECT sku, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.sku, y.sku AS other_sku, count(*) AS n_users FROM b x JOIN b y USING (user_id)
      WHERE x.sku <> y.sku GROUP BY ALL)
SELECT sku, rank, other_sku, n_users, n_users / buyers AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY n_users DESC, other_sku)::INT AS rank FROM p) JOIN n USING (sku)
WHERE rank <= 5
"""


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The five items most often bought by the buyers of each item."""
    return ev.bought_together(load(spark, root, "app_events"))


DAILY_TOTALS_SQL = f"""
SELECT ts::DATE AS event_date, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS revenue, max(received_at)::DATE AS refreshed_on
FROM ({_ONE_COPY}) GROUP BY 1
"""


def refresh_daily_totals(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take in the events of every arrival date, oldest first, and return the totals per event date."""
    store = store or work_dir(spark, "daily_totals")
    arrivals = load(spark, root, "app_events")
    dates = arrivals.groupBy(utc_date("received_at").alias("d")).agg(F.collect_set(utc_date("ts"))).orderBy("d")
    for day, event_dates in dates.collect():
        # A plain range on the stored column lets the scan skip the other days.
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        own = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1)))
        daily.take_in(spark, store, arrivals.where(own), day, event_dates)
    return daily.current_totals(spark, store)


PAGE_REVENUE_SQL = f"""
WITH e AS (SELECT * FROM ({_ONE_COPY}) WHERE user_id IS NOT NULL),
p AS (SELECT p.event_id, p.value, v.page, count(v.page) OVER (PARTITION BY p.event_id) AS n
      FROM (SELECT * FROM e WHERE event_type = 'purchase' AND value IS NOT NULL) p
      LEFT JOIN (SELECT * FROM e WHERE event_type = 'view' AND page IS NOT NULL) v
      ON p.user_id = v.user_id AND v.ts BETWEEN p.ts - INTERVAL 7 DAY AND p.ts)
SELECT page, count(DISTINCT event_id) AS n_purchases, sum(value / greatest(n, 1)) AS revenue FROM p GROUP BY page
"""


def attribute_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to the pages that buyers viewed in the week before."""
    return ev.revenue_by_page(load(spark, root, "app_events"))
