"""Event jobs against their reference SQL, on regular and on odd (nulls, copies) tables."""

import datetime as dt
import re

import pytest

from quarry.operators import events as ops
from quarry.plans import events, star
from quarry.session import work_dir
from tests.oracle import compare, data_dir, duck

CASES = {
    "regional_revenue": (star.regional_revenue, star.REGIONAL_REVENUE_SQL),
    "extract_properties": (events.extract_properties, events.EXTRACT_PROPERTIES_SQL),
    "resample": (events.resample, events.HOURLY_RESAMPLE_SQL),
    "rolling_time": (events.rolling_time, events.ROLLING_PURCHASES_SQL),
    "asof_join": (events.asof_join, events.LATEST_VIEW_SQL),
    "sessionize": (events.sessionize, events.SESSIONS_SQL),
    "funnel": (events.funnel, events.FUNNEL_SQL),
    "retention": (events.retention, events.RETENTION_SQL),
    "daily_active_users": (events.daily_active_users, events.DAILY_ACTIVE_USERS_SQL),
    "late_arrival_report": (events.late_arrival_report, events.LATE_ARRIVALS_SQL),
    "user_activity_summary": (events.user_activity_summary, events.USER_ACTIVITY_SQL),
    "enrich": (events.enrich, events.ENRICHED_EVENTS_SQL),
    "filter_by_membership": (events.filter_by_membership, events.PROFILE_MEMBERSHIP_SQL),
    "summarize": (events.summarize, events.TYPE_SUMMARY_SQL),
    "subtotals": (events.subtotals, events.REVENUE_SUBTOTALS_SQL),
    "reshape": (events.reshape, events.DAILY_TYPE_COUNTS_SQL),
    "profile_columns": (events.profile_columns, events.VALUE_PROFILE_SQL),
    "top_k": (events.top_k, events.TOP_USERS_BY_COUNTRY_SQL),
    "running_metrics": (events.running_metrics, events.RUNNING_PURCHASE_METRICS_SQL),
    "check_constraints": (events.check_constraints, events.CONSTRAINT_VIOLATIONS_SQL),
    "items_bought_together": (events.items_bought_together, events.BOUGHT_TOGETHER_SQL),
    "attribute_revenue": (events.attribute_revenue, events.PAGE_REVENUE_SQL),
    "score_customers": (star.score_customers, star.CUSTOMER_SCORES_SQL),
    "load_sales_mart": (star.load_sales_mart, star.SALES_MART_SQL),
    "approx_heavy_skus": (events.approx_heavy_skus, events.HEAVY_SKUS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    assert compare(job(spark, root), duck(root), sql) == []


def test_sketches_within_error(spark):
    root = data_dir("sf0.01")
    got = {r["event_date"]: r for r in events.sketch_columns(spark, root).collect()}
    con = duck(root)
    exact = dict(con.execute(
        "SELECT ts::DATE, count(DISTINCT user_id) FROM app_events GROUP BY 1").fetchall())
    for day, n in exact.items():
        assert abs(got[day]["approx_users"] - n) <= 0.05 * n
    buys = con.execute(f"""
        SELECT ts::DATE AS d, list(value ORDER BY value) FROM (SELECT * FROM ({events._ONE_COPY})
        WHERE event_type = 'purchase' AND value IS NOT NULL) GROUP BY 1""").fetchall()
    for day, values in buys:
        n = len(values)
        est = got[day]["approx_median_value"]
        ranks = [i for i, v in enumerate(values) if v == est]
        assert ranks, (day, est)
        middle = (n - 1) / 2
        assert min(abs(r - middle) for r in ranks) <= max(0.01 * n, 1)


def test_reshape_round_trip(spark):
    from quarry.operators.events import wide_to_long
    root = data_dir("sf0.01")
    wide = events.reshape(spark, root)
    back = wide_to_long(wide)
    sql = """SELECT ts::DATE AS event_date, lower(trim(event_type)) AS event_type, count(DISTINCT event_id) AS n
             FROM app_events WHERE lower(trim(event_type)) IN
             ('view','click','search','add_to_cart','purchase','signup','error') GROUP BY 1, 2"""
    assert compare(back, duck(root), sql) == []


def test_daily_totals_do_not_change_when_days_are_taken_in_again(spark):
    root, store = data_dir("odd"), work_dir(spark, "test-daily")
    assert compare(events.refresh_daily_totals(spark, root, store), duck(root), events.DAILY_TOTALS_SQL) == []
    assert compare(events.refresh_daily_totals(spark, root, store), duck(root), events.DAILY_TOTALS_SQL) == []


def test_set_aside_lines_name_what_they_lack(spark):
    # Made-up orders: the second has no known customer.
    line = "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint, l_extendedprice double, l_discount double"
    lines = spark.createDataFrame([(1, 1, 1, 1, 10.0, 0.5), (2, 1, 1, 9, 1.0, 0.0), (3, 1, None, 1, 1.0, 0.0)], line)
    orders = spark.createDataFrame([(1, 1, None), (2, 7, None)], "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz")
    customer = spark.createDataFrame([(1, 5)], "c_custkey bigint, c_nationkey int")
    supplier = spark.createDataFrame([(1, None)], "s_suppkey bigint, s_nationkey int")
    part = spark.createDataFrame([(1, "b")], "p_partkey bigint, p_brand string")
    nation = spark.createDataFrame([(5, "N")], "n_nationkey int, n_name string")
    got = star.sales_lines(lines, orders, customer, supplier, part, nation).orderBy("l_orderkey").collect()
    assert [r["missing"] for r in got] == [[], ["customer", "supplier"], ["order", "part"]]
    assert (got[0]["net_amount"], got[0]["customer_nation"], got[0]["supplier_nation"]) == (5.0, "N", None)


def test_credit_of_a_page_seen_twice(spark, tmp_path):
    """Made-up events: a purchase with views on both edges of the week, one without any, and a refund."""
    at = dt.datetime(2026, 3, 20, 12)
    rows = [(1, at, "purchase", None, 90.0), (2, at - dt.timedelta(7), "view", "/a", None), (3, at, "view", "/a", None),
            (4, at - dt.timedelta(3), "view", "/b", None), (5, at - dt.timedelta(7, 0, 1), "view", "/c", None),
            (6, at - dt.timedelta(20), "purchase", None, 5.0), (7, at + dt.timedelta(1), " Purchase", None, -20.0)]
    df = spark.createDataFrame([(i, t, t, 9, kind, page, value, None) for i, t, kind, page, value in rows],
                               "event_id bigint, ts timestamp, received_at timestamp, user_id bigint, event_type string, "
                               "page string, value double, props string")
    got = {r.page: (r.n_purchases, r.revenue) for r in ops.revenue_by_page(df).collect()}
    assert got == {"/a": (2, 50.0), "/b": (2, 20.0), None: (1, 5.0)}


def test_page_revenue_has_no_window_that_moves_at_both_ends(spark, capsys):
    # Made-up views and purchases of one user, a week apart at most or just over it.
    day = 86_400
    rows = [(1, 0, "view", "a", None), (2, 3 * day, "view", "b", None), (3, 7 * day, "purchase", None, 10.0),
            (4, 8 * day, "purchase", None, 4.0), (5, 30 * day, "purchase", None, 1.0)]
    events = spark.createDataFrame(rows, "event_id long, s long, event_type string, page string, value double").selectExpr(
        "event_id", "timestamp_seconds(s) AS ts", "timestamp_seconds(s) AS received_at", "7L AS user_id", "event_type", "page",
        "value", "CAST(null AS string) AS props")
    pages = ops.revenue_by_page(events)
    assert {(r.page, r.n_purchases, r.revenue) for r in pages.collect()} == {("a", 1, 5.0), ("b", 2, 9.0), (None, 1, 1.0)}
    pages.explain()
    frames = re.findall(r"RangeFrame, ([^,]+),", capsys.readouterr().out)
    assert frames and {f.strip("$()") for f in frames} == {"unboundedpreceding"}
