"""Jobs over the profile dimension and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import events as ev
from quarry.operators import profiles as pr
from quarry.plans.events import _ONE_COPY
from quarry.plans.tables import load
from quarry.session import work_dir
from quarry.sources import profile_store

_CHANGES = ("SELECT DISTINCT ON (change_id) * REPLACE (lower(trim(op)) AS op) FROM profile_changes "
            "ORDER BY change_id, user_id, op, changed_at, country NULLS FIRST, plan NULLS FIRST, email NULLS FIRST")

APPLIED_PROFILES_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS seq
           FROM ({_CHANGES}) WHERE op IN ('insert', 'update', 'delete')),
u AS (SELECT user_id, max(seq) AS last_seq, max(seq) FILTER (WHERE op = 'delete') AS del_seq FROM s GROUP BY 1),
f AS (SELECT s.user_id, min(s.seq) AS life_seq FROM s JOIN u USING (user_id)
      WHERE s.op <> 'delete' AND s.seq > coalesce(u.del_seq, 0) GROUP BY 1),
fin AS (SELECT u.user_id, l.op, l.changed_at AS updated_at, l.country, l.plan, l.email, u.del_seq,
               fl.changed_at AS life_at
        FROM u JOIN s l ON l.user_id = u.user_id AND l.seq = u.last_seq
        LEFT JOIN f ON f.user_id = u.user_id
        LEFT JOIN s fl ON fl.user_id = u.user_id AND fl.seq = f.life_seq)
SELECT p.* FROM user_profiles p WHERE p.user_id NOT IN (SELECT user_id FROM u)
UNION ALL
SELECT fin.user_id,
       CASE WHEN fin.del_seq IS NULL AND p.user_id IS NOT NULL THEN p.created_at ELSE fin.life_at END AS created_at,
       fin.updated_at, fin.country, fin.plan, fin.email,
       CASE WHEN fin.del_seq IS NULL THEN p.display_name END AS display_name
FROM fin LEFT JOIN user_profiles p ON p.user_id = fin.user_id WHERE fin.op <> 'delete'
"""


def apply_profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into a fresh copy of the profile table and return the table."""
    table_dir = work_dir(spark, "profiles")
    profile_store.create(spark, table_dir, load(spark, root, "user_profiles"))
    profile_store.merge(spark, table_dir, load(spark, root, "profile_changes"))
    return profile_store.current(spark, table_dir)


PROFILE_HISTORY_SQL = f"""
SELECT user_id, change_id, op, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS valid_to,
       country, plan, email
FROM ({_CHANGES})
"""


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    return pr.profile_history(load(spark, root, "profile_changes"))


PLAN_AT_PURCHASE_SQL = f"""
WITH p AS (SELECT * FROM ({_ONE_COPY}) WHERE event_type = 'purchase' AND user_id IS NOT NULL),
i AS (SELECT * FROM ({PROFILE_HISTORY_SQL}) WHERE op <> 'delete')
SELECT p.event_id, p.user_id, p.ts, p.value, i.change_id, i.plan
FROM p LEFT JOIN i ON p.user_id = i.user_id AND i.valid_from <= p.ts AND (i.valid_to IS NULL OR p.ts < i.valid_to)
"""


def range_join(spark: SparkSession, root: str) -> DataFrame:
    buys = ev.purchases(load(spark, root, "app_events")).select("event_id", "user_id", "ts", "value")
    return pr.plan_at_purchase(buys, pr.profile_history(load(spark, root, "profile_changes")))


PROFILE_DIFF_SQL = f"""
WITH n AS ({APPLIED_PROFILES_SQL}),
j AS (SELECT coalesce(o.user_id, n.user_id) AS user_id, o.user_id IS NULL AS added, n.user_id IS NULL AS removed,
             list_filter([CASE WHEN o.created_at IS DISTINCT FROM n.created_at THEN 'created_at' END,
                          CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END,
                          CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
                          CASE WHEN o.plan IS DISTINCT FROM n.plan THEN 'plan' END,
                          CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
                          CASE WHEN o.display_name IS DISTINCT FROM n.display_name THEN 'display_name' END],
                         lambda x: x IS NOT NULL) AS cols
      FROM user_profiles o FULL JOIN n ON o.user_id = n.user_id)
SELECT user_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS kind,
       CASE WHEN added OR removed THEN []::VARCHAR[] ELSE cols END AS changed_columns
FROM j WHERE added OR removed OR len(cols) > 0
"""


def diff_tables(spark: SparkSession, root: str) -> DataFrame:
    old = load(spark, root, "user_profiles")
    new = pr.apply_changes(old, load(spark, root, "profile_changes"))
    return pr.diff_profiles(old, new)


PLAN_CHURN_SQL = f"""
WITH c AS (SELECT * FROM ({_CHANGES}) WHERE op IN ('insert', 'update', 'delete')),
s AS (SELECT *, lag(op) OVER w AS old_op, lag(plan) OVER w AS old_plan
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY changed_at, change_id)),
b AS (SELECT s.user_id, s.op, s.plan AS new_plan, s.changed_at,
             CASE WHEN old_op IS NULL THEN p.user_id IS NOT NULL ELSE old_op <> 'delete' END AS existed,
             CASE WHEN old_op IS NULL THEN p.plan ELSE old_plan END AS plan
      FROM s LEFT JOIN user_profiles p ON p.user_id = s.user_id)
SELECT plan, date_trunc('month', changed_at)::DATE AS month,
       count(DISTINCT user_id) FILTER (WHERE op <> 'delete') AS n_moved,
       count(DISTINCT user_id) FILTER (WHERE op = 'delete') AS n_deleted, count(DISTINCT user_id) AS n_left
FROM b WHERE existed AND (op = 'delete' OR new_plan IS DISTINCT FROM plan) GROUP BY ALL
"""


def profile_churn_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Users lost by each plan in each month."""
    return pr.churn_by_plan(load(spark, root, "user_profiles"), load(spark, root, "profile_changes"))


ERASURE_RECEIPTS_SQL = """
WITH l AS (SELECT user_id, max_by(lower(trim(op)), (changed_at, change_id)) AS op, max(changed_at) AS deleted_at
           FROM profile_changes WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, deleted_at,
       (SELECT count(*) FROM user_profiles p WHERE p.user_id = l.user_id) AS n_profile_rows,
       (SELECT count(*) FROM profile_changes c WHERE c.user_id = l.user_id) AS n_change_rows,
       (SELECT count(*) FROM app_events e WHERE e.user_id = l.user_id) AS n_event_rows
FROM l WHERE op = 'delete'
"""


def erase_deleted_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write events, profiles and changes to ``out`` without users who deleted their account.

    ``out`` becomes a tables folder like ``root``.  Returns a receipt for each erased user.
    """
    tables = {name: load(spark, root, name) for name in ("user_profiles", "profile_changes", "app_events")}
    out = out or work_dir(spark, "erased")
    # Written first: a scanned table lets the joins below be split at a user with very many rows.
    users = pr.deleted_users(tables["profile_changes"])
    users.write.parquet(f"{out}/_erased_users")
    erased = spark.read.schema(users.schema).parquet(f"{out}/_erased_users")
    for name, table in tables.items():
        table.join(erased, "user_id", "left_anti").select(*table.columns).write.parquet(f"{out}/{name}.parquet")
    return pr.erasure_receipts(erased, dict(zip(("n_profile_rows", "n_change_rows", "n_event_rows"), tables.values())))
