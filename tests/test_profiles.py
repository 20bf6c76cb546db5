"""Profile change-feed jobs: reference SQL, idempotent reruns and batch-split independence."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import profiles
from quarry.session import work_dir
from quarry.sources import profile_store
from quarry.sources.tables import read_table
from tests.oracle import compare, data_dir, duck, rows_of_spark

CASES = {
    "apply_profile_changes": (profiles.apply_profile_changes, profiles.APPLIED_PROFILES_SQL),
    "profile_history": (profiles.profile_history, profiles.PROFILE_HISTORY_SQL),
    "range_join": (profiles.range_join, profiles.PLAN_AT_PURCHASE_SQL),
    "profile_churn_by_plan": (profiles.profile_churn_by_plan, profiles.PLAN_CHURN_SQL),
    "erase_deleted_users": (profiles.erase_deleted_users, profiles.ERASURE_RECEIPTS_SQL),
    "diff_tables": (profiles.diff_tables, profiles.PROFILE_DIFF_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    assert compare(job(spark, root), duck(root), sql) == []


def test_rerun_is_noop_and_batches_do_not_matter(spark):
    root = data_dir("odd")
    base = read_table(spark, root, "user_profiles")
    changes = read_table(spark, root, "profile_changes")
    whole = work_dir(spark, "test-profiles")
    profile_store.create(spark, whole, base)
    assert profile_store.merge(spark, whole, changes) > 0
    expected = rows_of_spark(profile_store.current(spark, whole))
    assert profile_store.merge(spark, whole, changes) == 0
    assert rows_of_spark(profile_store.current(spark, whole)) == expected

    # Newest changes first, in three batches: out-of-order arrival must not matter.
    split = work_dir(spark, "test-profiles")
    profile_store.create(spark, split, base)
    bucket = F.pmod(F.xxhash64("change_id"), F.lit(3))
    for b in (2, 0, 1):
        profile_store.merge(spark, split, changes.where(bucket == b))
    assert rows_of_spark(profile_store.current(spark, split)) == expected


def test_erasure_leaves_all_other_rows_and_nothing_to_erase(spark):
    root, out = data_dir("odd"), work_dir(spark, "test-erased")
    gone = [r["user_id"] for r in profiles.erase_deleted_users(spark, root, out).collect()]
    assert gone and profiles.erase_deleted_users(spark, out).count() == 0
    for name in ("user_profiles", "profile_changes", "app_events"):
        before = read_table(spark, root, name)
        kept = before.where(F.col("user_id").isNull() | ~F.col("user_id").isin(gone))
        assert rows_of_spark(read_table(spark, out, name)) == rows_of_spark(kept)


def test_a_batch_rewrites_only_the_buckets_of_its_users(spark, tmp_path):
    """Made-up profiles: ten users change, one of them is deleted and was alone in its bucket."""
    root = data_dir("odd")
    base = read_table(spark, root, "user_profiles").dropDuplicates(["user_id"])
    table = str(tmp_path / "profiles")
    profile_store.create(spark, table, base, rows_per_bucket=1)
    before = profile_store.current_versions(spark, table)
    users = [r.user_id for r in base.orderBy("user_id").limit(10).collect()]
    rows = [(i, u, "delete" if i == 0 else "update", "US", "pro") for i, u in enumerate(users)]
    changes = spark.createDataFrame(rows, "change_id bigint, user_id bigint, op string, country string, plan string").selectExpr(
        "change_id", "user_id", "op", "timestamp'2030-01-01' AS changed_at", "country", "plan", "cast(null AS string) AS email")
    assert profile_store.merge(spark, table, changes) == 10
    after = profile_store.current_versions(spark, table)
    assert 0 < sum(after[b] != before.get(b) for b in after) <= 10 < len(after)
    got = {r.user_id: r.plan for r in profile_store.current(spark, table).collect()}
    assert got == {r.user_id: "pro" if r.user_id in users else r.plan for r in base.collect() if r.user_id != users[0]}
