"""Profile dimension maintenance from a change feed (insert / update / delete).

A user's final row depends only on the user's own changes and original row, so every step is
a per-user aggregation of mergeable values (last change, last delete, first change of the
current life) instead of a replay.  The same fold serves the batch merge, the table diff and
the streaming upsert, which is why a batch split or a replay cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.events import clean_text_key
from quarry.functions.time import MICROS_PER_DAY, utc_date
from quarry.operators import ordered

PROFILE_COLUMNS = ["user_id", "created_at", "updated_at", "country", "plan", "email", "display_name"]
CHANGE_COLUMNS = ["change_id", "user_id", "op", "changed_at", "country", "plan", "email"]
OPS = ["insert", "update", "delete"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redelivered rows count once), op trimmed and lower-cased."""
    others = [c for c in CHANGE_COLUMNS if c != "change_id"]
    one = changes.groupBy("change_id").agg(F.min(F.struct(*others)).alias("_r"))
    return one.select("change_id", *[F.col("_r")[c].alias(c) for c in others]) \
        .withColumn("op", clean_text_key("op")).select(*CHANGE_COLUMNS)


def fold_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Final profile rows of the users named in ``changes`` (deleted users give no row).

    ``changes`` must already be distinct per change_id with normalized ops.  Changes apply in
    (changed_at, change_id) order.  The last change decides the values; a user whose current
    life began after a delete, or who had no original row, is created by the first change of
    that life (created_at = its changed_at, display_name null).
    """
    ch = changes.where(F.col("op").isin(OPS)).withColumn(
        "_key", F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("i")))
    per_user = ch.groupBy("user_id").agg(
        F.max(F.struct("_key", "op", "country", "plan", "email")).alias("_last"),
        F.max(F.when(F.col("op") == "delete", F.col("_key"))).alias("_del"))
    life = (ch.where(F.col("op") != "delete")
            .join(per_user.select("user_id", "_del"), "user_id")
            .where(F.col("_del").isNull() | (F.col("_key") > F.col("_del")))
            .groupBy("user_id").agg(F.min("_key").alias("_life")))
    orig = base.select("user_id", F.col("created_at").alias("_created"),
                       F.col("display_name").alias("_name"), F.lit(True).alias("_had"))
    fin = (per_user.where(F.col("_last.op") != "delete")
           .join(life, "user_id", "left").join(orig, "user_id", "left"))
    keep_orig = F.col("_del").isNull() & F.col("_had").isNotNull()
    return fin.select(
        "user_id",
        F.when(keep_orig, F.col("_created")).otherwise(F.col("_life.t")).alias("created_at"),
        F.col("_last._key.t").alias("updated_at"),
        F.col("_last.country").alias("country"), F.col("_last.plan").alias("plan"),
        F.col("_last.email").alias("email"),
        F.when(keep_orig, F.col("_name")).alias("display_name"))


def apply_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Profiles after every change: untouched users as they were, touched users folded."""
    ch = distinct_changes(changes)
    touched = ch.where(F.col("op").isin(OPS)).select("user_id").distinct()
    untouched = profiles.join(touched, "user_id", "left_anti")
    return untouched.select(*PROFILE_COLUMNS).unionByName(fold_changes(profiles, ch).select(*PROFILE_COLUMNS))


def profile_history(changes: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Validity interval [valid_from, valid_to) of every distinct change, per user.

    valid_to is the next change's changed_at in (changed_at, change_id) order, found per
    (user, day) with the day-edge carried over, so one busy user does not serialize the job.
    """
    ch = ordered.with_bucket(distinct_changes(changes), "changed_at", bucket_micros)
    ch = ordered.previous_value(ch, ["user_id"], ["changed_at", "change_id"], "changed_at", "valid_to",
                                descending=True)
    return ch.select("user_id", "change_id", "op", F.col("changed_at").alias("valid_from"), "valid_to",
                     "country", "plan", "email")


def plan_at_purchase(purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Each purchase with the non-delete interval holding its ts (valid_from <= ts < valid_to).

    A pure range condition would make Spark compare every purchase of a user with every
    interval of that user.  Intervals are instead spread over the UTC days they cover (open
    intervals up to the user's last purchase) and joined on (user, day), then the range is
    checked; intervals of one user never overlap, so at most one matches.
    """
    last_buy = purchases.groupBy("user_id").agg(F.max("ts").alias("_last_ts"))
    iv = (history.where((F.col("op") != "delete")
                        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
          .join(last_buy, "user_id")
          .where(F.col("valid_from") <= F.col("_last_ts"))
          .withColumn("_day", F.explode(F.sequence(
              utc_date("valid_from"), utc_date(F.coalesce(F.col("valid_to"), F.col("_last_ts"))))))
          .select("user_id", "_day", F.col("change_id"), F.col("plan"),
                  F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")))
    p = purchases.withColumn("_day", utc_date("ts"))
    cond = ((p["user_id"] == iv["user_id"]) & (p["_day"] == iv["_day"])
            & (iv["_from"] <= p["ts"]) & (iv["_to"].isNull() | (p["ts"] < iv["_to"])))
    return p.join(iv, cond, "left").select(p["event_id"], p["user_id"], p["ts"], p["value"],
                                           iv["change_id"], iv["plan"])


def diff_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Users added, removed or changed between two profile tables, with the changed columns."""
    cols = [c for c in PROFILE_COLUMNS if c != "user_id"]
    o = old.select("user_id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select("user_id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    j = o.join(n, "user_id", "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in cols]),
                       lambda x: x.isNotNull())
    kind = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed")
            .otherwise("changed"))
    both = F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull()
    out = j.select("user_id", kind.alias("kind"),
                   F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.where((F.col("kind") != "changed") | (F.size("changed_columns") > 0))


def churn_by_plan(profiles: DataFrame, changes: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Users who moved away from each plan, or were deleted while on it, per month of the change.

    What a user had before a change is the change before it, or the stored profile if there is
    none.  Changes to users who do not exist and changes that keep the plan count nowhere.
    """
    ch = distinct_changes(changes).where(F.col("op").isin(OPS)).withColumn("_state", F.struct("op", "plan"))
    ch = ordered.previous_value(ordered.with_bucket(ch, "changed_at", bucket_micros), ["user_id"],
                                ["changed_at", "change_id"], "_state", "_before")
    stored = profiles.select("user_id", F.col("plan").alias("_stored"), F.lit(True).alias("_had"))
    first = F.col("_before").isNull()
    existed = F.when(first, F.coalesce("_had", F.lit(False))).otherwise(F.col("_before.op") != "delete")
    deleted = F.col("op") == "delete"
    known = (ch.join(stored, "user_id", "left").where(existed)
             .withColumn("_old", F.when(first, F.col("_stored")).otherwise(F.col("_before.plan")))
             .where(deleted | ~F.col("plan").eqNullSafe(F.col("_old"))))
    per_user = known.groupBy(F.col("_old").alias("plan"), F.trunc(utc_date("changed_at"), "month").alias("month"),
                             "user_id").agg(F.max(~deleted).alias("_moved"), F.max(deleted).alias("_deleted"))
    return per_user.groupBy("plan", "month").agg(
        F.count_if("_moved").alias("n_moved"), F.count_if("_deleted").alias("n_deleted"),
        F.count(F.lit(1)).alias("n_left"))


def deleted_users(changes: DataFrame) -> DataFrame:
    """(user_id, deleted_at) of users whose last change is a delete."""
    last = changes.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("changed_at", "change_id", clean_text_key("op").alias("op"))).alias("_last"))
    return last.where(F.col("_last.op") == "delete").select("user_id", F.col("_last.changed_at").alias("deleted_at"))


def erasure_receipts(erased: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """For each erased user the stored rows of each table, under the given column names.

    Rows are counted per user before the join, so a user with very many rows moves one row a task.
    """
    out = erased
    for column, table in tables.items():
        counts = table.groupBy("user_id").agg(F.count(F.lit(1)).alias(column))
        out = out.join(counts, "user_id", "left").withColumn(column, F.coalesce(column, F.lit(0)).cast("bigint"))
    return out
