"""A profile table kept in buckets of users and merged with change batches exactly once.

Layout under the table folder:

* ``layout``                  -- the number of buckets, fixed when the table is made.
* ``base/bucket=B``           -- the profiles as first loaded; the fold needs each user's original row.
* ``versions/v=N/bucket=B``   -- the buckets that merge N rewrote; a bucket's newest complete version is current.
* ``applied/bucket=B``        -- every change row already merged (distinct per change_id).

A user's profile and changes are in the bucket that the hash of the user id names, and a batch
reads and rewrites only the buckets of its own users.  It merges only changes whose id is not in
``applied``, so rerunning a batch is a no-op.  The affected users are refolded from their whole
change log, which makes the result the same for any split of the feed into batches and for
changes that arrive out of order.  A merge never overwrites what it reads: a job lost halfway
leaves the previous versions current, as an incomplete version folder has no ``_SUCCESS``
marker and is ignored, and the next attempt writes under a higher number.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profiles import OPS, PROFILE_COLUMNS, distinct_changes, fold_changes
from quarry.session import stored
from quarry.sources.tables import SCHEMAS

ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 4096


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, _, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers N of the ``<prefix>=N`` folders, ascending."""
    fs, hpath, _ = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{prefix}="))


def current_versions(spark: SparkSession, table_dir: str) -> dict[int, int]:
    """The newest complete version of every bucket that holds or held a profile."""
    found = {}
    for v in _numbers(spark, f"{table_dir}/versions", "v"):
        if _exists(spark, f"{table_dir}/versions/v={v}"):
            found |= dict.fromkeys(_numbers(spark, f"{table_dir}/versions/v={v}", "bucket"), v)
    return found


def exists(spark: SparkSession, table_dir: str) -> bool:
    return any(_exists(spark, f"{table_dir}/versions/v={v}") for v in _numbers(spark, f"{table_dir}/versions", "v"))


def _bucket(spark: SparkSession, table_dir: str) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(spark.read.parquet(f"{table_dir}/layout").head()[0])).cast("int")


def _write_version(spark: SparkSession, table_dir: str, rows: DataFrame, touched: Iterable[int]) -> None:
    """Write the buckets ``touched`` anew.  An empty one keeps a row that is no profile, to replace the old version."""
    marks = spark.createDataFrame([(b,) for b in touched], "bucket int").withColumn("live", F.lit(False))
    rows = rows.withColumn("live", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    # A number above every folder present, complete or left behind by a lost job.
    v = max(_numbers(spark, f"{table_dir}/versions", "v"), default=-1) + 1
    rows.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{table_dir}/versions/v={v}")


def create(spark: SparkSession, table_dir: str, profiles: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Start a table from a profile snapshot (version 0)."""
    snap = profiles.select(*PROFILE_COLUMNS)
    if not _exists(spark, f"{table_dir}/layout"):
        buckets = min(MAX_BUCKETS, snap.count() // rows_per_bucket + 1)
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("errorifexists").parquet(f"{table_dir}/layout")
    if not _exists(spark, f"{table_dir}/base"):
        (snap.withColumn("bucket", _bucket(spark, table_dir)).repartition("bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(f"{table_dir}/base"))
    base = _read(spark, f"{table_dir}/base", "user_profiles")
    _write_version(spark, table_dir, base, [r[0] for r in base.select("bucket").distinct().collect()])


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
    return spark.read.schema(f"{schema}, bucket int").parquet(path)


def current(spark: SparkSession, table_dir: str, buckets: Iterable[int] | None = None) -> DataFrame:
    """The profiles as of the last merge, or those of some buckets."""
    versions = current_versions(spark, table_dir)
    paths = [f"{table_dir}/versions/v={versions[b]}/bucket={b}" for b in sorted(versions if buckets is None else
                                                                              versions.keys() & set(buckets))]
    if not paths:
        return spark.createDataFrame([], SCHEMAS["user_profiles"]).select(*PROFILE_COLUMNS)
    return spark.read.parquet(*paths).where("live").select(*PROFILE_COLUMNS)


def merge(spark: SparkSession, table_dir: str, changes: DataFrame) -> int:
    """Merge a batch of raw change rows; returns how many new changes were applied."""
    batch = distinct_changes(changes).withColumn("bucket", _bucket(spark, table_dir)).transform(stored)
    touched = [r[0] for r in batch.select("bucket").distinct().collect()]
    has_log = _exists(spark, f"{table_dir}/applied")
    if has_log:
        log = _read(spark, f"{table_dir}/applied", "profile_changes").where(F.col("bucket").isin(touched))
        # The batch is appended to the log it is filtered against, so cut its lineage first.
        batch = batch.join(log.select("change_id"), "change_id", "left_anti").transform(stored)
    n_new = batch.count()
    if n_new == 0:
        return 0
    users = batch.where(F.col("op").isin(OPS)).select("user_id", "bucket").distinct().transform(stored)
    touched = [r[0] for r in users.select("bucket").distinct().collect()]
    if touched:
        user_log = (batch.unionByName(log) if has_log else batch).drop("bucket").join(users, "user_id", "left_semi")
        base = _read(spark, f"{table_dir}/base", "user_profiles").where(F.col("bucket").isin(touched))
        kept = current(spark, table_dir, touched).join(users, "user_id", "left_anti")
        merged = kept.unionByName(fold_changes(base.drop("bucket").join(users, "user_id", "left_semi"), user_log)
                                  .select(*PROFILE_COLUMNS))
        _write_version(spark, table_dir, merged.withColumn("bucket", _bucket(spark, table_dir)), touched)
    batch.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{table_dir}/applied")
    return n_new
