"""Session settings and the shared work folder used for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every quarry job relies on: UTC wall clock so that dates and hours are UTC,
# JSON objects with a repeated key accepted, adaptive execution so that shuffle partition counts and skewed joins are fixed at run time.
# Python workers hold a batch of rows several times over, as Arrow, Python and result values, so batches are small.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with quarry's required settings; the Spark UI stays off."""
    builder = SparkSession.builder.master(master).appName("quarry")
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings quarry needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if not key.startswith("spark.sql.adaptive") or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and lineage cuts all live under it, so that they
    survive the loss of any executor.  A cluster session without the setting is refused rather
    than given a machine-local folder; a single-process ``local`` session, where every task
    shares the machine, gets a fresh scratch folder of its own, recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
        if chosen.isDefined():
            return str(chosen.get()).rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Like ``checkpoint()``, this cuts the lineage, but it computes the rows once instead of twice.
    """
    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
