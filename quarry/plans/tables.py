"""Schema-checked access to the input tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import prepare
from quarry.sources.tables import read_table

# Tables whose rows are whole documents or pages.  A Parquet file of them can hold many
# megabytes in a single row group, which the scan cannot split, so a small table may arrive
# as one task while every row needs seconds of text work.
WIDE_ROW_TABLES = frozenset({"corpus_docs", "crawl_pages", "page_visits", "site_crawl"})


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema after preparing the session.

    A wide-row table that the scan splits into fewer tasks than the session has cores is
    spread round-robin over the cores; a large table already has enough splits and is left
    as scanned, so no shuffle is added at scale.
    """
    prepare(spark)
    df = read_table(spark, root, name)
    if name in WIDE_ROW_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
