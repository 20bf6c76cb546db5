"""Input tables read as file streams with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import SCHEMAS, table_path, validate_schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of ``<root>/<name>.parquet`` in the order the source lists them.

    A table stored as a folder is streamed file by file as files land in it.  A table stored as
    one file is streamed from its parent folder, filtered to that file name, because a file
    stream needs a folder to watch.  The declared schema is imposed (and checked first against
    the footers), so a new file with a different layout fails the query instead of changing it.
    ``files_per_batch`` bounds the size of each micro-batch.
    """
    path = table_path(root, name)
    validate_schema(spark, path, SCHEMAS[name])
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).parquet(parent)
