"""Writing tables in other formats and reading them back losslessly; partition-replacing writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Microsecond timestamps with an explicit offset, so text formats keep full precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Marks a null in CSV so that it differs from an empty string.
CSV_NULL = "\\N"

_OPTIONS = {
    "csv": {"header": "true", "nullValue": CSV_NULL, "emptyValue": "", "quoteAll": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": TIMESTAMP_FORMAT, "escape": "\"", "multiLine": "true", "encoding": "UTF-8"},
    "json": {"timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"},
    "orc": {},
    "xml": {"rowTag": "row", "rootTag": "rows", "timestampFormat": TIMESTAMP_FORMAT,
            "ignoreSurroundingSpaces": "false", "nullValue": CSV_NULL},
}
FORMATS = list(_OPTIONS)


def write_as(df: DataFrame, path: str, fmt: str) -> None:
    df.write.format(fmt).options(**_OPTIONS[fmt]).mode("errorifexists").save(path)


def read_as(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    return spark.read.format(fmt).options(**_OPTIONS[fmt]).schema(schema).load(path)


def round_trip_report(spark: SparkSession, df: DataFrame, folder: str, formats: list[str] = FORMATS) -> DataFrame:
    """Write ``df`` once per format under ``folder`` and count rows read back and rows matching.

    A row matches when an equal row exists in ``df``, counted as multisets (intersectAll).
    """
    rows = []
    for fmt in formats:
        path = f"{folder}/{fmt}"
        write_as(df, path, fmt)
        back = read_as(spark, path, fmt, df.schema)
        rows.append((fmt, back.count(), back.intersectAll(df).count()))
    return spark.createDataFrame(rows, "format string, n_rows bigint, n_matching bigint")


def write_partitions(df: DataFrame, path: str, by: str, replace: bool = False) -> None:
    """Write ``df`` partitioned by ``by``; with ``replace`` only the partitions present in ``df``
    are overwritten (dynamic partition overwrite), all others stay as they are."""
    writer = df.write.format("parquet").partitionBy(by)
    if replace:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    else:
        writer.mode("errorifexists").save(path)
