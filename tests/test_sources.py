"""Schema-checked scans."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import storage
from quarry.sources.tables import SchemaMismatch, read_table, scan_table
from tests.oracle import compare, data_dir, duck


def test_scan_returns_every_row(spark):
    root = data_dir("odd")
    assert compare(scan_table(spark, root), duck(root), "SELECT * FROM app_events") == []


def test_scan_rejects_changed_type(spark, tmp_path):
    root = data_dir("sf0.001")
    bad = read_table(spark, root, "app_events").withColumn("value", F.col("value").cast("string"))
    bad.write.parquet(str(tmp_path / "app_events.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path))


def test_scan_rejects_one_renamed_column_among_many_files(spark, tmp_path):
    root = data_dir("sf0.001")
    good = read_table(spark, root, "app_events")
    target = str(tmp_path / "app_events.parquet")
    good.write.parquet(target)
    good.withColumnRenamed("page", "path").write.mode("append").parquet(target)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, str(tmp_path))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["convert_format", "write_partitioned"])
def test_storage_jobs_match_reference_sql(spark, name, scale):
    job, sql = {"convert_format": (storage.convert_format, storage.FORMAT_ROUND_TRIP_SQL),
                "write_partitioned": (storage.write_partitioned, storage.CORRECTED_PARTITIONS_SQL)}[name]
    root = data_dir(scale)
    assert compare(job(spark, root), duck(root), sql) == []
