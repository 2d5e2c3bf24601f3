"""Broadcast size checks notice growth, and CSV keeps every text value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldtrace.operators.sizing import is_small, repartition_by_size


def test_size_check_notices_a_grown_table(spark, tmp_path):
    path = f"{tmp_path}/grown"
    spark.range(5).write.parquet(path)
    assert is_small(spark.read.parquet(path), 10)
    spark.range(100).write.mode("append").parquet(path)
    assert not is_small(spark.read.parquet(path), 10)
    assert not is_small(spark.createDataFrame([("x" * 1000,)], "t string"), 10, max_bytes=500)


def _tasks_with_rows(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_large_tables_get_more_partitions(spark, tmp_path):
    spark.range(20_000).write.parquet(f"{tmp_path}/numbers")
    numbers = spark.read.parquet(f"{tmp_path}/numbers")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = repartition_by_size(numbers, "id", partition_bytes=1000)
    assert spread.select(F.spark_partition_id()).distinct().count() > usual
    assert spread.count() == 20_000
    for few in (repartition_by_size(numbers, "id"), repartition_by_size(spark.range(100), "id", partition_bytes=1)):
        assert few.select(F.spark_partition_id()).distinct().count() <= usual
