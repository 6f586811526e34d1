"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a warehouse folder. Filters and column
    selections applied later are pushed into the Parquet scan by Spark."""
    return spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{name}.parquet")


def table_path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}.parquet"
