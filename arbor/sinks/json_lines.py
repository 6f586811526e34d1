"""JSON Lines output: one object per row, null fields omitted, empty arrays kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a folder of JSON Lines files; an existing folder is an error."""
    df.write.mode("errorifexists").json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON Lines written by ``write_json_lines`` back with a declared schema."""
    return spark.read.schema(schema).json(folder)
