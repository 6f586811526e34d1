"""Intermediate tables that cut a job's lineage.

They are written below the session's shared checkpoint folder, so work that
follows survives the loss of executors and reads measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arbor.workspace import new_run_dir


def write_out(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh scratch folder and read it back."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
