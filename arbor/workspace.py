"""Scratch space for jobs that must write intermediate tables.

Jobs that cut lineage, stage files or keep streaming progress write under the
folder the session names in ``spark.checkpoint.dir`` (a shared file system on
a cluster). Each run takes a fresh sub-folder, so reruns never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path for one run of one job."""
    return f"{checkpoint_root(spark)}/arbor/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to a fresh folder and read it back, which
    cuts its lineage and fixes its rows."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
