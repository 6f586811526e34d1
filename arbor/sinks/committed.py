"""Outputs that are written once per attempt and published by a commit record.

A job that may be stopped and rerun writes each piece of output (a batch of
a stream, a run of a batch job) into a fresh attempt folder,
``<root>/batch=<n>/attempt=<id>``, and only then appends a row to the commit
table ``<root>/_commits``. Readers take, for every batch, the latest
committed attempt. Nothing is ever overwritten or deleted: an attempt that
was cut short is simply never committed, and a replayed batch publishes a
new attempt that supersedes the old one.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def is_missing_path(err: Exception) -> bool:
    text = str(err)
    return ("PATH_NOT_FOUND" in text or "does not exist" in text
            or "UNABLE_TO_INFER_SCHEMA" in text)


class CommittedOutput:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, df: DataFrame, batch: int, partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> str:
        """Write ``df`` with the given writer options as a new attempt of ``batch`` and commit it."""
        path = f"{self.root}/batch={batch}/attempt=a{uuid.uuid4().hex[:16]}"
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.spark.createDataFrame([(int(batch), path, time.time_ns())],
                                   "batch long, path string, committed_at long") \
            .write.mode("append").parquet(f"{self.root}/_commits")
        return path

    def committed(self, after: int | None = None) -> list[tuple[int, str]]:
        """``(batch, path)`` of the latest committed attempt of every batch
        (only batches above ``after`` when given), in batch order. The commit
        table holds one small row per attempt."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/_commits")
        except Exception as err:
            if is_missing_path(err):
                return []
            raise
        if after is not None:
            commits = commits.filter(F.col("batch") > after)
        latest = commits.groupBy("batch").agg(F.max_by("path", "committed_at").alias("path"))
        return sorted((int(r.batch), r.path) for r in latest.collect())

    def latest_batch(self) -> int | None:
        done = self.committed()
        return done[-1][0] if done else None

    def read(self, schema: StructType, after: int | None = None,
             with_batch: bool = False) -> DataFrame:
        """The committed attempts as one DataFrame (``batch`` column added on
        request); only batches above ``after`` when given.

        The whole folder is read in one scan, with ``batch`` and ``attempt``
        discovered from the folder names, and joined to the latest commit of
        each batch, so the plan stays the same size however many batches
        there are.
        """
        fields = schema.fieldNames()
        try:
            commits = self.spark.read.parquet(f"{self.root}/_commits")
            full = StructType(list(schema.fields)
                              + [StructField("batch", LongType()), StructField("attempt", StringType())])
            data = self.spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        except Exception as err:
            if not is_missing_path(err):
                raise
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("batch", F.lit(None).cast("long")) if with_batch else empty
        latest = commits.groupBy("batch").agg(F.max_by("path", "committed_at").alias("path")) \
            .select(F.col("batch").cast("long").alias("batch"),
                    F.regexp_extract("path", r"attempt=([^/]+)$", 1).alias("attempt"))
        if after is not None:
            latest = latest.filter(F.col("batch") > after)
            data = data.filter(F.col("batch") > after)
        kept = data.join(latest, ["batch", "attempt"], "left_semi")
        cols = [F.col(f) for f in fields]
        if with_batch:
            cols.append(F.col("batch"))
        return kept.select(*cols)
