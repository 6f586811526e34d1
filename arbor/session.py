"""Session settings suited to large inputs.

Apply them when building a session (``builder.config(map=SCALE_SETTINGS)``)
or with ``apply_scale_settings``. They keep adaptive execution on, let it
split skewed join partitions (a parent holding a large share of all
children), and make broadcast joins a run-time decision based on measured
sizes only: the planner's estimate-based broadcast is off, and a side is
broadcast once its materialised shuffle output is below the adaptive
threshold.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_settings(spark: SparkSession) -> None:
    """Set ``SCALE_SETTINGS`` on a running session (SQL settings only)."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
