"""Ordered chunking of per-root lists and top-k roots.

A root's descendant list can be far larger than one index document should
be. ``chunk_sorted_lists`` numbers every entry by its position in the root's
sorted list without sending a whole root to one task: rows are range
partitioned on (root, sort keys), so a very large root spans many
partitions; each partition numbers its rows locally, and a small table of
per-partition counts turns local numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from arbor.operators.hierarchy import col
from arbor.workspace import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def number_within_groups(rows: DataFrame, group: str, order: Sequence[str],
                         partitions: int | None = None) -> DataFrame:
    """Add ``__pos``: 0-based position of each row within its group, in
    ascending ``order`` with nulls first. Rows equal in group and order keys
    are interchangeable and receive consecutive positions."""
    keys = [col(group)] + [col(c).asc_nulls_first() for c in order]
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    local = (ranged.withColumn("__part", F.spark_partition_id())
             .withColumn("__mid", F.monotonically_increasing_id()))
    local = local.withColumn(
        "__local", F.col("__mid") - F.shiftleft(F.col("__part").cast(LongType()), _LOCAL_BITS))
    # Positions hold only if counts and rows come from one evaluation of the partitioning.
    local = written(local, "numbered-rows")
    spans = local.groupBy(col(group).alias("__g"), "__part").agg(
        F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__cnt"))
    before = Window.partitionBy("__g").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    joined = local.join(spans, (local[f"`{group}`"].eqNullSafe(spans["__g"]))
                        & (local["__part"] == spans["__part"]), "inner")
    return joined.select(
        *[local[f"`{c}`"] for c in rows.columns],
        (F.col("__offset") + local["__local"] - F.col("__first")).alias("__pos"))


def chunk_sorted_lists(rows: DataFrame, group: str, fields: Sequence[str], chunk_size: int,
                       name: str, partitions: int | None = None) -> DataFrame:
    """Per group, the sorted list of ``struct(fields)`` cut into consecutive
    pieces of at most ``chunk_size``: columns ``group, chunk, name``.

    No group's list is ever gathered whole; each output row holds at most
    ``chunk_size`` entries.
    """
    numbered = number_within_groups(rows, group, fields, partitions)
    return (numbered.groupBy(col(group), (F.col("__pos") / F.lit(chunk_size)).cast(LongType())
                             .cast(IntegerType()).alias("chunk"))
            .agg(F.sort_array(F.collect_list(F.struct(*[col(f) for f in fields]))).alias(name)))


def top_k(rows: DataFrame, k: int, order: Sequence, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    Spark plans ``orderBy`` + ``limit`` as a per-partition top-k followed by
    a merge of at most ``k`` rows per partition.
    """
    best = rows.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_name, F.row_number().over(w).cast(IntegerType()))
