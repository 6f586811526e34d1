"""Digests of very long lists."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.runtime import ship_package

#: Numbers that one piece of a list may span.
BLOCK = 100_000


def number_list_digests(rows: DataFrame, group: str, number: str) -> DataFrame:
    """SHA-256 of each group's distinct numbers, in ascending order and joined
    by commas: ``group`` and ``sha256``.

    Lists are put together in pieces and pass through the digest piece by
    piece, so that the largest group needs no more memory than others. Rows
    without a group or number are left out.
    """
    ship_package(rows.sparkSession)
    rows = rows.where(F.col(group).isNotNull() & F.col(number).isNotNull())
    pieces = (rows.groupBy(F.col(group).cast("string").alias("group"), F.floor(F.col(number) / BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_set(number)).cast("array<string>"), ",").alias("piece"))
              .repartition("group").sortWithinPartitions("group", "block").select("group", "piece"))

    def digest(batches):
        current, state = None, None
        for batch in batches:
            groups, digests = [], []
            for name, piece in zip(batch.column("group").to_pylist(), batch.column("piece").to_pylist()):
                if name == current:
                    state.update(b"," + piece.encode())
                    continue
                if state:
                    groups.append(current)
                    digests.append(state.hexdigest())
                current, state = name, hashlib.sha256(piece.encode())
            yield pa.record_batch({"group": pa.array(groups, pa.string()), "sha256": pa.array(digests, pa.string())})
        if state:
            yield pa.record_batch({"group": [current], "sha256": [state.hexdigest()]})

    return pieces.mapInArrow(digest, "group string, sha256 string").select(F.col("group").alias(group), "sha256")
