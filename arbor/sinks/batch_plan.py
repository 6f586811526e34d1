"""Plan bulk batches as a DataFrame, with the sink's own packing rule.

Entry sizes are computed with column expressions; the greedy packing, which
is sequential by nature, runs once per partition over just (doc id, size)
pairs and reports each batch with its totals. Batch numbers are made unique across partitions by
putting the partition number in the high bits.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from arbor.runtime import ship_package
from arbor.sinks.bulk import BulkLimits, Packer

_BATCH_BITS = 32


def action_line(index: str, doc_id: Column, op: str = "index") -> Column:
    """The bulk action line naming the operation, the index and the document id."""
    meta = F.struct(F.lit(index).alias("_index"), doc_id.cast(StringType()).alias("_id"))
    return F.to_json(F.struct(meta.alias(op)))


def entry_size(index: str, doc_id: Column, body: Column, op: str = "index") -> Column:
    """UTF-8 bytes of the action line and the body line (none for a
    delete), newlines included."""
    action = F.octet_length(action_line(index, doc_id, op)) + F.lit(1)
    body_bytes = F.coalesce(F.octet_length(body) + F.lit(1), F.lit(0))
    return (action + body_bytes).cast(LongType())


def plan_batches(docs: DataFrame, index: str, limits: BulkLimits = BulkLimits(),
                 doc_id: str = "doc_id", body: str = "body") -> DataFrame:
    """``doc_id, batch, batch_docs, batch_bytes``: every document in exactly
    one batch, batches packed greedily in partition order."""
    ship_package(docs.sparkSession)
    sized = docs.select(F.col(doc_id).alias("doc_id"),
                        entry_size(index, F.col(doc_id), F.col(body)).alias("size"),
                        F.spark_partition_id().alias("part"))

    def pack(batches):
        packer, ids, high = Packer(limits), [], 0

        def packed():
            n = len(ids)
            return pa.record_batch({"doc_id": pa.array(ids, kind), "batch": [high + packer.batch] * n,
                                    "batch_docs": [packer.docs] * n, "batch_bytes": [packer.used] * n})

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for ident, size, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "size", "part"))):
                if not packer.fits(size):
                    yield packed()
                    ids = []
                high = part << _BATCH_BITS
                packer.add(size)
                ids.append(ident)
        if ids:
            yield packed()

    kind = docs.schema[doc_id].dataType.simpleString()
    return sized.mapInArrow(pack, f"doc_id {kind}, batch bigint, batch_docs bigint, batch_bytes bigint")
