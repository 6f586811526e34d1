"""Exact duplicates by progressive refinement.

Texts are compared by length first, then by a hash of their first characters,
and only texts that still share both are hashed in full. The keys that
survive reach the second reading of the texts as a bitmap of fixed size, so
nothing but a few numbers per document is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.scratch import write_out

HEAD_CHARACTERS = 64
#: Bits of the bitmap of surviving keys: 4 MB however many documents there are.
BITMAP_BITS = 1 << 25


def _outline(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", text.alias("text"), F.length(text).alias("length"))
            .withColumn("head", F.xxhash64("length", F.substring("text", 1, HEAD_CHARACTERS))))


def _surviving_heads(outline: DataFrame) -> DataFrame:
    """Heads shared by several texts, as one bitmap row per 32,768 slots."""
    # Rows are reduced to one per length and head before they are shuffled.
    counts = outline.groupBy("length", "head").agg(F.count("*").alias("n")).where("n > 1")
    slot = F.pmod("head", F.lit(BITMAP_BITS))
    return (counts.groupBy(F.bitmap_bucket_number(slot).alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))


def exact_copies(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """Group documents whose texts are identical; the largest ``doc_id`` stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document of
    the group that stays), ``group_size``, ``kept`` and ``text_sha256`` (null
    where length and head already told a text apart, unless ``digest_all``). A null
    text counts as empty. Rows that repeat a ``doc_id`` are one document given
    more than once: each counts for ``group_size`` and they stay or go
    together. Further columns are ignored; an empty table gives an empty one.
    """
    outline = _outline(docs)
    survivors = write_out(_surviving_heads(outline), "surviving-heads")
    slot = F.pmod("head", F.lit(BITMAP_BITS))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.expr("substring(bits, cast(place div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = (outline.withColumns({"block": F.bitmap_bucket_number(slot), "place": place})
              .join(F.broadcast(survivors), "block", "left")
              .withColumn("shared", F.coalesce(F.getbit(byte, F.expr("cast(place % 8 as int)")) == 1, F.lit(False)))
              .select("doc_id", "shared",
                      F.when(F.col("shared") | F.lit(digest_all), F.sha2("text", 256)).alias("text_sha256")))
    digests = write_out(marked, "text-digests")
    groups = write_out(digests.where("shared").groupBy("text_sha256")
                       .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    grouped = (digests.where("shared").join(groups, "text_sha256")
               .select("doc_id", "keep_id", "group_size", "text_sha256"))
    single = digests.where("not shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256")
    return (grouped.unionByName(single)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
