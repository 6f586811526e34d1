"""Reading the log of a bulk load into a search index.

The log has a row for every item of every attempt: ``load_id``, ``request_id``,
``attempt`` (0 for the first send), ``action``, ``doc_id``, ``body``, ``status``
and ``error``. An item logged twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _accepted() -> Column:
    """Whether the index took the item; no answer means that it did not."""
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))


def _documents(items: DataFrame) -> DataFrame:
    """One row per document of a request: bytes first sent, the attempts made
    (as bits), whether one was accepted, and the last answer."""
    sent = F.when(F.col("attempt") == 0, F.octet_length("body"))
    return items.groupBy("load_id", "request_id", "doc_id").agg(
        F.coalesce(F.max(sent), F.lit(0)).cast("bigint").alias("bytes"), F.bit_or(F.expr("shiftleft(1L, attempt)")).alias("attempts"),
        F.max(_accepted()).alias("accepted"), F.max_by(F.struct("status", "error"), "attempt").alias("last"))


def request_report(items: DataFrame) -> DataFrame:
    """Per request its ``documents``, ``bytes``, ``retries`` and ``rejected`` documents."""
    return _documents(items).groupBy("load_id", "request_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("bytes").alias("bytes"),
        F.expr("cast(bit_count(bit_or(attempts) & ~1L) as bigint)").alias("retries"), F.count_if(~F.col("accepted")).alias("rejected"))


def rejected_documents(items: DataFrame) -> DataFrame:
    """Documents that no attempt of their request brought into the index, with
    the last status and error."""
    return _documents(items).where("not accepted").select("load_id", "request_id", "doc_id", "last.status", "last.error")


def indexed_bodies(items: DataFrame) -> DataFrame:
    """What all loads together left in the index: ``doc_id`` and ``body``."""
    last = F.max_by(F.struct("action", "body"), F.struct("request_id", "attempt")).alias("last")
    return items.where(_accepted()).groupBy("doc_id").agg(last).where("last.action = 'index'").select("doc_id", "last.body")


def index_repairs(rows: DataFrame, key: str, items: DataFrame) -> DataFrame:
    """Actions that bring an index in step with ``rows``, whose documents have
    all columns as fields and ``key`` as their id.

    Returns ``doc_id``, ``action`` (``index`` or ``delete``) and the other
    columns, null for a delete. A null field equals an absent one; the order of
    keys and spacing don't matter. Once the actions took effect there are none.
    """
    others = [c for c in rows.columns if c != key]
    right = rows.select(F.col(key).alias("doc_id"), F.struct(*rows.columns).alias("right"))
    fields = F.expr("size(filter(map_values(from_json(body, 'map<string,string>')), x -> x is not null))")
    held = indexed_bodies(items).select("doc_id", F.from_json("body", rows.schema).alias("held"), fields.alias("fields"))
    known = sum((F.col(f"right.{c}").isNotNull().cast("int") for c in rows.columns), F.lit(0))
    same = F.lit(True)
    for c in rows.columns:
        same = same & F.col(f"right.{c}").eqNullSafe(F.col(f"held.{c}"))
    both = right.withColumn("listed", F.lit(True)).join(held.withColumn("present", F.lit(True)), "doc_id", "full")
    wrong = both.where(F.col("listed").isNull() | F.col("present").isNull() | ~(same & (F.col("fields") == known)))
    return wrong.select("doc_id", F.when(F.col("listed"), "index").otherwise("delete").alias("action"), *(F.col(f"right.{c}").alias(c) for c in others))
