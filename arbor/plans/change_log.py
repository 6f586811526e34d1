"""Jobs that bring the entity table and its index up to date from the log of
later changes, ``entity_changes``."""

from __future__ import annotations

from pyspark.sql import functions as F

from arbor.model import STUDY_MODEL
from arbor.operators import change_log
from arbor.sinks import index_load
from arbor.sinks.bulk import BulkLimits
from arbor.sources.warehouse import read_table
from arbor.workspace import new_run_dir, written


def _tables(spark, warehouse_dir):
    """The records and the deciding message of every changed entity."""
    changes = change_log.latest_changes(read_table(spark, warehouse_dir, "entity_changes"))
    return read_table(spark, warehouse_dir, "entity_records"), written(changes, "latest-changes")


def apply_entity_changes(spark, warehouse_dir, out_dir: str | None = None):
    """Write the updated entity table to ``<out_dir>/records`` and messages
    that can't be read to ``<out_dir>/quarantine``; returns the table."""
    out_dir = out_dir or new_run_dir(spark, "apply_entity_changes")
    records, changes = _tables(spark, warehouse_dir)
    change_log.unreadable_messages(read_table(spark, warehouse_dir, "entity_changes")).write.parquet(f"{out_dir}/quarantine")
    change_log.apply_changes(records, changes).write.parquet(f"{out_dir}/records")
    return spark.read.schema(records.schema).parquet(f"{out_dir}/records")


def study_change_report(spark, warehouse_dir):
    """Entities that every study gained, lost or has with other values."""
    records, changes = _tables(spark, warehouse_dir)
    return change_log.membership_changes(records, change_log.new_records(changes, records), changes, STUDY_MODEL)


def study_document_deletes(spark, warehouse_dir, index: str = "studies", out_dir: str | None = None,
                           url: str | None = None, limits: BulkLimits = BulkLimits()):
    """Delete the documents of studies that the log deleted from the index and
    return them: ``doc_id``, ``deleted_offset`` and ``deleted_at``."""
    records, changes = _tables(spark, warehouse_dir)
    studies = records.where("_table = 'study'").select(F.col("_id").alias("doc_id"))
    gone = (changes.where("_table = 'study' and value is null")
            .select(F.col("_id").alias("doc_id"), F.col("msg_offset").alias("deleted_offset"), F.col("event_time").alias("deleted_at"))
            .join(studies, "doc_id", "left_semi"))
    gone = written(gone, "deleted-studies")
    index_load.delete_documents(gone, index, out_dir or new_run_dir(spark, "study_document_deletes"), url=url, limits=limits)
    return gone
