"""Jobs on ``bulk_items``, the log of all items sent to the patient index."""

from __future__ import annotations

from pyspark.sql import functions as F

from arbor.operators import load_log
from arbor.sinks import index_load
from arbor.sinks.bulk import BulkLimits
from arbor.sources.warehouse import read_table
from arbor.workspace import new_run_dir, written


def index_load_report(spark, warehouse_dir, out_dir: str | None = None):
    """Documents, bytes, retries and rejected documents of every bulk request;
    rejected ones are written to ``<out_dir>/rejected`` for repair."""
    items = read_table(spark, warehouse_dir, "bulk_items")
    load_log.rejected_documents(items).write.parquet(f"{out_dir or new_run_dir(spark, 'index_load_report')}/rejected")
    return load_log.request_report(items)


def repair_patient_index(spark, warehouse_dir, index: str = "patients", out_dir: str | None = None,
                         url: str | None = None, limits: BulkLimits = BulkLimits()):
    """Send and return only the actions that bring the patient index back in
    step with the table ``patients``."""
    patients = read_table(spark, warehouse_dir, "patients").select("id", "study_id", "age", "sex")
    repairs = written(load_log.index_repairs(patients, "id", read_table(spark, warehouse_dir, "bulk_items")), "index-repairs")
    out_dir = out_dir or new_run_dir(spark, "repair_patient_index")
    body = F.to_json(F.struct(F.col("doc_id").alias("id"), "study_id", "age", "sex")).alias("body")
    index_load.load_documents(repairs.where("action = 'index'").select("doc_id", body), index, out_dir, doc_id="doc_id", url=url, limits=limits)
    index_load.delete_documents(repairs.where("action = 'delete'"), index, out_dir, url=url, limits=limits)
    return repairs.select("doc_id", "action", "study_id", "age", "sex")
