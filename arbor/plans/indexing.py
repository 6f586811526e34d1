"""Index-loading jobs: bulk loads, batch plans, resumable loads and
incremental refreshes of study documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from arbor.model import STUDY_MODEL
from arbor.operators import documents, hierarchy
from arbor.plans.study import STUDY_DOCUMENT_SPEC
from arbor.sinks import index_load
from arbor.sinks.batch_plan import plan_batches
from arbor.sinks.bulk import BulkLimits
from arbor.sinks.committed import CommittedOutput
from arbor.sinks.staged import REQUESTS, STAGING_OPTIONS, index_state, read_requests, read_staged_requests, request_entries
from arbor.sources.warehouse import read_table, table_path
from arbor.streaming import entity_changes as ec
from arbor.workspace import new_run_dir, written


def study_table_documents(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One document per ``studies`` row: ``doc_id`` and a compact JSON body
    with ``id, country, type`` (null fields omitted)."""
    s = read_table(spark, warehouse_dir, "studies")
    return s.select(F.col("id").alias("doc_id"),
                    F.to_json(F.struct("id", "country", "type")).alias("body"))


def index_study_table(spark, warehouse_dir, index: str = "studies", out_dir: str | None = None,
                      url: str | None = None, limits: BulkLimits = BulkLimits()):
    """Bulk-load one document per ``studies`` row under its id and return
    what was sent: ``index_name, doc_id, body``."""
    out_dir = out_dir or new_run_dir(spark, "index_study_table")
    index_load.load_documents(study_table_documents(spark, warehouse_dir), index,
                                out_dir, doc_id="doc_id", url=url, limits=limits)
    return read_staged_requests(spark, out_dir).select(
        "index_name", F.col("doc_id").cast(LongType()).alias("doc_id"), "body")


def bulk_batch_plan(spark, warehouse_dir, index: str = "studies",
                    limits: BulkLimits = BulkLimits()):
    """Cut the ``studies`` documents into bulk batches within the limits."""
    return plan_batches(study_table_documents(spark, warehouse_dir), index, limits)


def _study_documents(records: DataFrame) -> DataFrame:
    doc = documents.build_documents(records, STUDY_MODEL, STUDY_DOCUMENT_SPEC)
    return doc.select(F.col("study__id").alias("doc_id"),
                      F.to_json(F.struct(*[F.col(c) for c in doc.columns])).alias("body"))


def resume_index_load(spark, warehouse_dir, out_dir: str | None = None, units: int | None = None,
                      stop_after: int | None = None, index: str = "studies", url: str | None = None,
                      unit_bytes: int = 1 << 30, limits: BulkLimits = BulkLimits()):
    """Load the example study documents in resumable units.

    Documents (exact repeats once) are built once and staged by load unit, a
    hash of the document id; unless ``units`` is given there is one for every
    ``unit_bytes`` of documents. Each unit's requests are then written, sent and
    recorded in a progress table when all were accepted. A rerun with the same
    ``out_dir`` goes on where the last one stopped: recorded units are skipped,
    and a unit that failed part-way has the same requests sent again, which
    replaces its documents because every action names the document id.
    ``stop_after`` ends a run after that many units, as an interrupted run would.

    Returns the documents the index holds (``doc_id, body``) with
    ``entries``, the number of index actions recorded for each (one per
    distinct version of the document).
    """
    out_dir = out_dir or new_run_dir(spark, "resume_index_load")
    staging, requests, progress = (CommittedOutput(spark, f"{out_dir}/{name}") for name in ("staging", "requests", "progress"))
    if not staging.committed():
        docs = _study_documents(read_table(spark, warehouse_dir, "entity_records")) \
            .dropDuplicates(["doc_id", "body"])
        docs = spark.read.schema(docs.schema).parquet(CommittedOutput(spark, f"{out_dir}/documents").write(docs, 0))
        total = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
        staging.write(docs.withColumn("unit", F.pmod(F.xxhash64("doc_id"), F.lit(units or 1 + total // unit_bytes))),
                      0, partition_by=["unit"])
    docs = spark.read.schema("doc_id bigint, body string, unit bigint").parquet(staging.committed()[-1][1])
    found = sorted(r.unit for r in docs.select("unit").distinct().collect()) or [0]
    done, prepared = {unit for unit, _ in progress.committed()}, dict(requests.committed())
    for unit in [u for u in found if u not in done][:stop_after]:
        part = docs.filter(F.col("unit") == unit).select("doc_id", "body")
        if unit not in prepared:
            prepared[unit] = requests.write(index_load.bulk_requests(part, index, doc_id="doc_id", limits=limits), unit,
                                            options=STAGING_OPTIONS)
        if url is not None:
            index_load.send_requests(read_requests(spark, prepared[unit]), url, limits, log=out_dir)
        progress.write(part.agg(F.count(F.lit(1)).alias("documents")), unit)
    entries = request_entries(requests.read(StructType.fromDDL(REQUESTS)))
    return index_state(entries, "entries").select(
        F.col("doc_id").cast(LongType()).alias("doc_id"), "body", "entries")


def merged_records(spark: SparkSession, warehouse_dir: str, state: DataFrame) -> DataFrame:
    """Base entity records with the change log applied: an entity named by
    a change key loses its base rows and takes its latest live version."""
    base = read_table(spark, warehouse_dir, "entity_records")
    keyed = base.withColumn("key", F.concat_ws(":", F.col("_table"), F.col("_id").cast("string")))
    kept = keyed.join(state.select("key"), "key", "left_anti").drop("key")
    live = ec.live_entities(state).select(*base.columns)
    return kept.unionByName(live)


def touched_studies(records: DataFrame, changed: DataFrame) -> DataFrame:
    """Study ids whose documents a set of changed ``(_table, _id)`` entities
    can affect, following parent links in ``records`` up to the study."""
    return hierarchy.ancestors_of_entities(records, STUDY_MODEL, changed, "study")


def refresh_changed_study_documents(spark, warehouse_dir, out_dir: str | None = None,
                                    index: str = "studies", url: str | None = None,
                                    limits: BulkLimits = BulkLimits()):
    """Rebuild only the study documents touched by the change log and
    replace them in the index.

    The change log is reduced to each entity's latest version by the
    streaming state job. Studies are touched when a changed entity hangs
    below them before or after the change. Only their subtrees are read out
    of the merged records to rebuild their documents, which are loaded under
    the study id, one for each study (of conflicting records, the one with the
    greatest text); studies of the base records that are gone get a delete action.
    Returns the actions sent: ``doc_id, body`` (null body for a delete).
    """
    out_dir = out_dir or new_run_dir(spark, "refresh_changed_study_documents")
    msgs = ec.read_message_log(spark, table_path(warehouse_dir, "entity_stream"))
    state = ec.entity_state_job(msgs, f"{out_dir}/changes").read()
    base = read_table(spark, warehouse_dir, "entity_records")
    merged = merged_records(spark, warehouse_dir, state)
    changed = state.select(F.substring_index("key", ":", 1).alias("_table"),
                           F.substring_index("key", ":", -1).cast("bigint").alias("_id"))
    touched = touched_studies(base, changed).unionByName(touched_studies(merged, changed)) \
        .distinct()
    touched = written(touched, "touched-studies")
    subtrees = written(hierarchy.subtree_records(merged, STUDY_MODEL, touched), "touched-subtrees")
    docs = _study_documents(subtrees).groupBy("doc_id").agg(F.max("body").alias("body"))
    index_load.load_documents(docs, index, f"{out_dir}/sent", doc_id="doc_id",
                              url=url, limits=limits)
    gone = touched.withColumnRenamed("study__id", "doc_id") \
        .join(subtrees.filter(F.col("_table") == "study").select(F.col("_id").alias("doc_id")),
              "doc_id", "left_anti") \
        .join(base.filter(F.col("_table") == "study").select(F.col("_id").alias("doc_id")),
              "doc_id", "left_semi")
    index_load.delete_documents(gone, index, f"{out_dir}/sent", url=url, limits=limits)
    return read_staged_requests(spark, f"{out_dir}/sent").select(
        F.col("doc_id").cast(LongType()).alias("doc_id"), "body")
