"""Jobs over the entity change log (table ``entity_stream``), run as
Structured Streaming queries that process everything available and stop.

Each call runs in a fresh folder under the session's checkpoint folder
unless ``out_dir`` is given; calling again with the same ``out_dir``
resumes from the saved progress instead of starting over.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arbor.model import Model
from arbor.operators import documents, hierarchy
from arbor.operators.documents import DocumentSpec, SuccessorAggregate
from arbor.sinks import index_load
from arbor.sinks.committed import CommittedOutput
from arbor.sinks.staged import index_state, read_staged_requests
from arbor.sources.warehouse import table_path
from arbor.streaming import entity_changes as ec
from arbor.workspace import new_run_dir

# Parent type of every child type in the change log.
CHILD_PARENT_TYPES = {"fund": "study", "patient": "study", "sample": "patient",
                      "tissue": "sample"}

LIVE_MODEL = Model.tree(
    {"study": None, "fund": "study", "patient": "study", "sample": "patient", "tissue": "sample"},
    {"study": ("country", "title", "type"), "fund": ("amount", "country"),
     "patient": ("age", "sex"), "sample": ("organ", "type"), "tissue": ("type",)},
)

LIVE_STUDY_SPEC = DocumentSpec(
    root="study", properties=("country", "type"), keep_parent=False,
    aggregates=(
        SuccessorAggregate("patient", ("count(_id)",), "patients_total"),
        SuccessorAggregate("sample", ("count(_id)",), "samples_total"),
        SuccessorAggregate("sample", ("set(organ)",), "sample_organs"),
    ))


def _messages(spark, warehouse_dir):
    return ec.read_message_log(spark, table_path(warehouse_dir, "entity_stream"))


def stream_parse_entities(spark, warehouse_dir, out_dir: str | None = None):
    """Parsed, de-duplicated change messages appended to a table."""
    out_dir = out_dir or new_run_dir(spark, "stream_parse_entities")
    msgs = _messages(spark, warehouse_dir)
    ec.parse_job(msgs, out_dir)
    schema = ec.parse_messages(msgs).select(*ec.PARSED_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/entities")


def entity_state(spark, warehouse_dir, out_dir: str | None = None):
    """Run the state job and return the snapshot of every key's latest message."""
    out_dir = out_dir or new_run_dir(spark, "entity_state")
    return ec.entity_state_job(_messages(spark, warehouse_dir), out_dir).read()


def stream_latest_entities(spark, warehouse_dir, out_dir: str | None = None):
    """Current state of every live entity."""
    return ec.latest_entities(entity_state(spark, warehouse_dir, out_dir))


def stream_deleted_entities(spark, warehouse_dir, out_dir: str | None = None,
                            index: str = "entities", url: str | None = None):
    """Entities whose latest change is a deletion; a delete action naming
    each key is sent to the index so their documents are removed."""
    out_dir = out_dir or new_run_dir(spark, "stream_deleted_entities")
    deleted = ec.deleted_entities(entity_state(spark, warehouse_dir, out_dir))
    index_load.delete_documents(deleted.select(F.col("key").alias("doc_id")), index,
                                  f"{out_dir}/index", url=url)
    return deleted


def stream_pending_children(spark, warehouse_dir, out_dir: str | None = None):
    """Live entities whose parent is absent from the current state."""
    return ec.pending_children(entity_state(spark, warehouse_dir, out_dir), CHILD_PARENT_TYPES)


def live_study_documents(state):
    """Per live study: country, type, live linked patients and samples and
    the organs of those samples."""
    live = ec.live_entities(state)
    return documents.build_documents(live, LIVE_MODEL, LIVE_STUDY_SPEC)


def keep_study_documents_indexed(messages, out_dir: str, index: str = "studies", url: str | None = None):
    """Maintain the live study documents in an index as changes stream in.

    After each batch is recorded, the studies above the changed entities
    (before and after the change) are found by walking parent links, only
    their subtrees are read from the live state to rebuild their documents,
    which are indexed under the study id, and touched studies that are no
    longer live get a delete action.
    """
    spark = messages.sparkSession
    touched_out = CommittedOutput(spark, f"{out_dir}/touched")

    def changed_entities(batch):
        return batch.select(F.substring_index("key", ":", 1).alias("_table"),
                            F.substring_index("key", ":", -1).cast(LongType()).alias("_id"))

    def after_batch(table, batch, batch_id):
        live = ec.live_entities(table.read()).persist(StorageLevel.MEMORY_AND_DISK)
        changed = changed_entities(batch)
        ups = hierarchy.ancestors_of_entities(live, LIVE_MODEL, changed, "study")
        if batch_id > 0:
            earlier = ec.live_entities(table.read(until=batch_id - 1))
            ups = ups.unionByName(
                hierarchy.ancestors_of_entities(earlier, LIVE_MODEL, changed, "study"))
        touched_out.write(ups.distinct(), batch_id)
        touched = touched_out.read(ups.schema, after=batch_id - 1)
        subtrees = hierarchy.subtree_records(live, LIVE_MODEL, touched)
        docs = documents.build_documents(subtrees, LIVE_MODEL, LIVE_STUDY_SPEC)
        index_load.index_rows(docs, index, f"{out_dir}/index", doc_id="study__id", url=url)
        gone = touched.select(F.col("study__id").alias("doc_id")) \
            .join(docs.select(F.col("study__id").alias("doc_id")), "doc_id", "left_anti")
        index_load.delete_documents(gone, index, f"{out_dir}/index", url=url)
        live.unpersist()

    return ec.entity_state_job(messages, out_dir, after_batch)


def indexed_study_documents(spark, folder: str, schema) -> DataFrame:
    """The study documents an index folder holds after all staged actions."""
    state = index_state(read_staged_requests(spark, folder))
    return state.select(F.from_json("body", schema).alias("d")).select("d.*")


def stream_study_documents(spark, warehouse_dir, out_dir: str | None = None,
                           index: str = "studies", url: str | None = None):
    """Per-study counts and facet sets, kept current in the index as
    entity changes stream in; returns the documents the index holds."""
    out_dir = out_dir or new_run_dir(spark, "stream_study_documents")
    state = keep_study_documents_indexed(_messages(spark, warehouse_dir), out_dir, index, url)
    schema = live_study_documents(state.read()).schema
    return indexed_study_documents(spark, f"{out_dir}/index", schema)


def stream_arrivals_per_hour(spark, warehouse_dir, out_dir: str | None = None):
    """Messages and deletions per event-time hour and entity type."""
    out_dir = out_dir or new_run_dir(spark, "stream_arrivals_per_hour")
    return ec.arrivals_job(_messages(spark, warehouse_dir), out_dir).read()


def stream_late_messages(spark, warehouse_dir, out_dir: str | None = None):
    """Messages more than an hour behind earlier offsets of their partition."""
    out_dir = out_dir or new_run_dir(spark, "stream_late_messages")
    msgs = _messages(spark, warehouse_dir)
    ec.late_messages_job(msgs, out_dir)
    schema = StructType([
        StructField("kafka_partition", msgs.schema["kafka_partition"].dataType),
        StructField("msg_offset", LongType()), StructField("key", msgs.schema["key"].dataType),
        StructField("event_time", msgs.schema["event_time"].dataType),
        StructField("lag_seconds", LongType())])
    return CommittedOutput(spark, f"{out_dir}/late").read(schema)
