import datetime as dt

import pytest

from arbor.plans.changes import CHILD_PARENT_TYPES, live_study_documents
from arbor.sinks.committed import CommittedOutput
from arbor.streaming import entity_changes as ec

SCHEMA = ("topic string, kafka_partition int, msg_offset long, event_time timestamp, "
          "key string, value string")


def _t(h):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h)


# Made-up change messages: creates, replacements, a redelivery, a deletion,
# a late message and a child that arrives before its parent.
FIRST = [
    ("entities", 0, 0, _t(0), "study:1", '{"_id": 1, "_table": "study", "country": "A"}'),
    ("entities", 0, 1, _t(1), "patient:5", '{"_id": 5, "_table": "patient", "_parent": 1}'),
    ("entities", 0, 2, _t(5), "sample:9", '{"_id": 9, "_table": "sample", "_parent": 6, "organ": "Lung"}'),
    ("entities", 1, 0, _t(2), "study:2", '{"_id": 2, "_table": "study", "note": "dropped"}'),
    ("entities", 1, 1, _t(3), "study:2", None),
    ("entities", 1, 2, _t(0.5), "patient:6", '{"_id": 6, "_table": "patient", "_parent": 1}'),
]
SECOND = [
    ("entities", 0, 1, _t(1), "patient:5", '{"_id": 5, "_table": "patient", "_parent": 1}'),
    ("entities", 0, 3, _t(6), "study:1", '{"_id": 1, "_table": "study", "country": "B"}'),
    ("entities", 0, 4, _t(3), "sample:10", '{"_id": 10, "_table": "sample", "_parent": 5}'),
    ("entities", 1, 3, _t(4), "fund:3", "not json"),
]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_state_resumes_without_loss_or_duplicates(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    _write(spark, FIRST, log)
    ec.entity_state_job(ec.read_message_log(spark, log), out)
    _write(spark, SECOND, log)
    state = ec.entity_state_job(ec.read_message_log(spark, log), out).read()
    latest = {r.key: r for r in ec.latest_entities(state).collect()}
    assert latest["study:1"].country == "B" and latest["study:1"].versions == 2
    assert latest["patient:5"].versions == 1
    assert "study:2" not in latest
    deleted = [tuple(r)[:2] + (r.had_versions,) for r in ec.deleted_entities(state).collect()]
    assert deleted == [("study:2", 1, 1)]
    pending = sorted(r.key for r in ec.pending_children(state, CHILD_PARENT_TYPES).collect())
    assert pending == []
    docs = {r.study__id: r for r in live_study_documents(state).collect()}
    assert docs[1].patients_total == 2 and docs[1].samples_total == 2
    assert docs[1].sample_organs == ["Lung"]


def test_parse_quarantines_and_dedups(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    _write(spark, FIRST, log)
    _write(spark, SECOND, log)
    ec.parse_job(ec.read_message_log(spark, log, max_files_per_trigger=1), out)
    parsed = spark.read.parquet(f"{out}/entities").collect()
    assert len(parsed) == 8
    assert len(spark.read.parquet(f"{out}/quarantine").collect()) == 1


@pytest.mark.parametrize("block", [2, 100_000])
def test_late_messages_across_batches(spark, tmp_path, block):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    _write(spark, FIRST, log)
    _write(spark, SECOND, log)
    ec.late_messages_job(ec.read_message_log(spark, log, max_files_per_trigger=1), out,
                         block=block)
    schema = "kafka_partition int, msg_offset long, key string, event_time timestamp, lag_seconds long"
    late = sorted((r.kafka_partition, r.msg_offset, r.lag_seconds) for r in
                  CommittedOutput(spark, f"{out}/late").read(_schema(spark, schema)).collect())
    assert late == [(0, 4, 3 * 3600), (1, 2, int(2.5 * 3600))]


def test_arrivals_count_every_message_once(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    _write(spark, FIRST, log)
    _write(spark, SECOND, log)
    hours = ec.arrivals_job(ec.read_message_log(spark, log, max_files_per_trigger=1), out).read()
    rows = hours.collect()
    assert sum(r.messages for r in rows) == 9
    assert sum(r.deletions for r in rows) == 1


def test_keyed_table_resolves_latest_and_compacts(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = ec.KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 5)], [("b", 7)]]
    for i, rows in enumerate(batches):
        table.apply(spark.createDataFrame(rows, schema), i)
        if i == 1:
            table.apply(spark.createDataFrame(rows, schema), i)   # a replayed batch
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 7), ("c", 5)]
    assert table.base_version() == 2


def _schema(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def test_study_documents_follow_moves_and_deletions(spark, tmp_path):
    from arbor.plans.changes import indexed_study_documents, keep_study_documents_indexed
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    t = dt.datetime(2026, 1, 1)
    # made-up changes: a patient moves from study 1 to study 2, then study 2 is deleted
    _write(spark, [("entities", 0, 0, t, "study:1", '{"_id": 1, "_table": "study"}'),
                   ("entities", 0, 1, t, "study:2", '{"_id": 2, "_table": "study"}'),
                   ("entities", 0, 2, t, "patient:5", '{"_id": 5, "_table": "patient", "_parent": 1}')],
           log)
    _write(spark, [("entities", 0, 3, t, "patient:5", '{"_id": 5, "_table": "patient", "_parent": 2}')],
           log)
    _write(spark, [("entities", 0, 4, t, "study:2", None)], log)
    msgs = ec.read_message_log(spark, log, max_files_per_trigger=1)
    state = keep_study_documents_indexed(msgs, out)
    from arbor.plans.changes import live_study_documents
    schema = live_study_documents(state.read()).schema
    docs = {r.study__id: r.patients_total for r in indexed_study_documents(spark, f"{out}/index", schema).collect()}
    assert docs == {1: 0}


def test_text_after_an_object_makes_a_message_malformed(spark):
    # Made-up values: one whole object and one followed by other text.
    rows = [("entities", 0, 0, _t(0), "fund:3", '{"_id": 3, "_table": "fund"}'),
            ("entities", 0, 1, _t(0), "fund:4", '{"_id": 4, "_table": "fund"} trailing')]
    parsed = ec.parse_messages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.key: (r.malformed, r._id) for r in parsed} == {"fund:3": (False, 3), "fund:4": (True, None)}
