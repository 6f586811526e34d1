"""Merging the change log. All records and messages are made up."""

import os

import pytest

from arbor.model import STUDY_MODEL
from arbor.operators import change_log
from arbor.plans import change_log as jobs
from arbor.plans import change_log_sql as sql
from arbor.workspace import written
from tests.oracle import diff

RECORD = "_id bigint, _parent bigint, _table string, age bigint"
MESSAGE = "kafka_partition int, msg_offset bigint, event_time timestamp, key string, value string"


def message(offset, key, value):
    return 0, offset, None, key, value


@pytest.fixture()
def tables(spark):
    records = [(1, None, "study", None), (2, None, "study", None), (1, 1, "patient", 40), (1, 1, "patient", 41), (5, 1, "sample", None), (6, 5, "tissue", None), (7, 9, "sample", None)]
    log = [message(1, "patient:1", '{"_id":1,"_table":"patient","_parent":1,"age":3}'), message(4, "patient:1", '{"_id":1,"_table":"patient","_parent":2,"other":3}'),
           message(4, "patient:1", '{"_id":1,"_table":"patient","_parent":2,"other":3}'), message(5, "patient:1", '{"_id":1} {"_id":2}'), message(6, "patient:1", '{"_id":1,'),
           message(7, "sample:7", None), message(8, "patient:9", '{"_id":9,"_table":"patient","_parent":1}'), message(9, "study:3", None)]
    return spark.createDataFrame(records, RECORD), spark.createDataFrame(log, MESSAGE)


def test_latest_readable_message_decides(tables):
    records, messages = tables
    changes = change_log.latest_changes(messages)
    once = change_log.apply_changes(records, changes)
    want = [(1, None, "study", None), (1, 2, "patient", None), (2, None, "study", None), (5, 1, "sample", None), (6, 5, "tissue", None), (9, 1, "patient", None)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, change_log.apply_changes(once, changes).collect()), key=str) == sorted(want, key=str)
    assert sorted(r.msg_offset for r in change_log.unreadable_messages(messages).collect()) == [5, 6]


def test_moved_patient_takes_its_descendants_along(tables):
    records, messages = tables
    changes = change_log.latest_changes(messages)
    updated = written(change_log.apply_changes(records, changes), "updated")
    report = change_log.membership_changes(records, updated, written(changes, "changes"), STUDY_MODEL)
    assert sorted(map(tuple, report.collect())) == [(1, 1, 3, 0), (2, 3, 0, 0)]


def test_report_needs_only_the_new_records(tables):
    records, messages = tables
    changes = written(change_log.latest_changes(messages), "changes")
    report = change_log.membership_changes(records, change_log.new_records(changes, records), changes, STUDY_MODEL)
    assert sorted(map(tuple, report.collect())) == [(1, 1, 3, 0), (2, 3, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, query", [(jobs.apply_entity_changes, sql.APPLY_ENTITY_CHANGES), (jobs.study_change_report, sql.STUDY_CHANGE_REPORT),
                                        (jobs.study_document_deletes, sql.STUDY_DOCUMENT_DELETES)])
def test_jobs_match_sql(spark, data_dir, folder, job, query):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    assert diff(job(spark, path), query, path) is None
