"""Reports and repairs from the log of index loads. All items are made up."""

import io
import json
import os
import urllib.request

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arbor.operators import load_log
from arbor.plans import index_log as jobs
from arbor.plans import index_log_sql as sql
from arbor.sinks import index_load
from arbor.sinks.bulk import BulkLimits
from arbor.sinks.staged import ITEM_LOG, ITEMS, read_item_log, read_requests
from arbor.sources.warehouse import read_table
from tests.oracle import diff

ITEM = "load_id bigint, request_id bigint, attempt int, action string, doc_id bigint, body string, status int, error string"


def test_requests_and_rejected_documents(spark):
    rows = [(1, 1, 0, "index", 7, '{"é":1}', 429, "busy"), (1, 1, 0, "index", 7, '{"é":1}', 429, "busy"), (1, 1, 1, "index", 7, '{"é":1}', 201, None),
            (1, 1, 0, "delete", 8, None, None, None), (1, 1, 3, "delete", 8, None, 400, "no"), (1, 2, 0, "index", 8, "{}", 200, None)]
    items = spark.createDataFrame(rows, ITEM)
    assert sorted(map(tuple, load_log.request_report(items).collect())) == [(1, 1, 2, 8, 2, 1), (1, 2, 1, 2, 0, 0)]
    assert list(map(tuple, load_log.rejected_documents(items).collect())) == [(1, 1, 8, 400, "no")]


@pytest.mark.parametrize("job, query", [(jobs.index_load_report, sql.INDEX_LOAD_REPORT), (jobs.repair_patient_index, sql.REPAIR_PATIENT_INDEX)])
def test_jobs_match_sql(spark, data_dir, job, query):
    path = os.path.join(data_dir, "sf0.01")
    assert diff(job(spark, path), query, path) is None


def test_second_repair_finds_nothing(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    patients, items = read_table(spark, path, "patients").select("id", "study_id", "age", "sex"), read_table(spark, path, "bulk_items")
    repairs = load_log.index_repairs(patients, "id", items)
    body = F.to_json(F.struct(F.col("doc_id").alias("id"), "study_id", "age", "sex"))
    sent = repairs.select(F.lit(1 << 40).alias("load_id"), F.lit(1 << 40).alias("request_id"), F.lit(0).alias("attempt"), "action", "doc_id",
                          F.when(F.col("action") == "index", body).alias("body"), F.lit(200).alias("status"), F.lit(None).cast("string").alias("error"))
    assert repairs.count() > 0
    assert load_log.index_repairs(patients, "id", items.select(sent.columns).union(sent)).count() == 0


def test_loads_log_every_item_they_send(spark, tmp_path, monkeypatch):
    # Made-up answers of an index: one document is rejected once, another is refused.
    answers = iter([[201, 429], [200], [201, 400]])

    def post(request, timeout):
        items = [{"index": {"status": s} | ({"error": "no"} if s >= 400 else {})} for s in next(answers)]
        return io.BytesIO(json.dumps({"items": items}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", post)
    entry = lambda i: f'{{"index":{{"_index":"x","_id":"{i}"}}}}\n{{"n":{i}}}\n'
    rows = [{"load_id": "a", "request_id": r, "action": "index", "entry": entry(i)} for r, i in [("a-0", 1), ("a-0", 2), ("a-1", 3), ("a-1", 4)]]
    sent = pa.Table.from_batches(index_load._send("http://index.invalid", BulkLimits(wait_seconds=0))([pa.RecordBatch.from_pylist(rows)]))
    assert sent.filter(sent["failed"])["entry"].to_pylist() == [entry(4)]

    folder = str(tmp_path / "load")
    spark.createDataFrame(sent.to_pylist(), ITEMS).write.parquet(f"{folder}/{ITEM_LOG}")
    items = read_item_log(spark, folder)
    assert sorted(map(tuple, load_log.request_report(items).collect())) == [("a", "a-0", 2, 14, 1, 0), ("a", "a-1", 2, 14, 0, 1)]
    assert list(map(tuple, load_log.rejected_documents(items).collect())) == [("a", "a-1", "4", 400, "no")]
    assert {tuple(r) for r in load_log.indexed_bodies(items).collect()} == {(str(i), f'{{"n":{i}}}') for i in (1, 2, 3)}


def test_a_load_without_an_index_fails_and_is_logged(spark, tmp_path):
    docs, folder = spark.createDataFrame([(1, "{}"), (2, "{}")], "doc_id long, body string"), str(tmp_path / "load")
    with pytest.raises(RuntimeError, match="2 documents"):
        index_load.load_documents(docs, "x", folder, doc_id="doc_id", url="http://index.invalid", limits=BulkLimits(retries=1, wait_seconds=0))
    assert sorted((r.doc_id, r.attempt, r.status) for r in read_item_log(spark, folder).collect()) == [(i, a, None) for i in "12" for a in (0, 1)]
    assert sum(len(r.entries) for r in read_requests(spark, folder).collect()) == 2
