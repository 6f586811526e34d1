import json
import os
import tempfile

import pytest

from arbor.sinks import index_load, json_lines
from arbor.sinks.batch_plan import plan_batches
from arbor.sinks.bulk import BulkLimits, Packer, cut_requests, send_with_retries
from arbor.sinks.staged import index_state, read_requests, read_staged_requests


def test_packing_respects_limits():
    packer = Packer(BulkLimits(max_bytes=100, max_docs=3))
    assert [packer.add(size) for size in [10, 10, 10, 10, 95, 200, 1]] == [0, 0, 0, 1, 2, 3, 4]


class FlakyTransport:
    """Rejects the first entry of the first attempts; records what it got."""

    def __init__(self, flaky):
        self.calls, self.flaky = [], flaky

    def send(self, entries):
        self.calls.append(entries)
        return [0] if len(self.calls) <= self.flaky else []


def test_retries_resend_only_rejected():
    t, waits = FlakyTransport(2), []
    assert send_with_retries(t, ["a", "b"], BulkLimits(retries=3, wait_seconds=10), waits.append) == (2, 0)
    assert t.calls == [["a", "b"], ["a"], ["a"]]
    assert waits == [10, 10]


def test_retries_give_up():
    assert send_with_retries(FlakyTransport(9), ["a", "b"], BulkLimits(retries=3), lambda s: None) == (1, 1)


def test_requests_keep_limits_and_order():
    entries = [(str(i), 10) for i in range(5)]
    assert list(cut_requests(entries, BulkLimits(max_bytes=20))) == [["0", "1"], ["2", "3"], ["4"]]
    assert list(cut_requests([], BulkLimits())) == []


def test_spark_bulk_load_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(i, json.dumps({"id": i})) for i in range(25)],
                                 "doc_id long, body string").repartition(3)
    folder = str(tmp_path / "idx")
    limits = BulkLimits(max_docs=4, wait_seconds=0)
    index_load.load_documents(docs, "things", folder, doc_id="doc_id", limits=limits)
    index_load.load_documents(docs, "things", folder, doc_id="doc_id", limits=limits)
    entries = read_staged_requests(spark, folder)
    assert entries.count() == 50          # two loads, each entry sent once per load
    state = {int(r.doc_id): r.body for r in index_state(entries).collect()}
    assert state == {i: json.dumps({"id": i}) for i in range(25)}
    gone = spark.createDataFrame([(3,), (4,)], "doc_id long")
    index_load.delete_documents(gone, "things", folder, limits=limits)
    state = {int(r.doc_id) for r in index_state(read_staged_requests(spark, folder)).collect()}
    assert state == set(range(25)) - {3, 4}


def test_requests_are_staged_in_small_rows(spark, tmp_path):
    docs = spark.range(5_000).selectExpr("id as doc_id", "repeat('x', 300) as body").coalesce(1)
    index_load.load_documents(docs, "things", str(tmp_path), doc_id="doc_id", limits=BulkLimits(max_docs=2_000))
    rows = read_requests(spark, str(tmp_path)).collect()
    assert max(sum(map(len, r.entries)) for r in rows) <= 2 * 1024
    sizes = {}
    for r in rows:
        sizes[r.request] = sizes.get(r.request, 0) + len(r.entries)
    assert sizes == {0: 2_000, 1: 2_000, 2: 1_000}
    sent = read_staged_requests(spark, str(tmp_path)).orderBy("request", "entry").collect()
    assert [int(r.doc_id) for r in sent] == list(range(5_000))


def test_long_documents_are_staged_in_pieces(spark, tmp_path):
    docs = spark.range(4).selectExpr("id as doc_id", "repeat('aü😀', if(id = 2, 500000, 5)) as body").coalesce(1)
    load = lambda: index_load.load_documents(docs, "things", str(tmp_path), doc_id="doc_id")
    load()
    rows = read_requests(spark, str(tmp_path)).collect()
    assert max(len(text) for r in rows for text in r.entries) <= 16 * 1024
    sent = read_staged_requests(spark, str(tmp_path)).orderBy("request", "entry").collect()
    assert [(int(r.doc_id), r.body) for r in sent] == [(r.doc_id, r.body) for r in docs.collect()]
    load()
    assert {(int(r.doc_id), r.actions) for r in index_state(read_staged_requests(spark, str(tmp_path)), "actions").collect()} \
        == {(i, 2) for i in range(4)}


def test_plan_batches_laws(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 7) * 50) for i in range(300)],
                                 "doc_id long, body string").repartition(4)
    limits = BulkLimits(max_bytes=2_000, max_docs=10)
    rows = plan_batches(docs, "ix", limits).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch, set()).add((r.batch_docs, r.batch_bytes))
    for b, stats in by_batch.items():
        assert len(stats) == 1
        docs_n, size = stats.pop()
        assert docs_n <= 10
        assert size <= 2_000 or docs_n == 1
    assert Packer(limits).fits(5_000)


def test_json_round_trip_omits_nulls(spark):
    df = spark.createDataFrame([(1, None, ["a"]), (2, "x", [])], "id long, s string, a array<string>")
    folder = os.path.join(tempfile.mkdtemp(), "out")
    json_lines.write_json_lines(df, folder)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder)
                   if f.endswith(".json"))
    assert '"s"' not in text.split("\n")[0] or '"id":2' in text.split("\n")[0]
    assert '"a":[]' in text
    back = json_lines.read_json_lines(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(Exception):
        json_lines.write_json_lines(df, folder)


def test_loads_work_on_file_urls_and_without_documents(spark, tmp_path):
    folder = f"file://{tmp_path}/idx"
    rows = spark.createDataFrame([(1, "ü\n", None)], "id long, text string, more string")
    assert index_load.index_rows(rows.limit(0), "things", folder, doc_id="id").count() == 0
    assert index_load.index_rows(rows, "things", folder, doc_id="id").collect() == rows.collect()
    assert os.listdir(tmp_path) == ["idx"]


def test_only_committed_attempts_are_read(spark, tmp_path):
    """A task attempt that was killed part-way leaves files that do not count."""
    folder = str(tmp_path / "idx")
    docs = spark.createDataFrame([(i, "{}") for i in range(3)], "doc_id long, body string").coalesce(1)
    index_load.load_documents(docs, "things", folder, doc_id="doc_id")
    killed = tmp_path / "idx" / "_temporary" / "0" / "_temporary" / "attempt_1"
    killed.mkdir(parents=True)
    (killed / "part-00000.parquet").write_bytes(b"PAR1")
    assert read_staged_requests(spark, folder).count() == 3
