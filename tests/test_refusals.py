"""Input that must not pass for good. Lines and answers are made up for the test."""

import io
import json
import urllib.request

import pytest
from pyspark.sql import functions as F

from arbor.model import Model
from arbor.operators.documents import DocumentSpec, build_documents
from arbor.sinks.bulk import HttpTransport, RefusedItems
from arbor.sources.landing import is_object, parsed


def test_only_complete_objects_are_good(spark):
    lines = [('{"_id":1}', True), (' {"_id":1} ', True), ('{"_id":1} trailing', False), ('{"a":1}{"b":2}', False),
             ('{"a":1}, {"b":2}', False), ('{"a":1}, "b":2', False), ('[1]', False), ('{"a":', False)]
    rows = spark.createDataFrame(lines, "value string, good boolean").select("value", "good", is_object(parsed(F.col("value"))).alias("got"))
    assert [r.value for r in rows.collect() if r.good != r.got] == []


@pytest.mark.parametrize("statuses, outcome", [([200, 429], [1]), ([201, 400], RefusedItems)])
def test_refused_items_fail_the_load(monkeypatch, statuses, outcome):
    answer = json.dumps({"items": [{"index": {"_id": str(i), "status": s}} for i, s in enumerate(statuses)]}).encode()
    monkeypatch.setattr(urllib.request, "urlopen", lambda *a, **k: io.BytesIO(answer))
    send = lambda: HttpTransport("http://index.example").send([])
    if outcome is RefusedItems:
        with pytest.raises(RefusedItems):
            send()
    else:
        assert send() == outcome


def test_one_fact_and_several_count_alike_with_own_link_fields(spark):
    model = Model.from_nodes([{"name": "study", "fields": ["type"], "children": ["patient"]},
                              {"name": "patient", "fields": ["age"], "children": [], "idField": "pid"}])
    rows = spark.createDataFrame([(0, None, "study", None, None), (None, 0, "patient", 1, 30), (None, 0, "patient", 2, 31)],
                                 "_id bigint, _parent bigint, _table string, pid bigint, age bigint").withColumn("type", F.lit("x"))
    count = {"successor_type": "patient", "export_name": "n", "funcs": ["count(_id)"]}
    ages = {"successor_type": "patient", "export_name": "ages", "funcs": ["set(age)"]}
    for facts in ([count], [count, ages]):
        spec = DocumentSpec.from_dict({"name": "d", "output": "json", "root": "study", "root_facts": {"aggregates_successors": facts}})
        assert build_documents(rows, model, spec).first()["n"] == 2
