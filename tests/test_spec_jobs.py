import json
import os

import pytest

from arbor.model import Model
from arbor.operators import hierarchy
from arbor.plans.spec_jobs import run_description
from arbor.plans.study import EXAMPLE_DESCRIPTION
from arbor.sinks.staged import read_staged_requests
from tests.fixtures import MINIMAL, records


def test_json_output(spark, tmp_path):
    out = str(tmp_path / "docs")
    docs = run_description(records(spark, MINIMAL), EXAMPLE_DESCRIPTION, out)
    (row,) = docs.collect()
    assert row.patients_total == 1 and row.sample_types == ["Type_1", "Type_3"]
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert "study__parent" not in text            # null fields are omitted


def test_index_output(spark, tmp_path):
    desc = json.loads(json.dumps(EXAMPLE_DESCRIPTION))
    desc["transformer"]["output"] = "elasticsearch"
    docs = run_description(records(spark, MINIMAL), desc, str(tmp_path / "idx"))
    assert [r.study__id for r in docs.collect()] == [0]
    (entry,) = read_staged_requests(spark, str(tmp_path / "idx")).collect()
    assert (entry.index_name, entry.op, entry.doc_id) == ("study_documents", "index", "0")


def test_model_from_nodes_checks():
    with pytest.raises(ValueError):
        Model.from_nodes([{"name": "a", "children": ["b"]}, {"name": "b", "children": []},
                          {"name": "a", "children": []}])
    with pytest.raises(ValueError):
        Model.from_nodes([{"name": "a", "children": ["zz"]}])
    with pytest.raises(ValueError):
        Model.from_nodes([{"name": "a", "children": ["c"]}, {"name": "b", "children": ["c"]},
                          {"name": "c", "children": []}])


def test_per_node_parent_field(spark):
    # made-up records whose sample links use _parentId instead of _parent
    df = spark.createDataFrame(
        [("study", 1, None, None), ("sample", 7, None, 1), ("sample", 8, 1, None)],
        "_table string, _id long, _parent long, _parentId long")
    model = Model.from_nodes([
        {"name": "study", "children": ["sample"]},
        {"name": "sample", "children": [], "parentIdField": "_parentId"}])
    out = hierarchy.denormalize_tree(df, model, "sample").collect()
    assert [(r.sample__id, r.study__id) for r in out] == [(7, 1)]
