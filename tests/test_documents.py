import pytest

from arbor.model import STUDY_MODEL
from arbor.operators.documents import (DocumentSpec, SuccessorAggregate, SuccessorProperties,
                                       build_documents, parse_funcs)
from tests.fixtures import EDGE, EDGE_MODEL, MINIMAL, MINIMAL_MODEL, records

EXAMPLE_SPEC = {
    "name": "study_documents",
    "output": "json",
    "root": "study",
    "root_facts": {
        "has_properties": [{"name": "country"}, {"name": "type"}],
        "has_successors_with_properties": [{"successor_type": "sample", "names": ["type", "organ"]}],
        "aggregates_successors": [
            {"successor_type": "patient", "funcs": ["count(_id)"], "export_name": "patients_total"},
            {"successor_type": "patient", "funcs": ["groupBy(age)", "count(_id)"],
             "export_name": "patients_per_age"},
            {"successor_type": "sample", "funcs": ["set(type)"], "export_name": "sample_types"},
        ],
    },
}


def as_py(v):
    if isinstance(v, list):
        return [as_py(x) for x in v]
    if hasattr(v, "asDict"):
        return tuple(as_py(x) for x in v)
    return v


def test_minimal_documents(spark):
    df = records(spark, MINIMAL)
    doc = build_documents(df, MINIMAL_MODEL, DocumentSpec.from_dict(EXAMPLE_SPEC))
    assert doc.columns == ["study__id", "study__parent", "study_country", "study_type", "sample",
                           "patients_total", "patients_per_age", "sample_types"]
    (row,) = doc.collect()
    assert row.study_country == "Russia"
    assert as_py(row.sample) == [("Type_1", "Lung"), ("Type_3", "Heart")]
    assert row.patients_total == 1
    assert as_py(row.patients_per_age) == [(11, 1)]
    assert row.sample_types == ["Type_1", "Type_3"]


def test_edge_documents(spark):
    df = records(spark, EDGE)
    spec = DocumentSpec(
        root="study",
        successor_properties=(SuccessorProperties("sample", ("type", "organ")),),
        aggregates=(
            SuccessorAggregate("patient", ("count(_id)",), "patients_total"),
            SuccessorAggregate("patient", ("groupBy(age)", "count(_id)"), "patients_per_age"),
            SuccessorAggregate("sample", ("set(type)",), "sample_types"),
        ),
    )
    rows = {r.study__id: r for r in build_documents(df, EDGE_MODEL, spec).collect()}
    assert as_py(rows[0].sample) == [(None, "Brain"), ("Type_1", "Lung"), ("Type_1", "Lung")]
    assert rows[0].patients_total == 3
    assert as_py(rows[0].patients_per_age) == [(None, 1), (30, 2)]
    assert rows[0].sample_types == ["Type_1"]
    assert as_py(rows[1].sample) == [] and rows[1].patients_total == 0
    assert rows[1].patients_per_age == [] and rows[1].sample_types == []
    assert rows[2].patients_total == 1 and as_py(rows[2].patients_per_age) == [(41, 1)]


def test_spec_errors(spark):
    df = records(spark, MINIMAL)
    with pytest.raises(ValueError):
        build_documents(df, MINIMAL_MODEL, DocumentSpec(
            root="patient", aggregates=(SuccessorAggregate("study", ("count(_id)",), "n"),)))
    with pytest.raises(ValueError):
        parse_funcs(["median(age)"])
    with pytest.raises(ValueError):
        build_documents(df, MINIMAL_MODEL, DocumentSpec(
            root="study", properties=("country",),
            aggregates=(SuccessorAggregate("patient", ("count(_id)",), "study_country"),)))


def test_repeated_intermediate_multiplies_root_does_not(spark):
    rows = [
        dict(_table="study", _id=1), dict(_table="study", _id=1),
        dict(_table="patient", _id=5, _parent=1, age=3),
        dict(_table="patient", _id=5, _parent=1, age=3),
        dict(_table="sample", _id=7, _parent=5, organ="Lung"),
        dict(_table="tissue", _id=9, _parent=7, type="x"),
    ]
    spec = DocumentSpec(root="study", aggregates=(
        SuccessorAggregate("tissue", ("count(_id)",), "tissues_total"),
        SuccessorAggregate("sample", ("groupBy(organ)", "count(_id)"), "per_organ")))
    out = build_documents(records(spark, rows), STUDY_MODEL, spec).collect()
    assert len(out) == 2
    assert all(r.tissues_total == 2 for r in out)
    assert all(as_py(r.per_organ) == [("Lung", 2)] for r in out)
