from arbor.model import STUDY_MODEL
from arbor.operators import hierarchy
from tests.fixtures import EDGE, EDGE_MODEL, MINIMAL, MINIMAL_MODEL, records


def test_minimal_joined_tables(spark):
    tables = hierarchy.denormalize_all(records(spark, MINIMAL), MINIMAL_MODEL)
    assert {t: df.count() for t, df in tables.items()} == {"study": 1, "patient": 1, "sample": 2}
    (row,) = tables["study"].collect()
    assert row.study_country == "Russia" and row.study__id == 0
    assert isinstance(row.study__id, int)
    assert tables["sample"].columns == [
        "sample__parent", "sample__id", "sample__table", "sample_organ", "sample_type",
        "patient__parent", "patient__id", "patient__table", "patient_age", "patient_sex",
        "study__parent", "study__id", "study__table", "study_country", "study_type"]
    assert tables["patient"].columns == tables["sample"].columns[5:]


def test_edge_row_counts(spark):
    tables = hierarchy.denormalize_all(records(spark, EDGE), EDGE_MODEL)
    assert {t: df.count() for t, df in tables.items()} == {
        "study": 3, "fund": 2, "patient": 4, "sample": 3}
    assert "fund__id" not in tables["sample"].columns


def test_slice_keeps_exact_tag_only(spark):
    # made-up records with tags that differ only in case or spacing
    rows = [dict(_table="patient", _id=1, age=3), dict(_table="Patient", _id=2),
            dict(_table="patient ", _id=3), dict(_table="patient", _id=1, age=3)]
    out = hierarchy.slice_type(records(spark, rows), "patient", ["_id", "age"]).collect()
    assert sorted(r.patient__id for r in out) == [1, 1]


def test_resolve_ancestor(spark):
    rows = [dict(_table="study", _id=1),
            dict(_table="patient", _id=2, _parent=1), dict(_table="patient", _id=3),
            dict(_table="sample", _id=4, _parent=2), dict(_table="sample", _id=5, _parent=3),
            dict(_table="sample", _id=6, _parent=99),
            dict(_table="tissue", _id=7, _parent=4), dict(_table="tissue", _id=8, _parent=5),
            dict(_table="tissue", _id=9, _parent=6), dict(_table="tissue", _id=10)]
    out = hierarchy.resolve_ancestor(records(spark, rows), STUDY_MODEL, "tissue", "study")
    assert sorted((r[0], r[1]) for r in out.collect()) == [(7, 1), (8, None)]
    same = hierarchy.resolve_ancestor(records(spark, rows), STUDY_MODEL, "sample", "sample")
    assert sorted(r[1] for r in same.collect()) == [4, 5, 6]


def test_tag_root_multiplies_repeats(spark):
    rows = [dict(_table="study", _id=1), dict(_table="study", _id=1),
            dict(_table="patient", _id=2, _parent=1), dict(_table="patient", _id=3, _parent=8),
            dict(_table="sample", _id=4, _parent=2)]
    out = hierarchy.tag_root(records(spark, rows), STUDY_MODEL).collect()
    got = sorted((r._table, r._id, r.study__id) for r in out)
    assert got == [("patient", 2, 1), ("patient", 2, 1), ("sample", 4, 1), ("sample", 4, 1),
                   ("study", 1, 1), ("study", 1, 1)]


def test_flatten_drops_links(spark):
    flat = hierarchy.flatten_leaves(records(spark, MINIMAL), MINIMAL_MODEL, "sample",
                                    {"sample": ("organ",), "study": ("country",)})
    assert flat.columns == ["sample__id", "sample_organ", "patient__id", "study__id",
                            "study_country"]
    assert sorted(r.sample_organ for r in flat.collect()) == ["Heart", "Lung"]
