from arbor.model import STUDY_MODEL
from arbor.operators import quality
from tests.fixtures import records

# Made-up records: an orphan chain, a null link, a repeated row, a conflicting
# version and tags outside the model.
ROWS = [
    dict(_table="study", _id=1), dict(_table="study", _id=1),
    dict(_table="patient", _id=1, _parent=1, age=5), dict(_table="patient", _id=1, _parent=1, age=6),
    dict(_table="patient", _id=2, _parent=7), dict(_table="patient", _id=3),
    dict(_table="sample", _id=1, _parent=2, organ="Ｌｕｎｇ"),
    dict(_table="sample", _id=2, _parent=1, organ=" lung "),
    dict(_table="sample", _id=3, _parent=1, organ="Lung"),
    dict(_table="tissue", _id=1, _parent=1),
    dict(_table="Sample", _id=9), dict(_table="note", _id=9), dict(_table="sample\t", _id=9),
]


def test_orphans(spark):
    out = sorted(tuple(r) for r in quality.orphan_records(records(spark, ROWS), STUDY_MODEL).collect())
    assert out == [("patient", 2, 7, "missing_parent"), ("patient", 3, None, "null_parent")]


def test_reachability(spark):
    out = {r.type_name: (r.records, r.reachable, r.unreachable) for r in
           quality.reachability_by_type(records(spark, ROWS), STUDY_MODEL).collect()}
    assert out == {"study": (2, 2, 0), "fund": (0, 0, 0), "patient": (4, 2, 2),
                   "sample": (3, 2, 1), "tissue": (1, 0, 1)}


def test_conflicts_and_repeats(spark):
    df = records(spark, ROWS)
    conflicts = [tuple(r) for r in quality.conflicting_versions(df, STUDY_MODEL).collect()]
    assert conflicts == [("patient", 1, 2, 2)]
    reps = {r._table: (r.rows, r.distinct_rows, r.repeats)
            for r in quality.repeated_record_counts(df, STUDY_MODEL).collect()}
    assert reps["study"] == (2, 1, 1) and reps["patient"] == (4, 4, 0)


def test_unknown_tags(spark):
    out = sorted(tuple(r) for r in quality.unknown_type_tags(records(spark, ROWS), STUDY_MODEL).collect())
    assert out == [("Sample", 1, "sample"), ("note", 1, None), ("sample\t", 1, "sample")]


def test_value_variants_use_nfkc(spark):
    out = {r.organ: (r.normal, r.samples, r.variants) for r in
           quality.value_variants(records(spark, ROWS), STUDY_MODEL, "sample", "organ").collect()}
    assert out == {"Ｌｕｎｇ": ("lung", 1, 3), " lung ": ("lung", 1, 3), "Lung": ("lung", 1, 3)}


def test_key_violations(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id long")
    children = spark.createDataFrame([(10, 1), (11, None), (12, 5)], "id long, study_id long")
    out = sorted(tuple(r) for r in quality.key_violations(
        children, parents, "patients", "id", "study_id", "id").collect())
    assert out == [("patients", 11, None, "null_parent"), ("patients", 12, 5, "missing_parent")]
