from collections import Counter

from arbor.model import STUDY_MODEL
from arbor.operators import rollup
from arbor.sources.synthetic import generate_by_level
from tests.fixtures import records


def test_count_by_ancestor_pairs(spark):
    rows = [dict(_table="patient", _id=1, _parent=0), dict(_table="patient", _id=1, _parent=0),
            dict(_table="sample", _id=1, _parent=1, organ="Lung"),
            dict(_table="sample", _id=2, _parent=1, organ=None),
            dict(_table="sample", _id=3, _parent=5, organ="Lung")]
    out = rollup.count_by_ancestor(records(spark, rows), STUDY_MODEL, "patient", "sample",
                                   "organ", None, "samples_per_organ").collect()
    assert sorted(tuple(r) for r in out if r[1]) == [(1, "Lung", 2)]
    assert [tuple(r) for r in out if r[1] is None] == [(1, None, 2)]


def test_histogram_sums_to_count_and_set_matches_list(spark):
    gen = generate_by_level(spark, 3)
    hist = rollup.histogram_fact(gen, STUDY_MODEL, "study", "sample", "organ", "_id", "h")
    count = rollup.count_fact(gen, STUDY_MODEL, "study", "sample", "_id", "n")
    joined = hist.join(count, rollup.KEY).collect()
    assert len(joined) == 3
    for r in joined:
        assert sum(e["count"] for e in r.h) == r.n == 10_000
    lists = rollup.list_fact(gen, STUDY_MODEL, "study", "sample", ("type",), "l")
    sets = rollup.set_fact(gen, STUDY_MODEL, "study", "sample", "type", "s")
    for r in lists.join(sets, rollup.KEY).collect():
        assert sorted({e["type"] for e in r.l}) == r.s
        assert len(r.l) == 10_000


def test_repartitioning_changes_nothing(spark):
    gen = generate_by_level(spark, 2)
    a = rollup.histogram_fact(gen, STUDY_MODEL, "study", "patient", "age", None, "h")
    b = rollup.histogram_fact(gen.repartition(7, "_id"), STUDY_MODEL, "study", "patient", "age",
                              None, "h")
    assert _canon(a) == _canon(b)


def _canon(df):
    return sorted((r[0], tuple(map(tuple, r[1]))) for r in df.collect())


def test_sum_fact_is_null_without_values(spark):
    rows = [dict(_table="study", _id=1), dict(_table="fund", _id=1, _parent=1, amount=None),
            dict(_table="fund", _id=2, _parent=2, amount=5.0),
            dict(_table="fund", _id=3, _parent=2, amount=2.5)]
    out = dict(rollup.sum_fact(records(spark, rows), STUDY_MODEL, "study", "fund", "amount",
                               "t").collect())
    assert out == {1: None, 2: 7.5}


def test_list_fact_keeps_duplicates(spark):
    rows = [dict(_table="patient", _id=1), dict(_table="sample", _id=1, _parent=1, organ="x"),
            dict(_table="sample", _id=1, _parent=1, organ="x"),
            dict(_table="sample", _id=2, _parent=1, organ=None)]
    (r,) = rollup.list_fact(records(spark, rows), STUDY_MODEL, "patient", "sample", ("organ",),
                            "l").collect()
    assert [e["organ"] for e in r.l] == [None, "x", "x"]
    assert Counter(e["organ"] for e in r.l)["x"] == 2


def test_expand_counts_builds_no_long_arrays(spark):
    from arbor.functions.rows import expand_counts
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 0)], "k string, n long")
    out = expand_counts(df, "n", chunk=4).groupBy("k").count().collect()
    assert sorted(map(tuple, out)) == [("a", 25), ("b", 1)]
