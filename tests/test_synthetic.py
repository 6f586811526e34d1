from pyspark.sql import functions as F

from arbor.sources import synthetic
from arbor.sources.synthetic import generate_by_level, generate_by_subtree


def test_levels_and_subtree_agree(spark):
    a = generate_by_level(spark, 2)
    b = generate_by_subtree(spark, 2)
    assert a.count() == b.count() == 2 * 10_101
    cols = a.columns
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*cols).collect()))


def test_preorder_and_partition_tag(spark):
    rows = generate_by_subtree(spark, 2, fanout=3).collect()
    assert [(r._table, r._id) for r in rows[:6]] == [
        ("study", 0), ("patient", 0), ("sample", 0), ("sample", 1), ("sample", 2), ("patient", 1)]
    assert all(r._partition == (r._id if r._table == "study" else
                                r._id // 3 if r._table == "patient" else r._id // 9) for r in rows)


def test_seeded_and_partition_independent(spark):
    a = generate_by_level(spark, 1, seed=5).collect()
    b = generate_by_level(spark, 1, seed=5).repartition(3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ages = {r.age for r in a if r._table == "patient"}
    assert min(ages) >= 0 and max(ages) <= 79
    assert {r.organ for r in a if r._table == "sample"} <= {"Liver", "Lung", "Heart", "Brain"}


def test_value_lists_of_the_caller(spark):
    values = {"study": {"country": ["X"], "type": []}, "patient": {"age": [7], "sex": ["s"]}, "sample": {"type": ["t"]}}
    rows = {tuple(r)[3:] for r in generate_by_level(spark, 1, fanout=2, values=values).collect()}
    assert rows == {("X", None, None, None, None), (None, None, 7, "s", None), (None, "t", None, None, None)}


def test_running_total_over_parts(spark):
    rows = spark.range(0, 1000, 1, 7).select(((F.col("id") * 37) % 1000).alias("k"))
    totals = {r.k: r.t for r in synthetic.running_total(rows, ["k"], F.col("k"), "t").collect()}
    assert totals == {k: k * (k - 1) // 2 for k in range(1000)}


def test_own_number_of_children_for_each_parent(spark, monkeypatch):
    monkeypatch.setattr(synthetic, "_CHILDREN_PER_ROW", 4)  # the largest parent is cut into pieces
    studies = spark.createDataFrame([(0, 2), (1, 0), (2, 1)], "_id long, children long")
    patients = spark.createDataFrame([(0, 1), (1, 9), (2, 0)], "_id long, children long")
    args = studies, patients, synthetic.value_table(spark)
    rows = synthetic.generate_by_children(*args).collect()
    assert {(r._table, r._id, r._parent) for r in rows} == (
        {("study", i, None) for i in range(3)} | {("patient", 0, 0), ("patient", 1, 0), ("patient", 2, 2)}
        | {("sample", 0, 0)} | {("sample", i, 1) for i in range(1, 10)})
    assert len(rows) == 16 and {r.organ for r in rows if r._table == "sample"} <= set(synthetic.VALUES["sample"]["organ"])
    again = synthetic.generate_by_children(*[df.repartition(3) for df in args]).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
