import random

from arbor.operators.chunks import chunk_sorted_lists, number_within_groups, top_k
from pyspark.sql import functions as F


def _rows(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        g = rnd.choice([1, 1, 1, 1, 2, 3])          # group 1 is hot
        rows.append((g, rnd.randint(0, 50), rnd.choice(["a", "b", None])))
    rows.append((4, None, None))
    return rows, spark.createDataFrame(rows, "g long, k long, v string")


def _key(r):
    return (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")


def test_positions_match_brute_force(spark):
    rows, df = _rows(spark)
    got = number_within_groups(df, "g", ["k", "v"], partitions=5).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r["__pos"], r.k, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(len(items)))
        expected = sorted([r for r in rows if r[0] == g], key=_key)
        assert [(k, v) for _, k, v in items] == [(r[1], r[2]) for r in expected]


def test_chunks_concatenate_to_sorted_list(spark):
    rows, df = _rows(spark)
    out = chunk_sorted_lists(df, "g", ["k", "v"], 7, "items", partitions=6).collect()
    chunks = {}
    for r in out:
        chunks.setdefault(r.g, {})[r.chunk] = [(e.k, e.v) for e in r["items"]]
    for g, parts in chunks.items():
        assert sorted(parts) == list(range(len(parts)))
        assert all(len(parts[c]) == 7 for c in range(len(parts) - 1))
        whole = [x for c in sorted(parts) for x in parts[c]]
        assert whole == [(r[1], r[2]) for r in sorted([r for r in rows if r[0] == g], key=_key)]


def test_top_k_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 5), (4, 1)], "id long, n long")
    out = top_k(df, 3, [F.col("n").desc(), F.col("id").asc()]).collect()
    assert [(r["rank"], r.id) for r in out] == [(1, 2), (2, 1), (3, 3)]
