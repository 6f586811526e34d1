"""Families of near copies. All sets and texts are made up for the tests."""

import random
from itertools import combinations

import pytest

from arbor.llm.near_copies import near_copies
from arbor.llm.near_families import core_differences, far_pairs, links_to_cores


def family(members, edits, size=120, seed=3, repeated=0.2):
    """A core and copies in which runs of shingles are replaced, as by edited words."""
    rng = random.Random(seed)
    core = list(range(size))
    sets, new = [core], size
    for k in range(members):
        copy = list(core)
        for _ in range(rng.choice(edits)):
            at = rng.randrange(size - 5)
            copy[at:at + 5] = range(new, new + 5)
            new += 5 if rng.random() >= repeated else 0  # some edits occur twice
        sets.append(copy)
    return [sorted(set(s)) for s in sets]


def compared(spark, sets):
    nodes = spark.createDataFrame(list(enumerate(sets)), "node bigint, shingles array<bigint>")
    families = spark.createDataFrame([(0, i) for i in range(len(sets))], "core bigint, node bigint")
    differences = core_differences(families, nodes)
    direct = {(r.a, r.b) for r in links_to_cores(differences).collect()}
    near = [b for _, b in direct] + [0]
    component = "case when node in ({}) then 0 else node end".format(",".join(map(str, near)))
    far = [(r.a, r.b) for r in far_pairs(differences.selectExpr("*", f"{component} as component")).collect()]
    return direct, far, set(near)


def linked(a, b):
    return 7 * len(set(a) ^ set(b)) <= len(a) + len(b)


@pytest.mark.parametrize("edits", [(1, 2, 3, 4), (3, 4, 5), (2, 3, 9)])
def test_no_link_between_components_is_missing(spark, edits):
    sets = family(150, edits)
    direct, far, near = compared(spark, sets)
    assert direct == {(0, i) for i in range(1, len(sets)) if linked(sets[0], sets[i])}
    between = {(a, b) for a, b in combinations(range(len(sets)), 2) if linked(sets[a], sets[b]) and not {a, b} <= near}
    assert between <= set(far) and len(far) == len(set(far))


def test_copies_linked_with_nothing_are_hardly_compared(spark):
    sets = family(800, (4, 5, 6), repeated=0)
    direct, far, _ = compared(spark, sets)
    assert len(far) + len(direct) < 2 * len(sets)


def test_texts_of_a_large_family(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(140)]
    texts = []
    for k in range(300):
        copy = list(base)
        for j in range(rng.choice((2, 3, 5, 6))):
            copy[rng.randrange(140)] = f"n{k}x{j}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(136)} for t in texts]
    group = list(range(300))
    for a, b in combinations(range(300), 2):
        if group[a] != group[b] and linked(sets[a], sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == dict(enumerate(group))
