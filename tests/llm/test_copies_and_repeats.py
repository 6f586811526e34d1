"""Copies, near copies and repeated passages against brute force. All texts
are made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa

from arbor.llm import bytewise
from arbor.llm.exact_copies import exact_copies
from arbor.llm.near_copies import _deal, _marked, near_copies
from arbor.llm.repeated_passages import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, node bigint"  # a further column whose name operators use inside
ODD = [None, "", " \n ", "one two", "ONE two", "x " * 35, "y " * 36, "ab cd " * 40, "é " * 300]


def corpus(seed=5):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(900)]
    shared = [[rng.choice(words) for _ in range(n)] for n in (34, 35, 36, 60, 150)]
    texts = list(ODD)
    for n in (3, 6, 12, 30, 60, 120, 250) * 3:
        base = [rng.choice(words) for _ in range(n)] + rng.choice(shared) * (rng.random() < 0.4)
        for _ in range(rng.choice([1, 3, 14])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [(i, t, 7) for i, t in enumerate(texts + texts[-3:])]


def test_exact_copies(spark):
    rows = corpus()
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_near_copies_match_all_pairs(spark):
    rows, sets = corpus(), {}
    for i, text, _ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_short_near_copies_in_one_segment(spark):
    """All shingles of each pair are dealt to one segment, which differs."""
    texts = [f"a line with item {n} in it{more}" for n in (8028, 8785, 11868) for more in ("", " today")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == {i: i - i % 2 for i in range(6)}


def test_texts_read_again_are_few(spark):
    texts = spark.range(3_000).selectExpr("id as doc_id", "'a text' as text")
    wanted = {r.doc_id for r in _marked(texts, texts.where("doc_id % 100 = 7")).collect()}
    assert set(range(7, 3_000, 100)) <= wanted and len(wanted) < 40


def test_signatures_are_dealt_in_short_runs(monkeypatch):
    monkeypatch.setattr(bytewise, "RUN_BYTES", 200)
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(6)] + [None]
    batch = pa.record_batch({"doc_id": pa.array(range(7)), "text": pa.array(texts)})
    sets = [len(row.column("nodes")[0].as_py()) // 8 for row in _deal(1)([batch])]
    assert len(sets) >= 3 and max(sets) <= 4  # a set may be dealt for two bands


def test_repeated_passages(spark):
    rows = corpus()
    words = {i: WORD.findall(text or "") for i, text, _ in rows}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_copies, near_copies, remove_repeated_passages):
        assert operator(none).collect() == []
