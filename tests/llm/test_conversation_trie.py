"""Conversation tries against brute force. All chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from arbor.llm.conversation_trie import conversation_trie
from arbor.llm.digests import number_list_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string"


def brute_force(rows, more=()):
    talks = {c: [] for c in more}
    for c, turn, role, text, _ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((t[2], t[3]) for t in sorted(v)) for c, v in talks.items()}
    members = defaultdict(list)
    for c, v in talks.items():
        for d in range(len(v) + 1):
            members[v[:d]].append(c)
    out = []
    for key, own in members.items():
        below = [k for k in members if k[:len(key)] == key]
        leaves = sum(not any(len(x) == len(k) + 1 and x[:len(k)] == k for x in below) for k in below)
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        out.append((len(key), min(own), min(members[key[:-1]]) if key else None, len(own),
                    sum(len(k) == len(key) + 1 for k in below), leaves, saved))
    return sorted(out, key=str), {c: len(v) for c, v in talks.items()}


def talks(seed, n=60):
    rng = random.Random(seed)
    rows = [(None, 1, "user", "lost", "x"), (900, None, None, None, "x"), (900, None, None, None, "x"), (901, 3, None, "é\U0001f600", "x"), (901, 3, None, "é\U0001f600", "x")]
    for c in range(n):
        shared = rng.choice([0, 2, 4, 9]) if c % 3 else 9
        for t in range(rng.randint(1, 12)):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"common {t}" if t < shared else rng.choice(["yes", "no", f"own {c}"]), "x"))
    return rows


@pytest.mark.parametrize("task_nodes, block_turns", [(10**6, 10**6), (40, 3), (3, 1)])
def test_trie_matches_brute_force(spark, task_nodes, block_turns):
    rows = talks(task_nodes)
    more = spark.createDataFrame([(950,), (951,), (3,), (None,)], "conv_id bigint")
    trie, ends = conversation_trie(spark.createDataFrame(rows, SCHEMA), more, task_nodes, block_turns)
    want, lengths = brute_force(rows, (950, 951, 3))
    got = trie.collect()
    assert sorted((tuple(r)[1:] for r in got), key=str) == want
    depth = {r.node: r.depth for r in got}
    assert {r.conv_id: depth[r.node] for r in ends.collect()} == lengths


def test_no_conversations(spark):
    trie, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.collect() == [] and ends.collect() == []


def test_number_list_digests(spark):
    numbers = {"a": [5, 12, 100_000, 2_500_001, -7], "b": [0], "c": list(range(99_990, 100_010))}
    rows = spark.createDataFrame([(g, n) for g, own in numbers.items() for n in own * 2] + [(None, 1), ("d", None)], "g string, n bigint")
    want = {g: hashlib.sha256(",".join(map(str, sorted(own))).encode()).hexdigest() for g, own in numbers.items()}
    assert {r.g: r.sha256 for r in number_list_digests(rows, "g", "n").collect()} == want
