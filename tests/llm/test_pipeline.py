"""The corpus pipeline on odd rows. All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans int, node string"


def documents():
    rng = random.Random(6)
    words = "the day was long and they thought that this would be the way to go home with all of them".split()
    texts = [" ".join(rng.choice(words) + rng.choice(["", "s", ","]) for _ in range(n)) for n in (3, 40, 90, 200)]
    item = "one passage of the benchmark that has more than ten words in it"
    texts += [texts[2], texts[3].replace("home", "house", 1), f"{item} {texts[1][::-1]}", None, "", "12 !?", "x " * 5000, texts[0]]
    return [(i, t, None if i % 3 else "en", None, len(t or ""), i, None) for i, t in enumerate(texts)], item


@pytest.mark.parametrize("keep", [True, False])
def test_stages_keep_columns_and_whole_results(spark, tmp_path, keep):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows, item = documents()
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows if keep else [], SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == len(left["benchmark passages"])
    if keep:
        assert set(left["languages"]) == {0, 1, 2, 3, 4, 5, 6, 10, 11}
        assert set(left["exact copies"]) == {1, 3, 4, 5, 6, 10, 11}
        assert set(left["near copies"]) == {1, 3, 4, 6, 10, 11}
        assert item not in left["benchmark passages"][6] and left["benchmark passages"][3] == rows[3][1]
