"""Personal data, benchmark passages, packing and scores. All texts, names and
numbers are made up for the tests."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbor.llm.benchmark_overlap import find_benchmark_passages, remove_spans
from arbor.llm.compression_model import score_texts
from arbor.llm.language import fit_languages, identify_languages
from arbor.llm.packing import pack_documents
from arbor.llm.personal_data import find_personal_data, find_spans
from arbor.llm.quality import fit_quality, score_quality
from arbor.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, label int"


@pytest.mark.parametrize("text, kind, found", [
    ("to a.b@mail.example, then", "email", "a.b@mail.example"),
    ("joe[at]example[dot]com", "email", "joe[at]example[dot]com"),
    ("jоe@example.com", "email", "jоe@example.com"),
    ("call plus one four one five, five five five two six seven one", "phone", "plus one four one five, five five five two six seven one"),
    ("host 10 dot 0 dot 0 dot 1", "ip", "10 dot 0 dot 0 dot 1"),
    ("at one nine two dot one six eight dot zero dot one, then", "ip", "one nine two dot one six eight dot zero dot one"),
    ("host 10 dot zero dot 0 dot one", "ip", "10 dot zero dot 0 dot one"),
    ("call plus one (four one five) five five five - two six seven one", "phone", "plus one (four one five) five five five - two six seven one"),
    ("plus one - four one five - five five five - two six seven - one", "phone", "plus one - four one five - five five five - two six seven - one"),
    ("joe at one dot two dot three dot four dot example", "email", "joe at one dot two dot three dot four dot example"),
])
def test_spans_refer_to_the_source(text, kind, found):
    assert (kind, found) in [(k, text[a:b]) for k, a, b in find_spans(text)[1]]


def test_clean_texts_have_no_personal_data(spark):
    docs = spark.createDataFrame([(1, "one day at a time, 300.1.1.1 and 1234 5678", 0), (2, None, 0), (3, "", 0)], SCHEMA)
    assert [(r.plain, r.spans) for r in find_personal_data(docs).collect()] == [([], [])] * 3


def test_benchmark_passages(spark):
    item = "the quick brown fox jumps over one lazy dog again today"
    docs = spark.createDataFrame([(1, f"before, {item.upper()}! after", 0), (2, item[:40], 0), (3, None, 0), (4, "Yes; no. yes", 0)], SCHEMA)
    items = spark.createDataFrame([(7, item, 0), (7, item, 0), (8, "yes", 0), (9, None, 0)], "item_id bigint, text string, spans int")
    found = find_benchmark_passages(docs, items)
    got = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], sorted(r["items"])) for r in found.collect()}
    assert got == {1: (13, [(1, 12)], [7]), 2: (8, [], []), 3: (0, [], []), 4: (3, [(0, 1), (2, 3)], [8])}
    assert find_benchmark_passages(docs, items, pass_words=1).where("doc_id = 1").first()["items"] == [7]
    assert {r.doc_id: r.text for r in remove_spans(docs, found).collect()}[1] == "before, ! after"


def test_packing_is_whole(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    texts = [None, "", "Don't!'s a...b'll <|endoftext|>x Été İı", *(f"w{i} text " * (i * 40) for i in range(30))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = pack_documents(docs, path, open_sequences=4).collect()
    ids = [np.array(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [1], np.uint32) for t in texts]
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32 for r in rows)
    for key, start, total in (("doc_id", "start", lambda k: len(ids[k])), ("sequence_id", "offset", lambda k: None)):
        for value in {r[key] for r in rows}:
            at = 0
            for r in sorted((r for r in rows if r[key] == value), key=lambda r: r[start]):
                assert r[start] == at
                at += r.length
            assert at == total(value) if total(value) else at <= 2048


def test_probabilities_add_up_and_learn(spark):
    train = spark.createDataFrame([(i, "the cat sat on the mat", 0) for i in range(50)], SCHEMA)
    texts = spark.createDataFrame([(1, "the cat sat", 0), (2, "xqz vvk wjp", 0), (3, None, 0)], SCHEMA)
    got = {r.doc_id: r for r in score_texts(texts, train).collect()}
    assert got[1].score > got[2].score and got[3].n_tokens == 1
    assert (got[1].n_known, got[2].n_known, got[1].train_tokens) == (4, 1, 350)
    assert got[2].base_score == pytest.approx(3 * np.log10(1 / 357) + np.log10(51 / 357))


def _text_log(text, training):
    """Log10 probability of a text by the context model, byte by byte."""
    after = defaultdict(Counter)
    for line, times in training.items():
        line = [None] * 5 + list(line.encode()) + ["end"]
        for i in range(5, len(line)):
            for k in range(6):
                after[tuple(line[i - k:i])][line[i]] += times
    text, log = [None] * 5 + list(text.encode()) + ["end"], 0
    for i in range(5, len(text)):
        excluded = set()
        for k in range(5, -1, -1):
            left = {b: n for b, n in after[tuple(text[i - k:i])].items() if b not in excluded}
            if text[i] in left:
                log += np.log10(left[text[i]] / (sum(left.values()) + len(left)))
                break
            log += np.log10(len(left) / (sum(left.values()) + len(left))) if left else 0
            excluded |= set(left)
        else:
            log -= np.log10(255 - len(after[()]))
    return log


def test_contexts_count_however_rare_they_are(spark):
    training = {"the same line again and again, " * 4: 9000, "Quixwold met Żofia in Łódź": 1, "Quixwood": 2}
    train = spark.createDataFrame([(line, n) for line, n in training.items()], "text string, n int")
    train = train.select(F.explode(F.array_repeat("text", F.col("n"))).alias("text"))
    texts = ["Quixwold met Żofia in Łódź", "Quixwood again", "the same Żofia", "~ new", "", "the same line again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, train).collect()}
    assert got == {i: pytest.approx(_text_log(text, training), rel=1e-5) for i, text in enumerate(texts)}
    none = {r.doc_id: r.score for r in score_texts(docs, train.where("text is null")).collect()}
    assert none == {i: pytest.approx(-(len(text.encode()) + 1) * np.log10(255)) for i, text in enumerate(texts)}


def test_classifiers_on_held_out_texts(spark):
    lines = {"en": "this is the way they think with that", "de": "das ist nicht der weg und ich schreibe", "fr": "ce sont les choses que nous avons eu"}
    rows = [(i, " ".join(sorted(t.split(), key=lambda w: re.sub("", str(i), w) + w)[i % 4:]), lang)
            for i in range(60) for lang, t in lines.items()]
    docs = spark.createDataFrame([(k, t, lang) for k, (_, t, lang) in enumerate(rows)], "doc_id bigint, text string, lang string")
    model = fit_languages(docs.where("doc_id % 3 <> 1 or doc_id > 90"))
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert sum(got[k] == lang for k, (_, _, lang) in enumerate(rows)) > 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id bigint, text string")
    assert {r.lang_pred for r in identify_languages(odd, model).collect()} == {"und"}

    texts = [(i, f"calm words number {i} " + ("you rotten blockhead" if i % 4 == 0 else "of the day ### ### $$$ $$$" if i % 4 == 1 else "of the day")) for i in range(200)]
    docs = spark.createDataFrame(texts + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 != 1)) for i in range(120)], "doc_id bigint, toxic int, quality int")
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    good = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((toxic[i] >= 0.5) == (i % 4 == 0) and (good[i] >= 0.5) == (i % 4 != 1) for i in range(120, 200))
    assert 0 <= toxic[900] < 0.5 and 0 <= good[900] <= 1
    none = labels.where("doc_id < 0")
    assert score_toxicity(docs, fit_toxicity(docs, none)).count() == score_quality(docs, fit_quality(docs, none)).count() == 201
