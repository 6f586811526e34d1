"""Token alignment against whole-text tokenisation. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import pytest

from arbor.llm.token_alignment import Alignment, _files, align_tokens

ODD = [None, "", " ", "  two  blanks ", "don't 'tis ''s", "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "a  b　 c  d  e",
       "café naïve à la", "日本 語です 。", "tab\t and\r\nline \n\n end\n", "\x00 \x1c \x7f x", "\U0001f600 \U0001f468‍\U0001f469 ok", "a" * 3000, "x  " * 50,
       "’ quoted’ end … so", "banana bananas ananas"]


def brute_force(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    own = Alignment(files)
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    rows, holds = [], Counter()
    for text in texts:
        whole, groups = (" " + (text or "")).encode(), []
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text and whole == b"".join(own.a_bytes[i] for i in x) == b"".join(own.b_bytes[i] for i in y):
            ends = []
            for ids, table in ((x, own.a_bytes), (y, own.b_bytes)):
                at = 0
                ends.append([at := at + len(table[i]) for i in ids])
            cuts = sorted(set(ends[0]) & set(ends[1]))
            low = 0
            for cut in cuts:
                groups.append([[i for i, e in zip(ids, end) if low < e <= cut] for ids, end in zip((x, y), ends)])
                low = cut
        links = [(i, j) for left, right in groups for i in left for j in right]
        holds.update(set(links))
        rows.append((groups, links))
    best = defaultdict(int)
    for (i, _), n in holds.items():
        best[i] = max(best[i], n)
    return [(sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(holds[p] == best[p[0]] for p in links),
             sum(holds[p] for p in links), ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups)) for groups, links in rows]


@pytest.mark.parametrize("broadcast_links", [10**6, 0])
def test_alignment_matches_whole_texts(spark, broadcast_links):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(2)
    words = ["the", "thndhain", "Erties,", "cióngañ", "123,456", "don't", "à", "e ", "—", "x_y(z)", "\n", " ", "\U0001f600", "Übergrößen", " "]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)] + ["the same"] * 3
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, a int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *files, broadcast_links=broadcast_links).collect()}
    assert got == dict(enumerate(brute_force(texts, _files(*files))))
    assert align_tokens(docs.where("doc_id < 0"), *files, broadcast_links=broadcast_links).collect() == []
