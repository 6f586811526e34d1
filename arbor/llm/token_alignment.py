"""How the tokens of two tokenizers correspond, over a whole corpus.

A byte-level BPE (A) and a SentencePiece model (B) cut the same bytes. Places
where tokens of both end divide a text into groups, and every A token is linked
with every B token of its group. How many documents hold a link shows which
token of B stands for a token of A.

Neither tokenizer joins a blank with the end of the word before it. Texts are
therefore cut there, and each task aligns every distinct piece once. Most links
join ids of equal bytes. These are known beforehand and counted in one vector of
vocabulary length per task; only other links are shuffled as pairs.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.bytewise import text_blocks, word_hashes
from arbor.llm.scratch import write_out
from arbor.runtime import ship_package

#: Distinct links whose counts every worker may hold (16 bytes each); more are joined by a shuffle.
BROADCAST_LINKS = 6_000_000
CACHED_PIECES = 400_000
#: Bytes that are tokenised in one call, and links that a task gathers before it passes them on.
CALL_BYTES, GATHERED_LINKS = 300, 300_000
#: Longer words are left to the tokenizer whose time grows least with their length.
LONG_TEXT = 2_000
#: How this kind of byte-level BPE splits texts into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_level() -> dict[str, int]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves and all
    others, in order, as the characters from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Alignment:
    """Aligned pieces of texts; ``definitions`` are the two tokenizer files."""

    def __init__(self, definitions: tuple[str, bytes]):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definitions[0])
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=definitions[1])
        level, vocabulary = _byte_level(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(level[c] for c in token) if all(c in level for c in token) else token.encode()
        # Ids in the order of merges serve as ranks, with which a faster tokenizer gives the same ids.
        merges, special = json.loads(definitions[0])["model"]["merges"], self.a.get_added_tokens_decoder()
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        ranks = {t: i for i, t in enumerate(self.a_bytes) if i not in special}
        self.ranked = Encoding("ranked", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}) if merged == sorted(merged) else None
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.n_a, self.n_b = len(self.a_bytes), len(self.b_bytes)
        same = {p: i for i, p in reversed(list(enumerate(self.b_bytes))) if not self.b.is_byte(i)}
        single = {p: i for i, p in enumerate(self.b_bytes) if self.b.is_byte(i)}
        #: Each A id's B id of the same bytes, or -1.
        self.same = np.array([same.get(t, single.get(t, -1)) for t in self.a_bytes])
        self.a_size, self.b_size = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.names = [[f"{i}{end}".encode() for i in range(n)] for n, end in ((self.n_a, ","), (self.n_a, "|"), (self.n_b, ","), (self.n_b, ";"))]
        self.value = None
        self._reset()

    def _reset(self):
        self.index: dict[int, int] = {}
        self.groups: list[bytes] = []
        self.counts = np.zeros((0, 5), np.int64)  # A tokens, B tokens, groups, links, 1 if bytes differ
        self.values = np.zeros((0, 2), np.int64)
        self.links, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    def use_counts(self, links: np.ndarray, documents: np.ndarray) -> None:
        """Value links by the number of documents that hold them; ``links`` are sorted."""
        best = np.zeros(self.n_a, np.int64)
        np.maximum.at(best, links // self.n_b, documents)

        def value(pairs, times):
            count = documents[np.searchsorted(links, pairs)]
            return np.stack([times * (count == best[pairs // self.n_b]), times * count], 1)
        self.value = value

    def _encode(self, texts: list[bytes]) -> list[tuple[list[int], list[int]] | None]:
        """Ids of both tokenizers; None where their bytes are not those of the text."""
        plain = [t.decode() for t in texts]
        a = [self.ranked.encode_ordinary(t) if self.ranked and len(t) < LONG_TEXT else self.a.encode(t, add_special_tokens=False).ids for t in plain]
        b = self.b.encode([t[1:] for t in plain], num_threads=1)
        return [(x, y) if b"".join(map(self.a_bytes.__getitem__, x)) == t == b"".join(map(self.b_bytes.__getitem__, y)) else None
                for t, x, y in zip(texts, a, b)]

    def _learn(self, pieces: list[bytes], open_end: np.ndarray, named: bool) -> None:
        """Align new pieces. Those with an open end can't be followed by another."""
        size = np.array([len(p) for p in pieces])
        call = np.cumsum(size) // CALL_BYTES * 2
        call = np.cumsum(np.append(0, (call[1:] != call[:-1]) | open_end[:-1]))  # a piece with an open end closes its call
        first = np.searchsorted(call, np.arange(call[-1] + 2))
        got = self._encode([b"".join(pieces[i:j]) for i, j in zip(first[:-1], first[1:])])
        bad = np.zeros(len(pieces), bool)
        a, b = [], []
        for ids, i, j in zip(got, first[:-1].tolist(), first[1:].tolist()):
            each = [ids] if ids or j == i + 1 else self._encode(pieces[i:j])
            for k, own in enumerate(each):
                if own is None:
                    bad[i + k] = True
                else:
                    a += own[0]
                    b += own[1]
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        last = np.cumsum(np.where(bad, 0, size))
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cut = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cut, a_end), np.searchsorted(cut, b_end)
        owner = np.searchsorted(last, cut)  # of each group
        per = lambda group, weights=None: np.bincount(owner[group], weights, len(pieces)).astype(np.int64)
        # Links of each group, once for every pair of different ids.
        (a_key, a_times), (b_key, b_times) = (np.unique(g * n + x, return_counts=True) for g, n, x in ((a_group, self.n_a, a), (b_group, self.n_b, b)))
        group, begin = a_key // self.n_a, np.searchsorted(b_key, np.arange(len(cut) + 1) * self.n_b)
        partners = np.diff(begin)[group]
        left = np.repeat(np.arange(len(a_key)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + begin[group[left]]
        links, times = a_key[left] % self.n_a * self.n_b + b_key[right] % self.n_b, a_times[left] * b_times[right]
        whose = owner[group[left]]
        counts = np.stack([per(a_group), per(b_group), np.bincount(owner, minlength=len(pieces)),
                           np.bincount(whose, times, len(pieces)).astype(np.int64), bad], 1)
        self.counts = np.concatenate([self.counts, counts])
        if self.value is None:
            self.links, self.times = np.concatenate([self.links, links]), np.concatenate([self.times, times])
            self.first = np.concatenate([self.first, self.first[-1] + np.searchsorted(whose, np.arange(1, len(pieces) + 1))])
        else:
            worth = self.value(links, times)
            self.values = np.concatenate([self.values, np.stack([np.bincount(whose, worth[:, k].astype(float), len(pieces)) for k in (0, 1)], 1).astype(np.int64)])
        if named:
            side = [2 * g + np.append(g[1:] != g[:-1], True)[:len(g)] for g in (a_group, b_group)]
            order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
            kind = np.concatenate([side[0] & 1, 2 + (side[1] & 1)])[order].tolist()
            names = [self.names[k][i] for k, i in zip(kind, np.concatenate([a, b])[order].tolist())]
            edge = np.concatenate([[0], np.cumsum(counts[:, 0] + counts[:, 1])]).tolist()
            self.groups += [b"".join(names[i:j]) for i, j in zip(edge[:-1], edge[1:])]

    def pieces(self, data: np.ndarray, offsets: np.ndarray, named: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each text as numbers of aligned pieces, and where each one's begin.
        A blank is put before every text; an empty text has no piece."""
        if len(self.index) > CACHED_PIECES:
            self._reset()
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        before = [np.concatenate([np.zeros(k, np.uint8), data])[:len(data)] for k in (1, 2, 3)]
        # A word may end in a printable character that is surely no white space.
        closed = (before[0] > 32) & (before[0] < 127) | (before[0] >= 128) & (before[1] != 0xC2) & ((before[2] < 0xE1) | (before[2] > 0xE3))
        start = (data == 32) & closed
        start[offsets[:-1][full]] = True
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        code, distinct = pd.factorize(word_hashes(data, starts, ends)) if len(starts) else (starts, starts)
        known = np.fromiter((self.index.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(known < 0)
        if len(new):
            place = np.empty(len(distinct), np.int64)
            place[code] = np.arange(len(code))
            raw, at = data.tobytes(), place[new]
            after = np.append(closed, False)[np.minimum(ends[at], len(data))]
            self.index.update(zip(distinct[new].tolist(), range(len(self.counts), len(self.counts) + len(new))))
            known[new] = np.arange(len(self.counts), len(self.counts) + len(new))
            self._learn([raw[starts[i]:ends[i]] for i in at.tolist()], ~after, named)
        return known[code], np.searchsorted(starts, offsets)


def _totals(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros((1, values.shape[1]), np.int64), np.cumsum(values, 0)])[begin], axis=0)


class _Tally:
    """Documents per link: links of equal bytes in a vector, others as pairs."""

    def __init__(self, same: np.ndarray, n_b: int):
        self.same, self.n_b = same, n_b
        self.vector, self.parts, self.size = np.zeros(len(same), np.int64), [], 0

    def add(self, links: np.ndarray) -> None:
        a = links // self.n_b
        equal = self.same[a] == links % self.n_b
        self.vector += np.bincount(a[equal], minlength=len(self.vector))
        self.parts.append(np.unique(links[~equal], return_counts=True))
        self.size += len(self.parts[-1][0])

    def merge(self) -> None:
        links, place = np.unique(np.concatenate([p[0] for p in self.parts]), return_inverse=True)
        self.parts = [(links, np.bincount(place, np.concatenate([p[1] for p in self.parts]), len(links)).astype(np.int64))]
        self.size = len(links)

    def take(self) -> pa.RecordBatch:
        self.merge()
        (links, documents), self.parts, self.size = self.parts[0], [], 0
        return pa.record_batch({"link": pa.array(links), "documents": pa.array(documents), "same": pa.nulls(len(links), pa.list_(pa.int64()))})

    def take_vector(self) -> pa.RecordBatch:
        return pa.record_batch({"link": pa.nulls(1, pa.int64()), "documents": pa.nulls(1, pa.int64()), "same": pa.array([self.vector], pa.list_(pa.int64()))})


def _files(a_file: str | Path, b_file: str | Path) -> tuple[str, bytes]:
    return Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes()


def link_counts(docs: DataFrame, a_file: str | Path, b_file: str | Path) -> DataFrame:
    """How many documents hold each link: ``a``, ``b`` and ``documents``.

    Texts are treated as by ``align_tokens``; repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(_files(a_file, b_file))
    aligned = Alignment(shared.value)
    n_b, same = aligned.n_b, [int(x) for x in aligned.same]

    def count(batches):
        aligned = Alignment(shared.value)
        tally = _Tally(aligned.same, aligned.n_b)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                piece, begin = aligned.pieces(data, offsets)
                doc = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
                broken = np.bincount(doc, aligned.counts[piece, 4], len(offsets) - 1) > 0
                key = np.unique((doc * len(aligned.counts) + piece)[~broken[doc]])
                doc, piece = key // len(aligned.counts), key % len(aligned.counts)
                size = np.diff(aligned.first)[piece]
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(aligned.first[piece], size)
                held = np.unique(np.repeat(doc, size) * (aligned.n_a * aligned.n_b) + aligned.links[at])
                tally.add(held % (aligned.n_a * aligned.n_b))
                if tally.size > 2 * GATHERED_LINKS:
                    tally.merge()
                    if tally.size > GATHERED_LINKS:
                        yield tally.take()
        if tally.parts:
            yield tally.take()
            yield tally.take_vector()

    counted = write_out(docs.select("text").mapInArrow(count, "link bigint, documents bigint, same array<bigint>"), "token-links")
    pairs = counted.where("link is not null").groupBy("link").agg(F.sum("documents").alias("documents"))
    vector = (counted.where("same is not null").select(F.posexplode("same").alias("a", "n")).where("n > 0")
              .groupBy("a").agg(F.sum("n").alias("documents")))
    partner = spark.createDataFrame(pd.DataFrame({"a": range(len(same)), "b": same}), "a int, b int")
    return (pairs.select((F.expr(f"link div {n_b}")).cast("int").alias("a"), (F.col("link") % n_b).cast("int").alias("b"), "documents")
            .unionByName(vector.join(partner, "a").select("a", "b", "documents")))


def align_tokens(docs: DataFrame, a_file: str | Path, b_file: str | Path, broadcast_links: int = BROADCAST_LINKS) -> DataFrame:
    """Align the tokens of every text, with a blank put before it.

    ``a_file`` defines a byte-level BPE, ``b_file`` a SentencePiece model.
    Returns per input row ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, the links that no other link of their A id exceeds
    in documents; ``count_sum``, the documents of all links added up; and
    ``groups``, for example ``7,8|9;5|6,4`` with A ids before the bar.

    Null and empty texts, and those whose tokens of either kind don't give back
    their bytes, have no tokens: zeros and ''. Repeated rows count each time;
    other columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    counts = write_out(link_counts(docs, a_file, b_file), "link-counts")
    files = spark.sparkContext.broadcast(_files(a_file, b_file))
    n_b = Alignment(files.value).n_b
    small = counts.count() <= broadcast_links
    table = None
    if small:
        got = counts.select((F.col("a").cast("bigint") * n_b + F.col("b")).alias("link"), "documents").toArrow()
        link, documents = (got.column(c).to_numpy() for c in ("link", "documents"))
        order = np.argsort(link)
        table = spark.sparkContext.broadcast((link[order], documents[order]))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches):
        aligned = Alignment(files.value)
        if small:
            aligned.use_counts(*table.value)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                piece, begin = aligned.pieces(data, offsets, named=True)
                total = _totals(aligned.counts[piece], begin)
                good = total[:, 4] == 0
                names = list(map(aligned.groups.__getitem__, piece.tolist()))
                edge = begin.tolist()
                columns = {"doc_id": batch.column("doc_id")[first:last]}
                columns |= {c: pa.array(total[:, k] * good) for k, c in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
                columns["groups"] = pa.array([b"".join(names[i:j])[:-1] if ok else b"" for i, j, ok in zip(edge[:-1], edge[1:], good.tolist())], pa.binary()).cast(pa.string())
                if small:
                    worth = _totals(aligned.values[piece], begin)
                    columns |= {"n_best": pa.array(worth[:, 0] * good), "count_sum": pa.array(worth[:, 1] * good)}
                yield pa.record_batch(columns)

    numbers = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
    if small:
        return (docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {numbers}, n_best bigint, count_sum bigint")
                .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))
    rows = write_out(docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {numbers}").withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    group = F.explode(F.split("groups", ";"))
    sides = rows.where("n_groups > 0").select("row", group.alias("g")).select("row", F.split("g", r"\|").alias("g"))
    links = (sides.select("row", F.explode(F.split(F.col("g")[0], ",").cast("array<int>")).alias("a"), F.split(F.col("g")[1], ",").cast("array<int>").alias("b"))
             .select("row", "a", F.explode("b").alias("b")).groupBy("row", "a", "b").agg(F.count("*").alias("n")))
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    worth = (links.join(counts, ["a", "b"]).join(best, "a").groupBy("row")
             .agg(F.sum(F.expr("if(documents = most, n, 0)")).alias("n_best"), F.sum(F.expr("n * documents")).alias("count_sum")))
    return (rows.join(worth, "row", "left").na.fill(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))
