"""Packing of tokenised documents into training sequences of fixed length.

Every task keeps a bounded number of open sequences. A piece goes where it
leaves the least room; when it fits nowhere, the fullest sequence is closed
and a new one opened. What is still open when a task ends is merged at last.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.bytewise import NOT_BLANK, text_blocks, word_bounds, word_hashes
from arbor.llm.scratch import write_out
from arbor.runtime import ship_package

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 32
#: Tasks whose leftovers are merged together.
MERGED_TASKS = 64
END_OF_DOCUMENT = 1
CACHED_PIECES = 400_000

# Text may be cut between an ASCII letter or digit (1) and ASCII punctuation
# (2) without changing its tokens. An apostrophe can begin a token that holds
# letters, and <|...|> marks special tokens, so these stay joined (3).
_KIND = np.full(256, 3, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = 1
_KIND[[b for b in range(33, 127) if _KIND[b] == 3 and chr(b) not in "'<|>"]] = 2


class PieceTokens:
    """Token ids of whole texts, tokenising each distinct word once.

    Suits tokenizers that drop white space, tokenise words independently and
    mark the end of a word with ``</w>``.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.last_in_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last_in_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._reset()

    def _reset(self):
        self.index: dict[int, int] = {}
        self.flat = np.array([END_OF_DOCUMENT], np.uint32)
        self.start, self.length = np.array([0]), np.array([1])

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Tokenise words. Words of letters only are one token or several of
        which just the last ends a word, so many of them go into one text."""
        plain = np.fromiter((w.lower().isalpha() for w in words), bool, len(words))
        rest = np.flatnonzero(~plain).tolist()
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        self._store(hashes[~plain], [np.array(x, np.uint32) for x in ids], np.fromiter(map(len, ids), np.int64, len(ids)))
        at = np.flatnonzero(plain)
        texts = [" ".join([words[i] for i in at[k:k + 2000].tolist()]) for k in range(0, len(at), 2000)]
        ids = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]
        last = np.flatnonzero(self.last_in_word[np.concatenate(ids)]) if ids else at
        self._store(hashes[plain], ids, np.diff(last, prepend=-1))

    def _store(self, hashes: np.ndarray, ids: list[np.ndarray], length: np.ndarray) -> None:
        self.index.update(zip(hashes.tolist(), range(len(self.start), len(self.start) + len(length))))
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.flat = np.concatenate([self.flat, *ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of documents, each closed by the end id, and each
        document's first place in them."""
        if len(self.index) > CACHED_PIECES:
            self._reset()
        kind = _KIND[data]
        splits = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
        starts, ends, first_word = word_bounds(data, offsets, NOT_BLANK, splits)
        code, distinct = pd.factorize(word_hashes(data, starts, ends)) if len(starts) else (starts, starts)
        known = np.fromiter((self.index.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(known < 0)
        if len(new):
            place = np.empty(len(distinct), np.int64)
            place[code] = np.arange(len(code))
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i]:ends[i]].decode() for i in place[new]])
            known[new] = [self.index[h] for h in distinct[new].tolist()]
        piece = np.insert(known[code], first_word[1:], 0)  # piece 0 is the end of a document
        length = self.length[piece]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.flat[np.repeat(self.start[piece] - before[:-1], length) + np.arange(before[-1])]
        return ids, before[first_word + np.arange(len(first_word))]


class OpenSequences:
    """Best-fit placement into a bounded number of open sequences."""

    def __init__(self, capacity: int, limit: int | None):
        self.capacity, self.limit = capacity, limit
        self.room: list[tuple[int, int]] = []  # (free tokens, number), least room first
        self.pieces: dict[int, list[tuple]] = {}
        self.opened = 0

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Put a piece somewhere; returns the pieces of a sequence it closed."""
        at, closed = bisect_left(self.room, (length, -1)), None
        if at < len(self.room):
            free, number = self.room.pop(at)
        else:
            if self.limit and len(self.room) >= self.limit:
                closed = self.pieces.pop(self.room.pop(0)[1])
            free, number = self.capacity, self.opened
            self.opened += 1
        self.pieces.setdefault(number, []).append(piece)
        if free > length:
            insort(self.room, (free - length, number))
            return closed
        full = self.pieces.pop(number)
        return full if closed is None else closed + [None] + full


_SCHEMA = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint, task bigint, open boolean")


class _Rows:
    """Collects the pieces of finished sequences as columns."""

    def __init__(self, kind: pa.DataType, task: int, first_id: int):
        self.kind, self.task, self.next_id, self.rows = kind, task, first_id, []

    def add(self, pieces: list[tuple] | None, is_open: bool = False) -> None:
        if pieces is None:
            return
        if None in pieces:  # two sequences were closed at once
            cut = pieces.index(None)
            self.add(pieces[:cut])
            pieces = pieces[cut + 1:]
        offset = 0
        for doc_id, start, length, crc, doc_tokens in pieces:
            self.rows.append((doc_id, start, length, crc, doc_tokens, self.next_id, offset, self.task, is_open))
            offset += length
        self.next_id += 1

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 9
        self.rows = []
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "task", "open"]
        kinds = [self.kind] + [pa.int64()] * 7 + [pa.bool_()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_file: str | Path, capacity: int = SEQUENCE_TOKENS,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    A document's tokens are those of its text (null: none) and an end id.
    Longer documents fill sequences of their own; the rest stays in one piece.
    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids_crc32``, ``doc_tokens``, and the piece's
    ``sequence_id`` and ``offset`` there. Repeated rows are packed as often as
    they come; other columns are not looked at; no documents give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        task = TaskContext.get().partitionId()
        tokens, windows, rows = PieceTokens(definition.value), OpenSequences(capacity, open_sequences), None
        for batch in batches:
            rows = rows or _Rows(batch.schema.field("doc_id").type, task, task << 36)
            for first, last, data, offsets in text_blocks(batch.column("text")):
                ids, begin = tokens.encode(data, offsets)
                for i, doc_id in enumerate(batch.column("doc_id")[first:last].to_pylist()):
                    own = ids[begin[i]:begin[i + 1]]
                    for start in range(0, len(own), capacity):
                        part = own[start:start + capacity]
                        piece = (doc_id, start, len(part), zlib.crc32(part), len(own))
                        rows.add([piece] if len(part) == capacity else windows.place(piece, len(part)))
                yield rows.take()
        if rows:
            for pieces in windows.pieces.values():
                rows.add(pieces, is_open=True)
            yield rows.take()

    def merge(table: pa.Table) -> pa.Table:
        left = table.sort_by([("length", "descending"), ("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        windows = OpenSequences(capacity, None)
        rows = _Rows(table.schema.field("doc_id").type, 0, (1 << 62) + (left[0]["task"] // MERGED_TASKS << 32))
        for r in left:
            rows.add(windows.place((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]), r["length"]))
        for pieces in windows.pieces.values():
            rows.add(pieces)
        return pa.Table.from_batches([rows.take()])

    schema = f"doc_id {id_kind}, {_SCHEMA}"
    packed = write_out(docs.select("doc_id", "text").mapInArrow(pack, schema), "packed-pieces")
    merged = (packed.where("open").groupBy(F.floor(F.col("task") / MERGED_TASKS)).applyInArrow(merge, schema))
    return packed.where("not open").unionByName(merged).drop("task", "open")
