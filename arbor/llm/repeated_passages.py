"""Removal of passages that the corpus holds more than once.

A passage is a window of 35 words. Each window is first represented by the
smallest hash among its 18-word sequences, which equal windows share. Only
these anchors, about a tenth of all places, are compared across the corpus;
those that occur twice are marked in a bitmap of fixed size. Windows whose
anchor is marked are then compared by their own 64-bit hash.

Windows repeated inside one batch of documents are settled there, and one of
them stands for all in the comparison, so that a passage found in a large part
of the corpus never gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.bytewise import NOT_BLANK, span_hashes, text_blocks, word_bounds, word_hashes
from arbor.llm.scratch import write_out
from arbor.runtime import ship_package

WINDOW_WORDS = 35
#: Bits of the bitmap of repeated anchors: 16 MB for a corpus of any size.
BITMAP_BITS = 1 << 27
PAGE_BYTES = 4096
#: Hashes compared in one task, about.
BUCKET_HASHES = 3_000_000


def _slide(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = least(values[:-done], values[done:])
        done *= 2
    return least(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


class _Words:
    """Word hashes of a run of documents, and which windows lie within one."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        starts, ends, self.first_word = word_bounds(data, offsets, NOT_BLANK)
        self.words, self.window = word_hashes(data, starts, ends), window
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first_word))
        n = max(len(self.words) - window + 1, 0)
        self.whole = doc[:n] == doc[len(doc) - n:]
        half = (window + 1) // 2
        self.parts = self._hashes(half) if n else np.zeros(0, np.uint64)
        self.anchors = _slide(self.parts, window - half + 1, np.minimum) if n else self.parts

    def _hashes(self, size: int, first: np.ndarray | None = None) -> np.ndarray:
        first = np.arange(len(self.words) - size + 1) if first is None else first
        return span_hashes(self.words, first, first + size)

    def anchor_places(self) -> np.ndarray:
        """Hashes of all places that are the anchor of some whole window."""
        if not len(self.anchors):
            return self.anchors
        width = len(self.parts) - len(self.anchors) + 1
        least = np.where(self.whole, self.anchors, 0)
        edge = np.zeros(width - 1, np.uint64)
        return self.parts[_slide(np.concatenate([edge, least, edge]), width, np.maximum) == self.parts]

    def windows(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of whole windows with a marked anchor."""
        slot = self.anchors & np.uint64(BITMAP_BITS - 1)
        on = marked[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1 if len(slot) else np.zeros(0, bool)
        places = np.flatnonzero(on & self.whole)
        return places, self._hashes(self.window, places) if len(places) else np.zeros(0, np.uint64)


def _deal(hashes: np.ndarray, buckets: int):
    """Rows of each bucket that has any."""
    bucket = (hashes >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint16 if buckets < 65536 else np.int64), kind="stable")
    edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return [(b, order[edge[b]:edge[b + 1]]) for b in np.flatnonzero(np.diff(edge)).tolist()]


def _once(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, a place of each, and whether it occurs again."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return ordered[first], order[first], np.diff(np.append(first, len(ordered))) > 1


def _repeated_anchors(docs: DataFrame, window: int, buckets: int) -> np.ndarray:
    """Bitmap of the anchors that occur at more than one place."""
    def deal(batches):
        for batch in batches:
            found = [_Words(data, offsets, window).anchor_places() for _, _, data, offsets in text_blocks(batch.column("text"))]
            anchors, _, again = _once(np.concatenate(found)) if found else (np.zeros(0, np.uint64),) * 3
            for b, rows in _deal(anchors, buckets):
                yield pa.record_batch({"bucket": [b], "hashes": [anchors[rows].tobytes()], "again": [np.packbits(again[rows]).tobytes()]})

    def mark(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h.as_py(), np.uint64) for h in table.column("hashes")]
        again = [np.unpackbits(np.frombuffer(a.as_py(), np.uint8))[:len(h)] for a, h in zip(table.column("again"), hashes)]
        hashes, again = np.concatenate(hashes), np.concatenate(again).astype(bool)
        distinct, _, more = _once(hashes)
        slots = np.concatenate([distinct[more], hashes[again]]) & np.uint64(BITMAP_BITS - 1)
        bits = np.zeros(BITMAP_BITS, bool)
        bits[slots] = True
        pages = np.packbits(bits, bitorder="little").reshape(-1, PAGE_BYTES)
        used = np.flatnonzero(pages.any(1))
        return pa.table({"page": pa.array(used), "bits": pa.array([pages[p].tobytes() for p in used], pa.binary())})

    pages = (docs.select("text").mapInArrow(deal, "bucket bigint, hashes binary, again binary")
             .groupBy("bucket").applyInArrow(mark, "page bigint, bits binary")
             .groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits")))
    bitmap = np.zeros((BITMAP_BITS // 8 // PAGE_BYTES, PAGE_BYTES), np.uint8)
    for row in pages.toLocalIterator():
        bitmap[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _by_document(places: np.ndarray, begin: np.ndarray, ids: pa.Array) -> dict:
    """Places in a batch as one list of word numbers per document."""
    places = np.sort(places)
    doc = np.searchsorted(begin, places, "right") - 1
    edge = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
    word = (places - begin[doc]).astype(np.uint32)
    return {"doc_id": ids.take(pa.array(doc[edge])),
            "places": pa.array([w.tobytes() for w in np.split(word, edge[1:])] if len(word) else [], pa.binary())}


def _repeated_windows(docs: DataFrame, window: int, buckets: int, marked: np.ndarray) -> DataFrame:
    """Word numbers where repeated windows begin: ``doc_id``, ``places``."""
    shared = docs.sparkSession.sparkContext.broadcast(marked)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def deal(batches):
        for batch in batches:
            places, hashes, begin, base = [], [], [], 0
            for _, _, data, offsets in text_blocks(batch.column("text")):
                words = _Words(data, offsets, window)
                at, found = words.windows(shared.value)
                places.append(at + base)
                hashes.append(found)
                begin.append(words.first_word[:-1] + base)
                base += len(words.words)
            if not places or not sum(map(len, places)):
                continue
            places, hashes, begin = map(np.concatenate, (places, hashes, begin))
            distinct, first, again = _once(hashes)
            local = np.isin(hashes, distinct[again])
            own = _by_document(places[local], begin, batch.column("doc_id"))
            none = pa.nulls(len(own["doc_id"]), pa.binary())
            yield pa.record_batch({**own, "bucket": pa.nulls(len(none), pa.int64()), "hashes": none, "begin": none,
                                   "ids": pa.nulls(len(none), pa.list_(batch.schema.field("doc_id").type))})
            for b, rows in _deal(distinct, buckets):
                at = np.sort(first[rows])  # in the order of places, hence of documents
                rows = rows[np.argsort(first[rows], kind="stable")]
                doc = np.unique(np.searchsorted(begin, places[at], "right") - 1)
                yield pa.record_batch({
                    "doc_id": pa.nulls(1, batch.schema.field("doc_id").type), "places": [places[at].astype(np.uint32).tobytes()],
                    "bucket": [b], "hashes": [distinct[rows].tobytes()],
                    "begin": [begin[doc].astype(np.uint32).tobytes()],
                    "ids": pa.array([batch.column("doc_id").take(pa.array(doc)).to_pylist()], pa.list_(batch.schema.field("doc_id").type))})

    def match(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h.as_py(), np.uint64) for h in table.column("hashes")]
        _, which, count = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        met, base, found = count[which] > 1, 0, []
        for i, own in enumerate(hashes):
            places = np.frombuffer(table.column("places")[i].as_py(), np.uint32)[met[base:base + len(own)]]
            begin = np.frombuffer(table.column("begin")[i].as_py(), np.uint32)
            base += len(own)
            if len(places):
                found.append(pa.table(_by_document(places.astype(np.int64), begin.astype(np.int64), table.column("ids")[i].values)))
        return pa.concat_tables(found) if found else pa.table({"doc_id": table.column("doc_id")[:0], "places": table.column("places")[:0]})

    dealt = write_out(docs.select("doc_id", "text").mapInArrow(
        deal, f"doc_id {kind}, places binary, bucket bigint, hashes binary, begin binary, ids array<{kind}>"), "window-hashes")
    met = dealt.where("bucket is not null").groupBy("bucket").applyInArrow(match, f"doc_id {kind}, places binary")
    return dealt.where("bucket is null").select("doc_id", "places").unionByName(met)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also
    starts anywhere else in the corpus, the same document included.

    Words stand between blanks and are compared as they are; windows are judged
    on the input, so every copy of a passage goes. Returns per input row
    ``doc_id``, ``text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed``. Null texts have no words. ``doc_id`` must be unique; other
    columns are ignored; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    words = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) / 6
    marked = _repeated_anchors(docs, window, max(8, int(words / 9 / BUCKET_HASHES)))
    repeated = (_repeated_windows(docs, window, max(8, int(words / 4 / BUCKET_HASHES)), marked)
                .groupBy("doc_id").agg(F.collect_list("places").alias("places")))

    def cut(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                starts, ends, first_word = word_bounds(data, offsets, NOT_BLANK)
                change = np.zeros(len(starts) + 1, np.int64)
                for i, places in enumerate(batch.column("places")[first:last]):
                    for part in places.as_py() or ():
                        at = np.frombuffer(part, np.uint32) + first_word[i]
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                kept = np.cumsum(change[:-1]) == 0
                raw, texts = data.tobytes(), []
                for a, b in zip(first_word[:-1], first_word[1:]):
                    own = np.flatnonzero(kept[a:b]) + a
                    texts.append(b" ".join([raw[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist())]).decode())
                left = np.concatenate([[0], np.cumsum(kept)])
                size = np.diff(first_word)
                yield pa.record_batch({"doc_id": batch.column("doc_id")[first:last], "text": pa.array(texts, pa.string()),
                                       "n_words": pa.array(size), "n_removed": pa.array(size - np.diff(left[first_word]))})

    return (docs.select("doc_id", "text").join(repeated, "doc_id", "left")
            .mapInArrow(cut, f"doc_id {kind}, text string, n_words bigint, n_removed bigint"))
