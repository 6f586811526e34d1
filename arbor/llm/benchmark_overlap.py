"""Passages of benchmark items inside training documents.

Each shard of documents is indexed (see ``fm_index``) and the items' phrases
are searched in the index; the places found are merged into spans to remove.
Only stretches made of the items' own words, long enough for a phrase, can
hold an occurrence, so only these enter the index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.bytewise import ALPHANUMERIC, LOWER, Vocabulary, text_blocks, text_runs, word_bounds, word_hashes
from arbor.llm.fm_index import FMIndex
from arbor.runtime import ship_package

PHRASE_WORDS = 10
#: Words of items that are searched in one pass over the documents.
PASS_WORDS = 4_000_000


class Phrases:
    """The distinct phrases of some items, as rows of word numbers by length."""

    def __init__(self, words: list[np.ndarray], items: list[int], phrase_words: int):
        self.vocabulary = Vocabulary(np.concatenate(words) if words else np.zeros(0, np.uint64))
        rows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        for item, hashes in zip(items, words):
            codes = self.codes(hashes)
            size = min(len(codes), phrase_words)
            part = np.lib.stride_tricks.sliding_window_view(codes, size)
            rows.setdefault(size, []).append(part)
            owners.setdefault(size, []).append(np.full(len(part), item))
        self.groups = []
        for size in sorted(rows):
            distinct, which = np.unique(np.concatenate(rows[size]), axis=0, return_inverse=True)
            which, owner = which.ravel(), np.concatenate(owners[size])
            order = np.argsort(which, kind="stable")
            self.groups.append((size, distinct, owner[order], np.searchsorted(which[order], np.arange(len(distinct) + 1))))
        self.shortest = min(rows, default=phrase_words)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 2; 1 for words of no item."""
        return np.maximum(self.vocabulary.places(hashes) + 2, 1)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of ``first[i]..last[i]`` (exclusive), and each one's i."""
    size = last - first
    which = np.repeat(np.arange(len(first)), size)
    return np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which], which


class _Shard:
    """Stretches of item words gathered from many documents."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.codes, self.places = phrases, [], []

    def add(self, codes: np.ndarray, first_word: np.ndarray, base: int) -> None:
        known = np.concatenate([[False], codes > 1, [False]])
        cut = np.zeros(len(codes) + 1, bool)
        cut[first_word] = True
        start = np.flatnonzero(known[1:-1] & (~known[:-2] | cut[:-1]))
        end = np.flatnonzero(known[1:-1] & (~known[2:] | cut[1:])) + 1
        keep = end - start >= self.phrases.shortest
        start, end = start[keep], end[keep]
        places, _ = _ranges(start, end + 1)  # one more place for the mark between stretches
        taken = codes[np.minimum(places, len(codes) - 1)] if len(places) else places
        taken[np.cumsum(end - start + 1) - 1] = 1
        self.codes.append(taken)
        self.places.append(places + base)

    def occurrences(self):
        """Word spans and items of all phrases found: (start, length, item) arrays."""
        symbols, places = np.concatenate(self.codes), np.concatenate(self.places)
        if not len(symbols):
            return
        index = FMIndex(symbols)
        for size, patterns, owner, owned in self.phrases.groups:
            low, high = index.search(patterns)
            rows, phrase = _ranges(low, high)
            yield size, places[index.locate(rows)], phrase, owner, owned


def _prepare(benchmark: DataFrame, phrase_words: int, pass_words: int):
    """Phrases of all items, in parts of about ``pass_words`` words."""
    def words(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                starts, ends, at = word_bounds(LOWER[data], offsets, ALPHANUMERIC)
                hashes = word_hashes(LOWER[data], starts, ends)
                yield pa.record_batch({"item_id": batch.column("item_id")[first:last],
                                       "words": pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())})

    kind = benchmark.schema["item_id"].dataType.simpleString()
    rows = (benchmark.where("item_id is not null and text is not null").select("item_id", "text")
            .mapInArrow(words, f"item_id {kind}, words binary").where("length(words) > 0"))
    ids, hashes, size = [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row["item_id"])
        hashes.append(np.frombuffer(row["words"], np.uint64))
        size += len(hashes[-1])
        if size >= pass_words:
            yield Phrases(hashes, range(len(ids)), phrase_words), ids
            ids, hashes, size = [], [], 0
    yield Phrases(hashes, range(len(ids)), phrase_words), ids


def _search(docs: DataFrame, phrases: Phrases, ids: list, item_kind: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((phrases, ids))

    def find(batches):
        phrases, ids = shared.value
        for batch in text_runs(batches):
            shard, base, begins = _Shard(phrases), 0, []
            for _, _, data, offsets in text_blocks(batch.column("text")):
                data = LOWER[data]
                starts, ends, first_word = word_bounds(data, offsets, ALPHANUMERIC)
                shard.add(phrases.codes(word_hashes(data, starts, ends)), first_word, base)
                begins.append(first_word[:-1] + base)
                base += len(starts)
            begin = np.append(np.concatenate(begins), base)
            change, items = np.zeros(base + 1, np.int64), []
            for size, start, phrase, owner, owned in shard.occurrences():
                np.add.at(change, start, 1)
                np.add.at(change, start + size, -1)
                doc = np.searchsorted(begin, start, "right") - 1
                pair = np.unique(doc * len(owned) + phrase)
                each, which = _ranges(owned[pair % len(owned)], owned[pair % len(owned) + 1])
                items.append(np.unique((pair // len(owned))[which] * len(ids) + owner[each]))
            hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
            cut = np.zeros(base + 1, bool)
            cut[begin] = True
            first = np.flatnonzero(hit[1:-1] & (~hit[:-2] | cut[:-1]))
            last = np.flatnonzero(hit[1:-1] & (~hit[2:] | cut[1:])) + 1
            spans, of = np.searchsorted(first, begin), np.searchsorted(begin, first, "right") - 1
            pairs = np.unique(np.concatenate(items)) if items else np.zeros(0, np.int64)
            item_of = np.searchsorted(pairs, np.arange(len(begin)) * max(len(ids), 1))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(np.diff(begin), pa.int64()),
                "spans": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(first - begin[of], pa.int64()), pa.array(last - begin[of], pa.int64())], ["start", "end"])),
                "items": pa.ListArray.from_arrays(pa.array(item_of, pa.int32()), pa.array(
                    [ids[i] for i in pairs % max(len(ids), 1)], batch.schema.field("item_kind").type)),
            })

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.lit(None).cast(item_kind).alias("item_kind"))
            .mapInArrow(find, f"doc_id {id_kind}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<{item_kind}>")
            .withColumn("items", F.array_distinct("items")))  # an id may be given more than once


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
                            pass_words: int = PASS_WORDS) -> DataFrame:
    """Find every phrase of ``phrase_words`` benchmark words in the documents.

    Words are runs of digits, letters and characters beyond ASCII, compared
    without regard to ASCII capitals. An item of fewer words is one phrase.
    Returns per document ``doc_id``, ``n_words``, ``spans`` (disjoint word
    ranges covered by occurrences, end exclusive) and ``items`` (distinct ids
    of the items found). Null texts have no words; items without id or words
    are left out; repeated rows are treated alike; other columns are ignored.

    A benchmark of more than ``pass_words`` words is searched in several
    passes over the documents. ``doc_id`` must then be unique.
    """
    ship_package(docs.sparkSession)
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    parts = [_search(docs, phrases, ids, item_kind) for phrases, ids in _prepare(benchmark, phrase_words, pass_words)]
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    joined = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    return joined.withColumn("spans", F.expr("""
        aggregate(spans, cast(array() as array<struct<start:bigint,end:bigint>>), (done, s) ->
          if(size(done) > 0 and element_at(done, -1).end > s.start,
             concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                    greatest(element_at(done, -1).end, s.end) as end))),
             concat(done, array(s))))"""))


def remove_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents without the found passages, with the same columns.

    The words of each span and what stands between them go; the rest of the
    text stays as it is. ``found`` holds one row per document with spans.
    """
    ship_package(docs.sparkSession)
    own = "spans" + "_" * max(map(len, docs.columns))  # longer than any name in the documents

    def cut(batches):
        for batch in batches:
            spans, texts = batch.column(own), []
            for i, text in enumerate(batch.column("text").to_pylist()):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                starts, ends, _ = word_bounds(raw, np.array([0, len(raw)]), ALPHANUMERIC)
                keep = np.ones(len(raw), bool)
                for span in spans[i].as_py() or ():
                    keep[starts[span["start"]]:ends[span["end"] - 1]] = False
                texts.append(raw[keep].tobytes().decode())
            yield batch.drop_columns([own, "text"]).append_column("text", pa.array(texts, batch.schema.field("text").type))

    rest = [c for c in docs.columns if c != "text"]
    schema = docs.select(*rest, "text").schema
    hit = docs.join(found.where("size(spans) > 0").select("doc_id", F.col("spans").alias(own)), "doc_id")
    clean = docs.join(found.where("size(spans) > 0").select("doc_id"), "doc_id", "left_anti")
    return clean.unionByName(hit.select(*rest, "text", own).mapInArrow(cut, schema)).select(docs.columns)
