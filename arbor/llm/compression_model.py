"""Text probabilities by prediction by partial matching (PPM).

Byte contexts of up to five bytes are counted over the whole training corpus.
They form a trie: a byte not seen after a context escapes to the context one
byte shorter, and bytes that the longer context knows are excluded there. The
probability of a text is that of its bytes and of its end.

Every counted context is used. Common ones reach every task as a trie. Bytes
after rarer ones are sent to the counts: both are dealt by the last bytes of the
context, so that a context and all shorter ones it escapes to are in one place.

A word model with add-one smoothing is scored beside it as a baseline.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.llm.bytewise import LOWER, NOT_BLANK, Vocabulary, text_blocks, word_bounds, word_hashes
from arbor.llm.scratch import write_out
from arbor.runtime import ship_package

ORDER = 5
#: Contexts that make up this share of the corpus reach every task; bytes after
#: rarer ones are looked up where their counts are.
COMMON_CONTEXT_SHARE = 1 / 262144
#: Context bytes that rarer contexts are dealt by; shorter contexts reach every task.
DEALT_BY = 3
#: Rarer contexts are dealt to a group for so many bytes of the corpus.
GROUP_BYTES, LEAST_GROUPS = 1 << 27, 64
#: Words that make up this share of all tokens reach every task; counts of
#: rarer words are joined.
COMMON_WORD_SHARE = 1 / 500_000

_START, _END = 0xFF, 0xFE  # bytes that UTF-8 never uses


def _framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with start marks before and an end mark after each; their places."""
    docs = len(offsets) - 1
    places = np.repeat(offsets[1:], ORDER + 1)
    marks = np.tile(np.array([_END] + [_START] * ORDER, np.uint8), docs)
    framed = np.concatenate([np.full(ORDER, _START, np.uint8), np.insert(data, places, marks)[:-ORDER or None]])
    return framed, offsets + np.arange(docs + 1) * (ORDER + 1)


def _grams(framed: np.ndarray) -> np.ndarray:
    """Every byte with its context before it, as one number."""
    code = framed.astype(np.int64)
    gram = np.zeros(len(code) - ORDER, np.int64)
    for i in range(ORDER + 1):
        gram = gram << 8 | code[i:len(code) - ORDER + i]
    return gram[(gram & 0xFF) != _START]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int64)


class _Counter:
    """Counts of numbers, summed up whenever many have gathered."""

    LIMIT = 3_000_000

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, values: np.ndarray) -> None:
        keys, counts = np.unique(values, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > self.LIMIT:
            keys, counts = _merged(self.keys, self.counts)
            self.keys, self.counts, self.size = [keys], [counts], len(keys) // 2

    def rows(self, kind: str):
        if self.keys:
            keys, counts = _merged(self.keys, self.counts)
            for i in range(0, len(keys), 100_000):
                part = keys[i:i + 100_000].view(np.int64)
                yield pa.record_batch({"kind": pa.array([kind] * len(part), pa.string()), "key": pa.array(part),
                                       "n": pa.array(counts[i:i + 100_000], pa.int64())})


def _count(batches):
    """Byte grams and words of a task's documents with their counts."""
    grams, words, docs = _Counter(), _Counter(), 0
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            grams.add(_grams(_framed(data, offsets)[0]))
            data = LOWER[data]
            starts, ends, _ = word_bounds(data, offsets, NOT_BLANK)
            words.add(word_hashes(data, starts, ends))
            docs += len(offsets) - 1
    yield from grams.rows("gram")
    yield from words.rows("word")
    yield pa.record_batch({"kind": ["end"], "key": pa.array([0]), "n": pa.array([docs])})


class ContextTrie:
    """Probabilities of each next byte after every common context."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels``: for each context length the grams and their counts."""
        self.log = None
        if not len(levels[ORDER][0]):
            return
        seen = np.unique(levels[0][0] & 0xFF)
        self.symbol = np.full(256, len(seen) + 1, np.int32)  # the last column stands for any unseen byte
        self.symbol[np.append(seen, _START)] = np.arange(len(seen) + 1)
        width, unseen = len(seen) + 2, 255 - len(seen)
        contexts = [np.unique(grams >> 8) for grams, _ in levels]
        self.step = []
        tail, count = np.full((1, width), 1 / max(unseen, 1), np.float32), None  # below the root: unseen bytes alike
        for k, (grams, counts) in enumerate(levels):
            own = contexts[k]
            shorter_count, count = count, np.zeros((len(own), width), np.float32)
            count[np.searchsorted(own, grams >> 8), self.symbol[grams & 0xFF]] = counts
            if k:
                shorter = contexts[k - 1]
                parent = np.searchsorted(shorter, own & ((1 << 8 * (k - 1)) - 1))
                shorter_tail, tail = tail, np.empty((len(own), width), np.float32)
                # From a context one shorter that ends one byte earlier, and a byte, to the context itself.
                step = np.zeros((len(shorter), width), np.int32)
                at = np.searchsorted(shorter, own >> 8)
                ok = shorter[np.minimum(at, len(shorter) - 1)] == own >> 8
                step[at[ok], self.symbol[own & 0xFF][ok]] = np.flatnonzero(ok) + 1
                self.step.append(step)
            if k == ORDER:
                self.log = np.empty((len(own), width), np.float32)
            for i in range(0, len(own), 4096):  # few contexts at a time, to save memory
                part = slice(i, i + 4096)
                if k:
                    below = shorter_count[parent[part]]
                    tail[part] = self._blend(np.where(count[part] == 0, below, 0), shorter_tail[parent[part]])
                if k == ORDER:
                    self.log[part] = np.log10(np.maximum(self._blend(count[part], tail[part]), 1e-30))

    @staticmethod
    def _blend(count: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Shares of counted bytes; the others share the escape as ``shorter``
        has it. As many escapes are expected as there are kinds of bytes."""
        kinds, total = (count > 0).sum(1, keepdims=True), count.sum(1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        return np.where(count > 0, count / whole, np.where(kinds > 0, kinds / whole, 1.0) * shorter)

    def score(self, framed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each place from ``ORDER`` on, given what is
        before, and the places whose context is rarer; these have 0."""
        if self.log is None:
            return np.zeros(len(framed) - ORDER, np.float32), np.arange(len(framed) - ORDER)
        symbol = self.symbol[framed].astype(np.int64)
        context = np.zeros(len(framed), np.int64)  # context of length k that ends before a place; -1: rarer
        for step in self.step:
            longer = np.full(len(framed), -1, np.int64)
            before = context[:-1]
            longer[1:] = np.where(before >= 0, step[before, symbol[:-1]] - 1, -1)
            context = longer
        context = context[ORDER:]
        log = self.log[np.maximum(context, 0), symbol[ORDER:]]
        log[context < 0] = 0
        return log, np.flatnonzero(context < 0)


def _shortened(grams: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of grams with only the last ``k`` bytes of their context."""
    return _merged([grams & ((1 << 8 * (k + 1)) - 1)], [counts])


class ContextCounts:
    """Counts of all contexts that end alike, and of all short contexts."""

    def __init__(self, short: tuple[np.ndarray, np.ndarray], grams: np.ndarray, counts: np.ndarray):
        """``short``: all grams with contexts shorter than ``DEALT_BY``."""
        levels = [_shortened(*short, k) for k in range(DEALT_BY)]
        levels += [_shortened(grams, counts, k) for k in range(DEALT_BY, ORDER + 1)]
        self.levels, self.unseen = [], max(255 - len(levels[0][0]), 1)
        for k, (grams, counts) in enumerate(levels):
            contexts, first = np.unique(grams >> 8, return_index=True)
            total = np.add.reduceat(counts, first) if len(first) else counts
            kinds = np.diff(np.append(first, len(grams)))
            excluded = np.zeros(len(first), np.int64)  # what the next shorter context counted of the same bytes
            if k and len(first):
                shorter, times = levels[k - 1]
                excluded = np.add.reduceat(times[np.searchsorted(shorter, grams & ((1 << 8 * k) - 1))], first)
            self.levels.append((grams, counts, contexts, total, kinds, excluded))

    @staticmethod
    def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(among):
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        place = np.minimum(np.searchsorted(among, values), len(among) - 1)
        return place, among[place] == values

    def score(self, asked: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after its context."""
        log = np.zeros(len(asked))
        left = np.arange(len(asked))  # not yet found after a longer context
        known, known_kinds = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
        for k in range(ORDER, -1, -1):
            grams, counts, contexts, total, kinds, excluded = self.levels[k]
            gram = asked[left] & ((1 << 8 * (k + 1)) - 1)
            at, seen = self._find(gram >> 8, contexts)
            place, found = self._find(gram, grams)
            if not seen.any():
                continue
            new = kinds[at] - known_kinds
            share = np.where(found, counts[place], new) / np.maximum(total[at] - known + new, 1)
            log[left] += np.log10(np.where(seen & (found | (new > 0)), share, 1.0))
            known, known_kinds = np.where(seen, excluded[at], 0)[~found], np.where(seen, kinds[at], 0)[~found]
            left = left[~found]
        log[left] -= np.log10(self.unseen)
        return log


_SPREAD = 0x9E3779  # odd, so that no two endings become the same


def _dealt(grams: np.ndarray) -> np.ndarray:
    """Grams numbered anew, so that those whose contexts end alike are
    neighbours and the endings are spread evenly."""
    return ((grams >> 8 & 0xFFFFFF) * _SPREAD & 0xFFFFFF) << 24 | grams >> 32 << 8 | grams & 0xFF


def _group_of(key: str, groups: int):
    """The group of a column of grams, as ``_Questions`` has it."""
    ending = F.shiftright(key, 8).bitwiseAND(F.lit(0xFFFFFF))
    return F.shiftright((ending * F.lit(_SPREAD)).bitwiseAND(F.lit(0xFFFFFF)) * F.lit(groups), 24).cast("int")


class _Questions:
    """Bytes after rarer contexts with their rows, packed for each group."""

    LIMIT = 4_000_000
    COLUMNS = {"group": pa.int32(), "first_row": pa.int64(), "grams": pa.binary(), "times": pa.binary(), "rows": pa.binary()}

    def __init__(self, groups: int, row: int):
        self.groups, self.row = groups, row
        self.grams, self.rows, self.size = [], [], 0

    def add(self, framed: np.ndarray, begin: np.ndarray, places: np.ndarray, row: int) -> None:
        """``places`` in documents that begin at ``begin``, the first of which is ``row``."""
        places = places[framed[places + ORDER] != _START]
        gram = np.zeros(len(places), np.int64)
        for i in range(ORDER + 1):
            gram = gram << 8 | framed[places + i]
        self.grams.append(gram)
        self.rows.append((np.searchsorted(begin, places, "right") - 1 + row - self.row).astype(np.int32))
        self.size += len(places)

    def packed(self, next_row: int) -> dict[str, pa.Array]:
        """All that was added, a line for each group."""
        grams, rows = np.concatenate(self.grams), np.concatenate(self.rows)
        order = np.argsort(_dealt(grams), kind="stable")
        grams, rows = grams[order], rows[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams, first = grams[first], np.append(first, len(rows))
        times = np.diff(first).astype(np.int32)
        group = (_dealt(grams) >> 24) * self.groups >> 24
        start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        parts = list(zip(start, np.append(start[1:], len(group))))
        lines = (group[start], np.full(len(start), self.row), [grams[a:b].tobytes() for a, b in parts],
                 [times[a:b].tobytes() for a, b in parts], [rows[first[a]:first[b]].tobytes() for a, b in parts])
        self.grams, self.rows, self.size, self.row = [], [], 0, next_row
        return {name: pa.array(line, kind) for (name, kind), line in zip(self.COLUMNS.items(), lines)}


def _answers(short):
    """Sums up the log probabilities of a group's questions for each row;
    ``short`` is the broadcast of all grams with short contexts."""
    def answer(questions: pa.Table, counts: pa.Table) -> pa.Table:
        model = ContextCounts(short.value, counts.column("key").to_numpy(), counts.column("n").to_numpy())
        rows, logs = [np.zeros(0, np.int64)], [np.zeros(0)]
        for line in questions.select(["first_row", "grams", "times", "rows"]).to_batches(max_chunksize=1):
            first_row, grams, times, places = (column[0].as_py() for column in line.columns)
            places = np.frombuffer(places, np.int32)
            log = np.repeat(model.score(np.frombuffer(grams, np.int64)), np.frombuffer(times, np.int32))
            some = np.flatnonzero(np.bincount(places))
            rows.append(first_row + some)
            logs.append(np.bincount(places, log)[some])
        return pa.table({"row": np.concatenate(rows), "log": np.concatenate(logs)})
    return answer


def _common_contexts(grams: DataFrame, total: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grams of each context length whose context is common enough."""
    levels = None
    for k in range(ORDER + 1):
        key = F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1))
        level = (grams.groupBy(key.alias("key")).agg(F.sum("n").alias("n"))
                 .withColumn("seen", F.sum("n").over(Window.partitionBy(F.shiftright("key", 8))))  # 256 rows at most
                 .where(F.col("seen") >= max(1, total * COMMON_CONTEXT_SHARE)).select(F.lit(k).alias("k"), "key", "n"))
        levels = level if levels is None else levels.unionByName(level)
    got = levels.toArrow()
    k, key, n = (got.column(c).to_numpy() for c in ("k", "key", "n"))
    result = []
    for i in range(ORDER + 1):
        order = np.flatnonzero(k == i)[np.argsort(key[k == i])]
        result.append((key[order], n[order]))
    return result


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every whole text with models learned from ``training``.

    Returns per input row ``doc_id``, ``n_tokens`` (words between blanks and
    one end), ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability by the word model, ASCII capitals made
    small) and ``score`` (log10 probability of the text by the context model).
    Null texts count as empty; repeated rows are scored alike; other columns
    are ignored. Without training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = write_out(training.select("text").mapInArrow(_count, "kind string, key bigint, n bigint")
                       .groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    sizes = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    size = lambda kind, column: sizes[kind][column] if kind in sizes else 0
    ends = size("end", "n")
    tokens, distinct = size("word", "n") + ends, size("word", "kinds") + (ends > 0)
    grams = counts.where("kind = 'gram'").select("key", "n")
    trie = ContextTrie(_common_contexts(grams, size("gram", "n")))
    short = (grams.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * DEALT_BY) - 1)).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    short = spark.sparkContext.broadcast(tuple(short.column(c).to_numpy() for c in ("key", "n")))
    groups = max(LEAST_GROUPS, size("gram", "n") // GROUP_BYTES)
    words = counts.where("kind = 'word'").select("key", "n")
    limit = max(1, tokens * COMMON_WORD_SHARE)
    common = words.where(F.col("n") >= limit).toArrow()
    hashes = common.column("key").to_numpy().view(np.uint64)
    times = common.column("n").to_numpy()[np.argsort(hashes)]
    shared = spark.sparkContext.broadcast((trie, Vocabulary(hashes), np.log10(times + 1.0)))
    end_log, out_of = float(np.log10(ends + 1.0)), float(np.log10(tokens + distinct + 1.0))

    def score(batches):
        trie, vocabulary, logs = shared.value
        row = TaskContext.get().partitionId() << 33
        questions = _Questions(groups, row)
        for batch in batches:
            columns = {"row": pa.int64(), "doc_id": batch.schema.field("doc_id").type, "n_tokens": pa.int64(), "n_common": pa.int64(),
                       "common": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.int64())} | _Questions.COLUMNS
            lines = lambda n, **got: pa.record_batch({c: got[c] if c in got else pa.nulls(n, kind) for c, kind in columns.items()})
            for first, last, data, offsets in text_blocks(batch.column("text")):
                framed, begin = _framed(data, offsets)
                log, places = trie.score(framed)
                log = np.concatenate([[0.0], np.cumsum(log, dtype=np.float64)])
                questions.add(framed, begin, places, row)
                low = LOWER[data]
                starts, ends_, first_word = word_bounds(low, offsets, NOT_BLANK)
                found = word_hashes(low, starts, ends_)
                place = vocabulary.places(found)
                known = place >= 0
                base = np.zeros(len(found) + 1)
                if len(vocabulary):
                    base[1:] = np.cumsum(np.where(known, logs[np.maximum(place, 0)], 0))
                rare = np.flatnonzero(~known)
                yield lines(
                    last - first,
                    row=pa.array(np.arange(row, row + last - first)),
                    doc_id=batch.column("doc_id")[first:last],
                    n_tokens=pa.array(np.diff(first_word) + 1),
                    n_common=pa.array(np.diff(np.concatenate([[0], np.cumsum(known)])[first_word]) + (ends > 0)),
                    common=pa.array(np.diff(base[first_word]) + end_log),
                    score=pa.array(log[begin[1:] - ORDER] - log[begin[:-1]]),
                    rare=pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first_word), pa.int32()),
                                                  pa.array(found[rare].view(np.int64))),
                )
                row += last - first
                if questions.size > questions.LIMIT:
                    packed = questions.packed(row)
                    yield lines(len(packed["group"]), **packed)
        if questions.size:
            packed = questions.packed(row)
            yield lines(len(packed["group"]), **packed)

    kind = docs.schema["doc_id"].dataType.simpleString()
    written = write_out(docs.select("doc_id", "text").mapInArrow(
        score, f"row bigint, doc_id {kind}, n_tokens bigint, n_common bigint, common double, score double, rare array<bigint>, "
               "group int, first_row bigint, grams binary, times binary, rows binary"), "scored-texts")
    scored = written.where("row is not null").select("row", "doc_id", "n_tokens", "n_common", "common", "score", "rare")
    rare_words = (scored.select("row", F.explode("rare").alias("key")).join(words.where(F.col("n") < limit), "key")
                  .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log")))
    questions = written.where("group is not null").select("group", "first_row", "grams", "times", "rows")
    rare_contexts = (questions.groupBy("group").cogroup(grams.withColumn("group", _group_of("key", groups)).groupBy("group"))
                     .applyInArrow(_answers(short), "row bigint, log double").groupBy("row").agg(F.sum("log").alias("log")))
    total = F.col("common") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * F.lit(out_of)
    return scored.drop("rare").join(rare_words, "row", "left").join(rare_contexts, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), total.alias("base_score"),
        (F.col("score") + F.coalesce("log", F.lit(0.0))).alias("score"))
