"""Documents that share most of their word shingles, found exactly.

Two sets of shingles are linked if their Jaccard similarity is at least 3/4.
Then at most a seventh of their summed sizes differs. All possible shingles
are therefore dealt to more segments than can differ, the number depending on
the band of sizes: a linked pair has equal shingles in at least one segment
(pigeonhole). Segments are compared by signature. Should that segment be empty
in both, then both sets have no more others than may differ; such sets are
compared by their single shingles as well.

Signatures shared by many sets are costly and say little. A set that has
enough other segments does without them. Sets that have not form families by
their crowded signatures and are compared by what sets them apart from the core
of their family. Candidates are first checked on parity sketches, which never
reject a linked pair, and then on the shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.llm.bytewise import LOWER, NOT_BLANK, mix, span_hashes, text_blocks, text_runs, word_bounds, word_hashes
from arbor.llm.components import connected_components
from arbor.llm.near_families import as_lists, core_differences, far_pairs, links_to_cores
from arbor.llm.scratch import write_out
from arbor.runtime import ship_package

SHINGLE_WORDS = 5
#: Sets that may share a signature before it counts as crowded.
CROWDED = 8
#: Signatures compared in one task, about; they take 100 bytes each.
BUCKET_SIGNATURES = 700_000
#: Numbers of 64 bits that mark the documents whose texts are read again.
MARKS = 1 << 18

_SEED = np.uint64(0xA0761D6478BD642F)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document, sorted, and where each one's begin."""
    data = LOWER[data]
    starts, ends, first_word = word_bounds(data, offsets, NOT_BLANK)
    words = word_hashes(data, starts, ends)
    size = np.diff(first_word)
    count = np.where(size >= SHINGLE_WORDS, size - SHINGLE_WORDS + 1, np.minimum(size, 1))
    doc = np.repeat(np.arange(len(size)), count)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first_word[doc]
    shingle = span_hashes(words, first, np.minimum(first + SHINGLE_WORDS, first_word[doc + 1]))
    order = np.lexsort((shingle, doc))
    shingle, doc = shingle[order], doc[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)]
    return shingle[new], np.searchsorted(doc[new], np.arange(len(size) + 1))


def band_of(size: np.ndarray) -> np.ndarray:
    """Sizes from 2**k up to 2**(k+1) are band k."""
    return np.frexp(np.maximum(size, 1))[1] - 1


def segments_of(band: np.ndarray) -> np.ndarray:
    """Segments for pairs whose smaller set is of a band. Up to a third of the
    band's upper end may differ; the rest is room for empty and crowded ones."""
    top = 2 << band.astype(np.int64)
    return np.where(top <= 64, 4 * top, top)


def _sums(place: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by place, modulo 2**64."""
    low = np.bincount(place, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
    high = np.bincount(place, (values >> np.uint64(32)).astype(np.float64), n)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def set_keys(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal numbers."""
    doc = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    return mix(_sums(doc, mix(shingles ^ _SEED), len(begin) - 1)).view(np.int64)


def _segments(shingles, begin, docs, band):
    """Deal the shingles of some documents to segments: each one's spread bits
    and place, and where each document's segments begin."""
    size = np.diff(begin)[docs]
    slots = segments_of(band)
    base = np.concatenate([[0], np.cumsum(slots)])
    which = np.repeat(np.arange(len(docs)), size)
    token = shingles[np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + begin[docs][which]]
    spread = mix(token)
    place = base[which] + ((spread >> np.uint64(33)).astype(np.int64) % slots[which])
    return spread, place, base


def _segments_used(shingles, begin, docs, band) -> np.ndarray:
    """How many segments of each document are not empty."""
    _, place, base = _segments(shingles, begin, docs, band)
    used = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=int(base[-1])) > 0)])
    return np.diff(used[base])


def _signatures(shingles, begin, docs, band):
    """Signatures of all segments that are not empty, and their documents;
    also of single shingles where no more segments are used than may differ."""
    spread, place, base = _segments(shingles, begin, docs, band)
    total = _sums(place, spread, int(base[-1]))
    used = np.flatnonzero(np.bincount(place, minlength=int(base[-1])))
    owner = np.searchsorted(base, used, "right") - 1
    segment = (used - base[owner] + (band[owner].astype(np.int64) << 40)).astype(np.uint64)
    size = np.diff(begin)[docs]
    which = np.repeat(np.arange(len(docs)), size)
    single = np.flatnonzero((3 * np.bincount(owner, minlength=len(docs)) <= size)[which])
    alone = (band[which[single]].astype(np.int64) << 40 | 1 << 39).astype(np.uint64)
    owner = np.concatenate([owner, which[single]])
    return np.concatenate([mix(total[used] + mix(segment)), mix(spread[single] + mix(alone))]), docs[owner], band[owner]


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles dealt to as many bits as there are, or more."""
    bits = max(64, 1 << len(shingles).bit_length())
    count = np.bincount((mix(shingles + _SEED) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(count & 1 == 1).tobytes()


def _describe(batches):
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            shingles, begin = shingle_sets(data, offsets)
            every, band = np.arange(len(offsets) - 1), band_of(np.diff(begin))
            yield pa.record_batch({
                "band_segments": pa.array(_segments_used(shingles, begin, every, band)),
                "lower_segments": pa.array(_segments_used(shingles, begin, every, np.maximum(band - 1, 0))),
                "doc_id": batch.column("doc_id")[first:last], "node": pa.array(set_keys(shingles, begin)),
                "n_shingles": pa.array(np.diff(begin)),
                "sketch": pa.array([_sketch(shingles[a:b]) for a, b in zip(begin[:-1], begin[1:])], pa.binary())})


def _deal(buckets: int):
    """Signatures of all documents, packed by bucket."""
    def deal(batches):
        for batch in text_runs(batches):
            parts = []
            for _, _, data, offsets in text_blocks(batch.column("text")):
                shingles, begin = shingle_sets(data, offsets)
                size, node = np.diff(begin), set_keys(shingles, begin)
                own = np.flatnonzero(size)
                _, once = np.unique(node[own], return_index=True)
                own = own[once]
                band = band_of(size[own])
                lower = (3 * size[own] + 3) // 4 < (1 << band)  # a smaller partner may be of the band below
                docs, bands = np.concatenate([own, own[lower]]), np.concatenate([band, band[lower] - 1])
                signature, doc, band = _signatures(shingles, begin, docs, bands)
                parts.append((signature, node[doc], size[doc] * 64 + band))
            signature, node, info = (np.concatenate(p) for p in zip(*parts))
            bucket = ((signature >> np.uint64(34)) % np.uint64(buckets)).astype(np.uint16 if buckets < 65536 else np.int64)
            order = np.argsort(bucket, kind="stable")
            edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(edge)):
                rows = order[edge[b]:edge[b + 1]]
                nodes, at, which = np.unique(node[rows] ^ info[rows], return_index=True, return_inverse=True)
                yield pa.record_batch({"bucket": [int(b)], "signatures": [signature[rows].astype(np.uint32).tobytes()],
                                       "which": [which.astype(np.uint32).tobytes()],
                                       "nodes": [node[rows][at].tobytes()], "info": [info[rows][at].tobytes()]})
    return deal


def _compare(table: pa.Table) -> pa.Table:
    """Candidate pairs of one bucket, and the members of crowded signatures."""
    read = lambda name, kind: [np.frombuffer(v.as_py(), kind) for v in table.column(name)]
    nodes, base = read("nodes", np.int64), 0
    which = []
    for part, own in zip(read("which", np.uint32), nodes):
        which.append(part.astype(np.int64) + base)
        base += len(own)
    signature, which = np.concatenate(read("signatures", np.uint32)), np.concatenate(which)
    nodes, info = np.concatenate(nodes), np.concatenate(read("info", np.int64))
    order = np.argsort(signature, kind="stable")
    same = signature[order][1:] == signature[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]  # signatures that occur more than once
    signature, node, info = signature[order], nodes[which[order]], info[which[order]]
    order = np.lexsort((node, info & 63, signature))
    signature, node, info = signature[order], node[order], info[order]
    group = (signature.astype(np.int64) << 6) | (info & 63)
    new = np.append(True, (group[1:] != group[:-1]) | (node[1:] != node[:-1]))[:len(group)]
    group, node, size = group[new], node[new], info[new] >> 6
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    count = np.diff(np.append(first, len(group)))
    member = np.repeat(np.arange(len(first)), count)
    left, right = [], []
    for step in range(1, CROWDED):  # all pairs of small groups
        at = np.flatnonzero((np.arange(len(group)) - first[member] >= step) & (count[member] <= CROWDED))
        left.append(at - step)
        right.append(at)
    crowded = np.flatnonzero(count[member] > CROWDED)
    for position in (first, first + count // 2, first + count - 1):  # of large ones, pairs with three members
        left.append(crowded)
        right.append(position[member[crowded]])
    left, right = np.concatenate(left), np.concatenate(right)
    small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
    fits = (4 * small >= 3 * large) & (left != right)
    pair = np.unique(np.sort(np.stack([node[left[fits]], node[right[fits]]], 1), axis=1), axis=0)
    bucket = table.column("bucket")[0].as_py()
    none = pa.nulls(len(crowded), pa.int64())
    return pa.table({"a": pa.concat_arrays([pa.array(pair[:, 0]), pa.array(node[crowded])]),
                     "b": pa.concat_arrays([pa.array(pair[:, 1]), none]),
                     "signature": pa.concat_arrays([pa.nulls(len(pair), pa.int64()), pa.array(group[crowded] * 65536 + bucket % 65536)]),
                     "band": pa.concat_arrays([pa.nulls(len(pair), pa.int64()), pa.array(group[crowded] & 63)]),
                     "frequency": pa.concat_arrays([pa.nulls(len(pair), pa.int64()), pa.array(count[member[crowded]])])})


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    while len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _maybe_linked(batches):
    """Pairs whose sketches differ in no more bits than shingles may differ."""
    for batch in batches:
        keep = []
        columns = [batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "n_a", "n_b")]
        for sa, sb, na, nb in zip(*columns):
            a, b = np.frombuffer(sa, np.uint8), np.frombuffer(sb, np.uint8)
            size = min(len(a), len(b))
            keep.append(int(np.bitwise_count(_fold(a, size) ^ _fold(b, size)).sum()) * 7 <= na + nb)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(batches):
    """Pairs whose sets share at least three quarters of their union."""
    for batch in batches:
        keep = []
        for i in range(0, len(batch), 64):
            part = batch.slice(i, 64)
            sets = []
            for name in ("text_a", "text_b"):
                own = []
                for _, _, data, offsets in text_blocks(part.column(name)):
                    shingles, begin = shingle_sets(data, offsets)
                    own += [shingles[a:b] for a, b in zip(begin[:-1], begin[1:])]
                sets.append(own)
            for a, b in zip(*sets):
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= 75 * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``texts`` with a ``doc_id`` of ``wanted``, and few others.

    Each wanted id marks one of a fixed number of bits, so that the marks stay
    small enough for every task however many documents there are."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("place")
    bit = F.shiftrightunsigned(F.xxhash64("doc_id"), 58).cast("int").alias("bit")
    marks = wanted.select(place, bit).groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return texts.select("doc_id", "text", place, bit).join(F.broadcast(marks), "place").where(F.getbit("marks", "bit") == 1).select("doc_id", "text")


def _texts_of(nodes: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, text`` of the given sets, without dealing out all texts for the join."""
    wanted = write_out(sets.join(nodes, "node").select("doc_id", "node"), "wanted-sets")
    return _marked(texts, wanted).join(wanted, "doc_id").select("node", "text")


def _check(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The linked ones among candidate pairs of sets."""
    near = pairs
    for end in ("a", "b"):
        near = near.join(sets.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"),
                                     F.col("sketch").alias(f"sketch_{end}")), end)
    near = write_out(near.mapInArrow(_maybe_linked, "a bigint, b bigint"), "near-pairs")
    wanted = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
    own = write_out(_texts_of(wanted, sets, texts), "near-texts")
    full = near
    for end in ("a", "b"):
        full = full.join(own.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
    return write_out(full.mapInArrow(_linked, "a bigint, b bigint"), "linked-pairs")


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents linked through chains of near copies.

    Words stand between blanks, without regard to ASCII capitals; shingles
    are 5 words, or all words of a shorter text. Returns per input row
    ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest ``doc_id`` reachable by links. Null texts and texts without words
    are linked with nothing; equal texts are always linked. ``doc_id`` must be
    unique; other columns are ignored; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    described = write_out(texts.mapInArrow(_describe, f"band_segments bigint, lower_segments bigint, doc_id {kind}, node bigint, n_shingles bigint, sketch binary"), "shingle-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(8, int(total * 0.8 / BUCKET_SIGNATURES))
    sets = write_out(described.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"),
        F.first("band_segments").alias("band_segments"), F.first("lower_segments").alias("lower_segments")), "distinct-sets")

    packed = texts.mapInArrow(_deal(buckets), "bucket bigint, signatures binary, which binary, nodes binary, info binary")
    found = write_out(packed.groupBy("bucket").applyInArrow(_compare, "a bigint, b bigint, signature bigint, band bigint, frequency bigint"), "candidates")
    links = _check(found.where("b is not null").select("a", "b").distinct(), sets, texts)
    merged = [connected_components(links)]

    crowded = found.where("b is null").select(F.col("a").alias("node"), "signature", "band", "frequency")
    differences = _family_differences(crowded, sets, texts, merged)
    merged.append(connected_components(_between(links_to_cores(differences), merged)))
    far = write_out(far_pairs(_labelled(differences, merged)), "far-pairs")
    if not far.isEmpty():
        merged.append(connected_components(_between(_check(far, sets, texts), merged)))

    grouped = _labelled(described.select("doc_id", "n_shingles", "node"), merged)
    grouped = write_out(grouped, "labelled-documents")
    smallest = write_out(grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "components")
    return (grouped.where("n_shingles > 0").join(smallest, "component").select("doc_id", "n_shingles", "component_id")
            .unionByName(grouped.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def _labelled(rows: DataFrame, merged: list[DataFrame], node: str = "node", component: str = "component") -> DataFrame:
    """Add each node's component; every table of ``merged`` joins some
    components of the one before, and nodes that it lacks stay as they are."""
    rows = rows.withColumn(component, F.col(node))
    for table in merged:
        rows = (rows.join(table.select(F.col("node").alias(component), F.col("component").alias("joined")), component, "left")
                .withColumn(component, F.coalesce("joined", component)).drop("joined"))
    return rows


def _between(links: DataFrame, merged: list[DataFrame]) -> DataFrame:
    """Links between nodes as links between their components."""
    links = _labelled(_labelled(links, merged, "a", "one"), merged, "b", "two")
    return links.select(F.col("one").alias("a"), F.col("two").alias("b"))


def _shingle_lists(batches):
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            yield pa.record_batch({"node": batch.column("node")[first:last], "shingles": as_lists(*shingle_sets(data, offsets))})


def _family_differences(crowded: DataFrame, sets: DataFrame, texts: DataFrame, merged: list[DataFrame]) -> DataFrame:
    """Families of sets that only crowded signatures can link.

    A set with more other segments than may differ has met all its partners
    there, so both sets of a missing pair lack them. All segments in which
    such a pair agrees are crowded, and these are many: it is enough to look
    at each set's least frequent ones, as many as can miss all of them and one.
    The core of a signature is its set with the most crowded segments.
    """
    segments = F.when(F.col("band") == F.floor(F.log2("n_shingles") + 1e-9), F.col("band_segments")).otherwise(F.col("lower_segments"))
    number = write_out(crowded.groupBy("node", "band").agg(F.count("*").alias("n_crowded")), "crowded-sets")
    lacking = _labelled(number.join(sets.select("node", "n_shingles", "band_segments", "lower_segments"), "node")
                        .withColumn("wanted", F.col("n_crowded") - segments + F.floor(F.col("n_shingles") / 3) + 1).where("wanted > 0")
                        .select("node", "band", "wanted"), merged)
    rank = F.row_number().over(Window.partitionBy("node", "band").orderBy("frequency", "signature"))
    members = (crowded.join(lacking, ["node", "band"])
               .withColumn("rank", rank).where("rank <= wanted").select("signature", "node", "component"))
    members = write_out(members, "crowded-members")
    split = write_out(members.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                      .where("low < high").select("signature"), "crowded-signatures")
    order = F.shiftleft("n_crowded", 40) + F.col("node").bitwiseAND((1 << 40) - 1)
    cores = crowded.join(split, "signature").join(number, ["node", "band"]).groupBy("signature").agg(F.max_by("node", order).alias("core"))
    families = write_out(members.join(cores, "signature").select("core", "node").distinct(), "families")
    wanted = families.select("node").union(families.select("core")).distinct()
    own = write_out(_texts_of(wanted, sets, texts).mapInArrow(_shingle_lists, "node bigint, shingles array<bigint>"), "family-sets")
    return write_out(core_differences(families, own), "family-differences")
