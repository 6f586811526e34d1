"""Vectorised reading of words from Arrow text columns.

Texts are handled as UTF-8 bytes: the word patterns used here only ever
exclude ASCII characters, so a byte table decides what belongs to a word.
Words are represented by 64-bit hashes. All functions work on whole texts;
``text_blocks`` merely cuts a batch between documents to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
#: Bytes of text whose results are held together in a task.
RUN_BYTES = 12_000_000

#: ASCII capitals to small letters, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words cut at blanks: all but space and tab to carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents of about ``block_bytes``.

    Yields first row, last row (exclusive), the run's bytes and each
    document's offset in them (one more than documents). Nulls are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def text_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column between rows, to about ``RUN_BYTES`` of text."""
    for batch in batches:
        for first, last, _, _ in text_blocks(batch.column("text"), RUN_BYTES):
            yield batch.slice(first, last - first)


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray,
                splits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each document's first word index.
    ``splits`` are places between bytes where a word ends and the next begins."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if splits is not None:
        cut[splits] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``size`` places."""
    return _powers(1 << max(21, int(size).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D) ^ (h >> np.uint64(33))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``codes[start:end]`` for every (non-empty) span."""
    up, down = powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word; equal words get equal hashes in every task."""
    return span_hashes(_BYTE_CODE[data], starts, ends)


def pair_shares(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """Per document the share of each pair of neighbouring byte classes.

    ``classes`` maps bytes to numbers below ``n_classes``; the result has one
    row per document and ``n_classes`` squared columns.
    """
    docs, size = len(offsets) - 1, n_classes * n_classes
    code = classes[data].astype(np.int64)
    pair = code[:-1] * n_classes + code[1:]
    row = np.repeat(np.arange(docs) * size, np.diff(offsets))
    within = np.ones(max(len(data) - 1, 0), bool)
    edges = offsets[1:-1]
    within[edges[(edges > 0) & (edges < len(data))] - 1] = False
    counts = np.bincount((pair + row[:-1])[within], minlength=docs * size) if len(data) > 1 else np.zeros(docs * size)
    counts = counts.reshape(docs, size).astype(np.float32)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the first ``sizes`` bytes of longer ones,
    each with the number of its word. Stems never equal a whole word."""
    which, last = [np.arange(len(starts))], [ends]
    for size in sizes:
        which.append(np.flatnonzero(ends - starts > size))
        last.append(starts[which[-1]] + size)
    word = np.concatenate(which)
    hashes = word_hashes(data, starts[word], np.concatenate(last))
    hashes[len(starts):] ^= np.uint64(0x5555555555555555)
    return hashes, word


class Vocabulary:
    """A set of word hashes that looks up many words at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64))
        bits = max(16, min(24, len(self.hashes).bit_length() + 4))
        self.mask = np.uint64((1 << bits) - 1)
        self.maybe = np.zeros(1 << bits, bool)  # tells most other words apart
        self.maybe[self.hashes & self.mask] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place among the sorted hashes, -1 for unknown words."""
        result = np.full(len(hashes), -1, np.int64)
        some = np.flatnonzero(self.maybe[hashes & self.mask])
        if len(some):
            place = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
            known = self.hashes[place] == hashes[some]
            result[some[known]] = place[known]
        return result


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of given (non-empty) words, as ``word_hashes`` makes them."""
    raw = [np.frombuffer(w.encode(), np.uint8) for w in words]
    ends = np.cumsum([len(r) for r in raw])
    return word_hashes(np.concatenate(raw), ends - [len(r) for r in raw], ends)
