"""Text quality by a vote of the nearest labelled documents.

Documents are described by how signs, letters, capitals and blanks follow one
another. Latent semantic analysis turns these shares into short vectors. The
vectors of a bounded sample of labelled documents go to every task, where
each document is compared with all of them, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.bytewise import NOT_BLANK, pair_shares, text_blocks, word_bounds, word_hashes
from arbor.llm.learning import sample_per_class
from arbor.runtime import ship_package

#: Labelled documents of each class that vote.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 48
NEIGHBOURS = 25
#: Cosines are raised to this power to weight the votes.
SHARPNESS = 8
DOCUMENTS_PER_BLOCK = 256

_CLASSES = np.full(256, 61, np.uint8)  # control characters
_CLASSES[97:123] = np.arange(26)
_CLASSES[65:91] = 26
_CLASSES[48:58] = 27
_CLASSES[[32, 9, 10, 13]] = [28, 29, 30, 30]
_CLASSES[128:] = 62
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES[_SIGNS] = 31 + np.arange(len(_SIGNS)) % 30
_N = 64


def _describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of neighbouring signs; an unused column has the share of words
    that repeat the word before them."""
    shares = pair_shares(data, offsets, _CLASSES, _N)
    starts, ends, first_word = word_bounds(data, offsets, NOT_BLANK)
    word = word_hashes(data, starts, ends)
    again = np.concatenate([[0, 0], np.cumsum(word[1:] == word[:-1])])[:len(word) + 1]
    inside = again[first_word[1:]] - again[np.minimum(first_word[:-1] + 1, first_word[1:])]
    shares[:, -1] = inside / np.maximum(np.diff(first_word), 1)
    return shares


def _shares(batches):
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            for i in range(0, last - first, DOCUMENTS_PER_BLOCK):
                part = offsets[i:i + DOCUMENTS_PER_BLOCK + 1]
                rows = _describe(data[part[0]:part[-1]], part - part[0])
                yield pa.record_batch({"label": batch.column("label")[first + i:first + i + len(rows)].cast(pa.int32()),
                                       "shares": pa.array([r.astype(np.float16).tobytes() for r in rows], pa.binary())})


class QualityModel:
    """Latent vectors of labelled documents and the projection to them."""

    def __init__(self, shares: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.share = float(labels.mean()) if len(labels) else 0.5
        x = np.sqrt(shares)
        self.centre = x.mean(0) if len(x) else np.zeros(_N * _N, np.float32)
        x = x - self.centre
        # Leading right singular vectors by subspace iteration.
        basis = np.random.default_rng(1).normal(size=(x.shape[1], DIMENSIONS)).astype(np.float32)
        for _ in range(8 if len(x) else 0):
            basis = np.linalg.qr(x.T @ (x @ basis))[0]
        self.basis = basis
        self.vectors = self._unit(x @ basis)

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """Labels of the nearest neighbours, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(shares), self.share)
        cosine = self._unit((np.sqrt(shares) - self.centre) @ self.basis) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-3).astype(np.float64) ** SHARPNESS
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn from about ``per_class`` documents of each value of the
    ``quality`` column of ``labels``; null labels and texts teach nothing."""
    ship_package(docs.sparkSession)
    chosen = sample_per_class(labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")), "label", per_class)
    got = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
           .mapInArrow(_shares, "label int, shares binary").toArrow())
    shares = np.array([np.frombuffer(r.as_py(), np.float16) for r in got.column("shares")], np.float32).reshape(-1, _N * _N)
    return QualityModel(shares, got.column("label").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1, higher is
    better) per input row. Null and empty texts are compared as texts without
    any sign. Repeated rows are scored alike; other columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                for i in range(0, last - first, DOCUMENTS_PER_BLOCK):
                    part = offsets[i:i + DOCUMENTS_PER_BLOCK + 1]
                    shares = _describe(data[part[0]:part[-1]], part - part[0])
                    yield pa.record_batch({"doc_id": batch.column("doc_id")[first + i:first + i + len(shares)],
                                           "score": pa.array(shared.value.score(shares), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
