"""Language identification in two steps: family, then language.

Documents are described by the shares of neighbouring letter pairs. Linear
support vector machines first tell language families apart (one against the
rest); within a family one machine per pair of languages votes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.bytewise import LOWER, pair_shares, text_blocks
from arbor.llm.learning import fit_svm, sample_per_class, sigmoid
from arbor.runtime import ship_package

#: Documents per language that the machines learn from.
SAMPLE_PER_LANGUAGE = 800
#: Language codes by family; a code that is not listed belongs to the family "other".
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk",
    "semitic": "ar he mt am",
    "indic": "hi bn mr ne pa gu ur",
    "east asian": "zh ja ko",
}
UNKNOWN = "und"

_CLASSES = np.zeros(256, np.uint8)  # 0: whatever is no letter
_CLASSES[97:123] = np.arange(1, 27)
_CLASSES[65:91] = np.arange(1, 27)
_CLASSES[128:192] = 27 + np.arange(64) % 32
_CLASSES[192:] = 59 + np.arange(64) % 5
_N = 64


def family_of(language: str) -> str:
    code = language.lower().split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), "other")


def _profiles(batches):
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            shares = pair_shares(data, offsets, _CLASSES, _N)
            yield pa.record_batch({"label": batch.column("label")[first:last],
                                   "profile": pa.array([row.tobytes() for row in shares], pa.binary())})


class LanguageModel:
    """Machines for families and for pairs of languages within each family."""

    def __init__(self, profiles: np.ndarray, labels: np.ndarray):
        self.languages = sorted(set(labels))
        self.families = sorted({family_of(x) for x in self.languages})
        self.scale = (1 / (profiles.std(0) + 1e-3)).astype(np.float32) if len(profiles) else np.ones(_N * _N)
        self.center = profiles.mean(0) if len(profiles) else np.zeros(_N * _N)
        x = self._scaled(profiles)
        family = np.array([family_of(v) for v in labels])
        self.family_weights = np.array([fit_svm(x, family == f) for f in self.families]).T if len(self.families) > 1 else None
        self.pairs = {}
        for a, b in combinations(self.languages, 2):
            if family_of(a) == family_of(b):
                own = (labels == a) | (labels == b)
                self.pairs[a, b] = fit_svm(x[own], labels[own] == a)

    def _scaled(self, profiles: np.ndarray) -> np.ndarray:
        scaled = (profiles - self.center) * self.scale / _N
        return np.hstack([scaled, np.ones((len(profiles), 1), np.float32)])

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence (0 to 1) per profile."""
        n = len(profiles)
        if not self.languages:
            return np.full(n, UNKNOWN, object), np.zeros(n)
        x = self._scaled(profiles)
        family, sure = np.zeros(n, int), np.ones(n)
        if self.family_weights is not None:
            margins = x @ self.family_weights
            family = margins.argmax(1)
            sure = sigmoid(3 * margins.max(1))
        votes = np.zeros((n, len(self.languages)))
        votes[np.array([family_of(v) for v in self.languages])[None, :] != np.array(self.families)[family][:, None]] = -np.inf
        for (a, b), w in self.pairs.items():
            margin = x @ w
            votes[:, self.languages.index(a)] += np.where(margin >= 0, 1, 0) + 1e-3 * np.tanh(margin)
            votes[:, self.languages.index(b)] += np.where(margin < 0, 1, 0) - 1e-3 * np.tanh(margin)
        best = votes.argmax(1)
        for (a, b), w in self.pairs.items():
            ia, ib = self.languages.index(a), self.languages.index(b)
            margin = x @ w
            sure = np.where(best == ia, np.minimum(sure, sigmoid(3 * margin)), sure)
            sure = np.where(best == ib, np.minimum(sure, sigmoid(-3 * margin)), sure)
        return np.array(self.languages, object)[best], sure


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of
    each language; rows where either is null teach nothing."""
    ship_package(labelled.sparkSession)
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").alias("label"))
    got = (sample_per_class(rows, "label", per_language).select("label", "text")
           .mapInArrow(_profiles, "label string, profile binary").toPandas())
    profiles = np.array([np.frombuffer(p, np.float32) for p in got["profile"]]).reshape(-1, _N * _N)
    return LanguageModel(profiles, got["label"].to_numpy(object))


def _has_letter(profiles: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether a text holds a letter; only texts beyond ASCII need a look at each character."""
    table = profiles.reshape(len(profiles), _N, _N)
    seen = table[:, 1:27].any((1, 2)) | table[:, :, 1:27].any((1, 2))
    for i in np.flatnonzero(~seen):
        text = column[int(i)].as_py()
        seen[i] = text is not None and any(c.isalpha() for c in text)
    return seen


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) per input row.
    A text that is null, empty or without any letter gets ``und`` and score
    0. Other columns are not looked at; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                for i in range(0, last - first, 256):  # profiles of few documents at a time
                    part = offsets[i:i + 257]
                    profiles = pair_shares(data[part[0]:part[-1]], part - part[0], _CLASSES, _N)
                    rows = slice(first + i, first + i + len(part) - 1)
                    lang, score = shared.value.predict(profiles)
                    letters = _has_letter(profiles, batch.column("text")[rows])
                    yield pa.record_batch({
                        "doc_id": batch.column("doc_id")[rows],
                        "lang_pred": pa.array(np.where(letters, lang, UNKNOWN), pa.string()),
                        "score": pa.array(np.where(letters, score, 0.0), pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
