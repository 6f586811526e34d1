"""Toxicity scores by weak supervision.

Many simple voters look at a text: small lexicons, learned from labelled
documents, and patterns of writing. A generative model estimates from the
votes on the whole corpus how accurate each voter is and how strongly voters
agree beyond that. Its posterior labels train a linear classifier on words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.bytewise import ALPHANUMERIC, LOWER, Vocabulary, stem_hashes, text_blocks, word_bounds
from arbor.llm.learning import fit_logistic, sample_per_class, sigmoid
from arbor.runtime import ship_package

#: Labelled documents of each class that lexicons and classifier learn from.
SAMPLE_PER_CLASS = 3000
LEXICONS, LEXICON_WORDS = 12, 8
CLASSIFIER_WORDS = 512
STEM_BYTES = (4, 5, 7)
VOTERS = LEXICONS + 4


def _patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Votes of the writing patterns: shouting, exclamations, masked words and runs of one sign."""
    def share(mask):
        total = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(total[offsets])

    letters = np.maximum(share((LOWER[data] >= 97) & (LOWER[data] <= 122)), 1)
    size = np.maximum(np.diff(offsets), 1)
    signs = ~ALPHANUMERIC[data] & (data > 32)
    run = np.append(signs[1:] & (data[1:] == data[:-1]), False)[:len(data)]
    run[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # not with the next text
    return np.stack([share((data >= 65) & (data <= 90)) / letters > 0.5, share(data == 33) / size > 0.02,
                     share(data == 42) / size > 0.01, share(run) / size > 0.02], 1)


def _distinct_words(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary | None = None):
    """Distinct (document, word) pairs; words as hashes or as vocabulary
    places. The first letters of longer words count as words too, since
    abusive words come with many endings."""
    low = LOWER[data]
    starts, ends, first_word = word_bounds(low, offsets, ALPHANUMERIC)
    word, number = stem_hashes(low, starts, ends, STEM_BYTES)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))[number]
    if vocabulary is not None:
        place = vocabulary.places(word)
        pair = np.unique(doc[place >= 0] * max(len(vocabulary), 1) + place[place >= 0])
        return pair // max(len(vocabulary), 1), pair % max(len(vocabulary), 1)
    order = np.lexsort((word, doc))
    doc, word = doc[order], word[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (word[1:] != word[:-1]))[:len(doc)]
    return doc[new], word[new]


class LabelModel:
    """Accuracies and correlations of voters, learned without most labels."""

    def __init__(self, votes: np.ndarray, counts: np.ndarray, known: np.ndarray, labels: np.ndarray):
        """``votes`` are distinct vote patterns (0 or 1 per voter) with their
        ``counts`` in the corpus; ``known`` votes have ``labels``, which keep
        the two classes in place and weigh as much as all other votes."""
        anchor = counts.sum() / max(len(labels), 1)
        self.prior = (labels.sum() + 1) / (len(labels) + 2)
        rates = self._rates(known, labels.astype(float), np.ones(len(labels)))
        weight = np.ones(votes.shape[1])
        for _ in range(30):
            self._set(rates, weight)
            posterior = self.posterior(votes)
            rates = self._rates(np.vstack([votes, known]), np.append(posterior, labels),
                                np.append(counts, np.full(len(labels), anchor)))
            weight = self._independence(votes, counts, posterior)
        self._set(rates, weight)

    @staticmethod
    def _rates(votes, toxic, counts):
        return np.stack([((counts * part) @ votes + 0.1) / ((counts * part).sum() + 1) for part in (1 - toxic, toxic)])

    @staticmethod
    def _independence(votes, counts, posterior):
        """A voter counts less the more it repeats another one within a class."""
        shared = np.zeros((votes.shape[1],) * 2)
        for part in (counts * (1 - posterior), counts * posterior):
            mean = part @ votes / max(part.sum(), 1e-9)
            centred = votes - mean
            covariance = (centred * part[:, None]).T @ centred / max(part.sum(), 1e-9)
            spread = np.sqrt(np.maximum(np.diag(covariance), 1e-6))
            shared += np.maximum(covariance / spread / spread[:, None], 0) / 2
        np.fill_diagonal(shared, 0)
        return 1 / (1 + shared.max(1))

    def _set(self, rates, weight):
        clean, toxic = np.clip(rates, 1e-4, 1 - 1e-4)
        self.present = weight * np.log(toxic / clean)
        self.absent = weight * np.log((1 - toxic) / (1 - clean))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return sigmoid(np.log(self.prior / (1 - self.prior)) + votes @ self.present + (1 - votes) @ self.absent)


def _describe(batches):
    for batch in batches:
        for first, last, data, offsets in text_blocks(batch.column("text")):
            doc, word = _distinct_words(data, offsets)
            at = np.searchsorted(doc, np.arange(len(offsets)))
            yield pa.record_batch({"label": batch.column("label")[first:last].cast(pa.int32()),
                                   "patterns": pa.array(_patterns(data, offsets) @ (1 << np.arange(4))),
                                   "words": pa.array([word[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())})


def _bits(numbers: np.ndarray, width: int) -> np.ndarray:
    return (numbers[:, None] >> np.arange(width) & 1).astype(float)


class ToxicityModel:
    """Weights of words and patterns in the final linear classifier."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights  # words, patterns, constant

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        doc, word = _distinct_words(data, offsets, self.vocabulary)
        n = len(self.vocabulary)
        return sigmoid(np.bincount(doc, self.weights[word], len(offsets) - 1)
                       + _patterns(data, offsets) @ self.weights[n:n + 4] + self.weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``docs`` and the ``toxic`` column of ``labels``.

    Lexicons use about ``per_class`` labelled documents of each class; the label
    model uses the votes on all ``docs``; the classifier learns its posterior
    labels from the same documents and about ``per_class`` unlabelled ones. Null
    labels teach nothing. Without labels of both classes, as in empty tables,
    the score is the known share.
    """
    ship_package(docs.sparkSession)
    chosen = sample_per_class(labels.where("toxic is not null").select("doc_id", F.col("toxic").alias("label")), "label", per_class)
    def described(rows):
        got = rows.select("label", "text").mapInArrow(_describe, "label int, patterns bigint, words binary").toArrow()
        return got, [np.frombuffer(w.as_py(), np.uint64) for w in got.column("words")]

    got, words = described(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    label = got.column("label").to_numpy().astype(float)
    if len(set(label)) < 2:
        share = float(label.mean()) if len(label) else 0.0
        return ToxicityModel(Vocabulary(np.zeros(0)), np.array([0.0] * 4 + [np.log((share + 1e-3) / (1 - share + 1e-3))]))
    distinct, place = np.unique(np.concatenate(words), return_inverse=True)
    doc = np.repeat(np.arange(len(words)), [len(w) for w in words])
    toxic, clean = (np.bincount(place, part[doc], len(distinct)) for part in (label, 1 - label))
    ratio = np.log((toxic + 0.5) / (label.sum() + 1)) - np.log((clean + 0.5) / ((1 - label).sum() + 1))
    strength = ratio * np.sqrt(toxic + clean)
    ranked = np.argsort(-strength, kind="stable")
    lexicon = ranked[:LEXICONS * LEXICON_WORDS]
    lexicon = lexicon[(ratio[lexicon] > 2.5) & (toxic[lexicon] >= 3)]
    features = np.unique(np.concatenate([ranked[:CLASSIFIER_WORDS // 2], np.argsort(-np.abs(strength), kind="stable")[:CLASSIFIER_WORDS // 2]]))
    voter_words = Vocabulary(distinct[lexicon])
    voter_of = np.zeros(len(voter_words), int)
    voter_of[voter_words.places(distinct[lexicon])] = np.arange(len(lexicon)) % LEXICONS

    def votes(doc: np.ndarray, word: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        table = np.zeros((len(patterns), VOTERS), bool)
        table[doc, voter_of[word]] = True
        table[:, LEXICONS:] = patterns
        return table

    def vote(batches):
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                table = votes(*_distinct_words(data, offsets, voter_words), _patterns(data, offsets))
                yield pa.record_batch({"votes": pa.array(table @ (1 << np.arange(VOTERS)))})

    seen = docs.select("text").mapInArrow(vote, "votes bigint").groupBy("votes").count().toArrow()  # 65,536 rows at most
    seen_docs = int(seen.column("count").to_numpy().sum())
    patterns = _bits(got.column("patterns").to_numpy(), 4)
    hit = voter_words.places(distinct[place])
    known = votes(doc[hit >= 0], hit[hit >= 0], patterns > 0).astype(float)
    model = LabelModel(_bits(seen.column("votes").to_numpy(), VOTERS), seen.column("count").to_numpy().astype(float), known, label)
    vocabulary = Vocabulary(distinct[features])

    def table(doc: np.ndarray, word: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        column = vocabulary.places(word)
        x = np.zeros((len(patterns), len(vocabulary) + 5))
        x[doc[column >= 0], column[column >= 0]] = 1
        x[:, -5:-1], x[:, -1] = patterns, 1
        return x

    draw = F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1 << 40))
    free = docs.where(draw < int((1 << 40) * min(1.0, per_class / max(seen_docs, 1)))).join(labels.where("toxic is not null"), "doc_id", "left_anti")
    got, own = described(free.select("text", F.lit(None).cast("int").alias("label")))
    own_doc, own_word = np.repeat(np.arange(len(own)), [len(w) for w in own]), np.concatenate([*own, np.zeros(0, np.uint64)])
    own_patterns = _bits(got.column("patterns").to_numpy(), 4)
    hit = voter_words.places(own_word)
    guessed = votes(own_doc[hit >= 0], hit[hit >= 0], own_patterns > 0).astype(float)
    x = np.vstack([table(doc, distinct[place], patterns), table(own_doc, own_word, own_patterns)])
    return ToxicityModel(vocabulary, fit_logistic(x, model.posterior(np.vstack([known, guessed])), penalty=1e-5, rounds=1000))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1) per input row.

    Null and empty texts get the score of a text without any known word.
    Repeated rows are scored alike and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                yield pa.record_batch({"doc_id": batch.column("doc_id")[first:last],
                                       "score": pa.array(shared.value.score(data, offsets), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
