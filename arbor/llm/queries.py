"""The corpus operators applied to a folder of tables.

Every function reads the whole tables ``documents`` and, where needed,
``labels`` or ``benchmark``, and reduces an operator's output to numbers and
digests that are easy to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.benchmark_overlap import find_benchmark_passages
from arbor.llm.compression_model import score_texts
from arbor.llm.exact_copies import exact_copies
from arbor.llm.language import fit_languages, identify_languages
from arbor.llm.learning import fold
from arbor.llm.main_text import extract_main_text
from arbor.llm.near_copies import near_copies
from arbor.llm.packing import pack_documents
from arbor.llm.personal_data import KINDS, find_personal_data
from arbor.llm.quality import fit_quality, score_quality
from arbor.llm.repeated_passages import remove_repeated_passages
from arbor.llm.token_alignment import align_tokens
from arbor.llm.toxicity import fit_toxicity, score_toxicity
from arbor.sources.warehouse import read_table


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: counts of plain items by kind, a digest of
    their spans, and all spans including disguised ones."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("plain"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document because their passage is repeated."""
    return (remove_repeated_passages(read_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens; the tokenizer is read from the
    folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the one that stays."""
    return exact_copies(read_table(spark, sf_dir, "documents"), digest_all=True)


def _scored(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= limit).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return _scored(score_toxicity(docs, fit_toxicity(docs.where(fold(5) != 0), labels.where(fold(5) != 0))), 0.5)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out."""
    docs = read_table(spark, sf_dir, "documents")
    return (identify_languages(docs, fit_languages(docs.where(fold(4) != 2)))
            .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return _scored(score_quality(docs, fit_quality(docs.where(fold(5) != 0), labels.where(fold(5) != 0))), 0.3)


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that belong to passages of the benchmark."""
    found = find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out."""
    docs = read_table(spark, sf_dir, "documents")
    return (score_texts(docs, docs.where(fold(7) != 2))
            .select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 3/4 or more."""
    return near_copies(read_table(spark, sf_dir, "documents"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level BPE and a SentencePiece model cut each document; both
    are read from the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.withColumn("groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")).drop("groups")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
