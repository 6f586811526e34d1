"""From raw documents to packed training sequences.

``STAGES`` are applied in turn; each reads what the one before it kept. All
but the last return documents with their columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.benchmark_overlap import find_benchmark_passages, remove_spans
from arbor.llm.exact_copies import exact_copies
from arbor.llm.language import UNKNOWN, fit_languages, identify_languages
from arbor.llm.near_copies import near_copies
from arbor.llm.packing import pack_documents
from arbor.llm.scratch import write_out
from arbor.sources.warehouse import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(write_out(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language (no letters at all)."""
    return _without(docs, identify_languages(docs, fit_languages(docs)).where(F.col("lang_pred") == UNKNOWN))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the latest of each group of identical texts."""
    return _without(docs, exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _without(docs, near_copies(docs).where("doc_id <> component_id"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    found = write_out(find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
                      .where("size(spans) > 0").select("doc_id", "spans"), "benchmark-spans")
    clean = remove_spans(docs, found)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
