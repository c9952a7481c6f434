"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize documents.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables
``documents`` and ``labels``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size, struct

from rxlattice.llm.labels import is_good_and_non_toxic
from rxlattice.llm.mixing import assign_round_robin_weights, mix_sources
from rxlattice.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from rxlattice.llm.piece_encoding import encode_pieces
from rxlattice.llm.pii import redact_pii
from rxlattice.llm.quality_classifier import classify_quality, fit_quality_classifier
from rxlattice.llm.queries import (
    SITE_LEVELS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    read_piece_model,
)
from rxlattice.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, toxic, null and empty texts using the quality classifier.

    Duplicate rows are all kept or all dropped, and no column is modified.
    """
    packed = docs.select("doc_id", "text", *SITE_LEVELS, struct("*").alias("document"))
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = fit_quality_classifier(packed, labels, SITE_LEVELS, is_good_and_non_toxic())
    return classify_quality(packed, model).filter("kept").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first.

    Duplicate rows collapse to one. Null and empty texts never count as near-duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, preserving all rows and nulls."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight, for up to three epochs. A null source sorts last."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding ``ids``, byte ``offsets`` and ``n_tokens`` (0 for null text)."""
    encoded = encode_pieces(docs, read_piece_model())
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each as Parquet. Empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
