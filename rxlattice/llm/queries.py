"""Queries that run each operator on a data directory and summarize texts as counts and digests."""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from rxlattice.llm.html_text import extract_text
from rxlattice.llm.labels import is_good_and_non_toxic
from rxlattice.llm.language_model import score_documents, train_language_model
from rxlattice.llm.mixing import assign_round_robin_weights, plan_mix
from rxlattice.llm.near_dedup import SimilarityConfig, group_near_duplicates
from rxlattice.llm.piece_encoding import encode_pieces
from rxlattice.llm.pii import detect_pii
from rxlattice.llm.pivot_search import build_index, search
from rxlattice.llm.quality_classifier import classify_quality, fit_quality_classifier
from rxlattice.llm.quality_rules import apply_quality_rules, fit_quality_rules
from rxlattice.llm.substring_dedup import remove_repeated_passages
from rxlattice.llm.text_statistics import COUNT_NAMES
from rxlattice.sources.tables import table_path

# Documents have no URL, so source is a proxy for the host and language for the site section.
SITE_LEVELS = ("source", "lang")
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_piece_model(tokenizer_dir: str | None = None) -> bytes:
    """Read ``PIECE_MODEL`` from a local directory, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def duckdb_sql(name: str) -> str:
    """Return the independent DuckDB SQL reference implementation of the named query."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated identifier counts by kind and all of its PII spans."""
    with_pii = detect_pii(read_corpus_table(spark, data_dir, "documents"))

    def serialize_spans(spans_expr: str) -> Column:
        formatted = expr(
            f"transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return array_join(formatted, ",")

    counts = (
        expr(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    digest = sha2(serialize_spans("filter(spans, s -> s.base)"), 256).alias(
        "base_sha256"
    )
    return with_pii.select(
        "doc_id", *counts, digest, serialize_spans("spans").alias("spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping first occurrences, and summarize each document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = sha2(coalesce(trim(normalized_text), lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = apply_quality_rules(docs, rules)
    return scored.select("doc_id", *COUNT_NAMES, "base_failed", "kept", "anomaly_score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for every 20th embedding, quantized to 1/64."""
    quantize_expr = "transform(embedding, x -> if(abs(x) < 1e15, floor(64 * double(x)), 64 * double(x)))"
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", expr(quantize_expr))
    hits = search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)
    return hits.withColumn("score", col("score").try_cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's site prior, evidence and prediction of being good and non-toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_quality_classifier(docs, labels, SITE_LEVELS, is_good_and_non_toxic())
    scored = classify_quality(docs, model)
    return scored.select("doc_id", "site_quality", "evidence", "quality", "kept")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of token ids and decoded text, and byte span."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, read_piece_model(), with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(offsets, -1) - offsets[0]) AS n_bytes_spanned",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 6/7 of the corpus."""
    held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = (
        lit(model.n_words + model.n_documents).cast("bigint").alias("train_tokens")
    )
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity over 3-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    grouped = group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a ``SOURCE_WEIGHTS`` mix of up to 3 epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mix_plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )
    n_sampled_words = expr("size * n_copies AS taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "n_copies"
    )
