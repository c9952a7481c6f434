"""Quality filtering with two fixed rules and an isolation forest over the text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rxlattice.llm.arrays import list_array_to_matrix, matrix_to_list_array
from rxlattice.llm.frames import add_computed_columns, sample
from rxlattice.llm.isolation_forest import IsolationForest
from rxlattice.llm.labels import collect_feature_matrix, resolve_labels
from rxlattice.llm.text_statistics import COUNT_NAMES, N_RATIOS, compute_text_statistics
from rxlattice.llm.words import TokenizedTexts
from rxlattice.operators.joins import lookup_join
from rxlattice.scratch import working_tables

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_COUNTS_SCHEMA = ", ".join(f"{name} BIGINT" for name in COUNT_NAMES)
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and the maximum allowed anomaly score. Without a forest, scores are 0."""

    forest: IsolationForest | None = None
    threshold: float = 1.0


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    n_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityRules:
    """Fit the isolation forest on good documents and calibrate its threshold on all labelled ones.

    ``labels`` has ``doc_id`` and a 0/1 column ``label``. Training uses at most ``n_trees`` times
    ``rows_per_tree`` labelled rows. Documents that fail the fixed rules are excluded. If fewer
    than two good documents remain, only the fixed rules apply.
    """

    def compute_features(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        counts, ratios = compute_text_statistics(words, words.hashes())
        return {**counts, "features": matrix_to_list_array(ratios)}

    schema = f"{_COUNTS_SCHEMA}, features ARRAY<FLOAT>"
    with_features = add_computed_columns(
        docs.select("doc_id", "text"), compute_features, schema, "text"
    )
    valid_docs = with_features.filter(~_fails_fixed_rules()).select(
        "doc_id", "features"
    )
    with working_tables() as store:
        labelled = store(
            lookup_join(valid_docs, resolve_labels(labels, label), "doc_id")
        )
        good_docs = labelled.filter("good")
        sampled = sample(
            good_docs, good_docs.count(), n_trees * rows_per_tree, "doc_id", "features"
        )
        train_features, _ = collect_feature_matrix(sampled, N_RATIOS)
        if len(train_features) < 2:
            return QualityRules()
        forest = IsolationForest.grow(train_features, n_trees, rows_per_tree, seed)
        return QualityRules(forest, _calibrate_threshold(forest, labelled))


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the rule statistics, ``anomaly_score``, ``base_failed`` and ``kept``, without a shuffle.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in 8-word windows that occur more than once). ``base_failed`` flags documents that are too
    short or too repetitive, including null and empty texts. Other documents are kept if their
    score is at most the threshold. The package conventions for long texts, duplicate rows, extra
    columns and empty tables apply.
    """

    def score_texts(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        counts, ratios = compute_text_statistics(words, words.hashes())
        scores = (
            rules.forest.anomaly_scores(ratios)
            if rules.forest
            else np.zeros(len(texts))
        )
        return {**counts, "anomaly_score": scores}

    scored = add_computed_columns(
        docs, score_texts, f"{_COUNTS_SCHEMA}, anomaly_score DOUBLE", "text"
    )
    base_failed = _fails_fixed_rules()
    is_inlier = col("anomaly_score") <= rules.threshold
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & is_inlier}
    )


def _fails_fixed_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _calibrate_threshold(forest: IsolationForest, labelled: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""

    def bin_scores(features: pa.Array) -> dict:
        scores = forest.anomaly_scores(list_array_to_matrix(features, N_RATIOS))
        return {"step": np.ceil(scores * _SCORE_STEPS).astype(np.int32)}

    binned = add_computed_columns(
        labelled, bin_scores, "step INT", "features", chunk_bytes=2**14
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, score_bin, count in binned.groupBy("good", "step").count().collect():
        histogram[int(is_good), score_bin] = count
    false_positives, true_positives = histogram.cumsum(axis=1)
    errors = false_positives - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
