"""Document quality classifier with hierarchical per-site priors.

A logistic regression maps a text's statistics, vocabulary and marker words to ``evidence``, a
log-likelihood ratio. The prior is the fraction of good documents under the document's URL path.
The path prior is shrunk towards the host prior, and the host prior towards the corpus prior. The
shrinkage strength is estimated from the between-site variance (empirical Bayes in a beta-binomial
model), so a site with few documents stays close to its parent's prior.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)

from rxlattice.llm.arrays import matrix_to_list_array
from rxlattice.llm.frames import add_computed_columns, join_group_values, sample
from rxlattice.llm.labels import collect_feature_matrix, resolve_labels
from rxlattice.llm.marker_words import MARKER_GRADES, Markers, learn_markers
from rxlattice.llm.text_statistics import N_RATIOS, compute_text_statistics
from rxlattice.llm.words import TokenizedTexts
from rxlattice.scratch import Store, materialize, working_tables

_N_STATISTICS = N_RATIOS + len(MARKER_GRADES) + 2
_WORD_BUCKETS = 256
_N_FEATURES = _N_STATISTICS + _WORD_BUCKETS
_FITTING_BLOCK_ROWS = 2048

# Prior strength in pseudo-documents. At the upper bound, sites effectively use their parent's prior.
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)
_EVIDENCE_STEP = 0.25


@dataclass(frozen=True)
class TextModel:
    """Marker words and the linear model that maps text features to a log-likelihood ratio."""

    markers: Markers
    weights: np.ndarray
    offset: float


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted text model, per-level ``site_quality`` priors and the corpus-wide prior."""

    text_model: TextModel
    levels: Sequence[Column | str]
    sites: Sequence[DataFrame]
    corpus_quality: float


def url_levels(url: str) -> list[Column]:
    """Return the host and top-level directory as site levels. Both are null for an invalid URL."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return [
        regexp_replace(lower(host), r"^www\.", ""),
        regexp_extract(path, "^/([^/]*)/", 1),
    ]


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column | str],
    label: Column | str = "quality",
    max_training_rows: int = 20_000,
    max_markers: int = 2**16,
    n_iterations: int = 2,
) -> QualityClassifier:
    """Fit the text model on up to ``max_training_rows`` labelled rows and site priors on all rows.

    ``labels`` has ``doc_id`` and a 0/1 column or condition ``label``. The model learns up to
    ``max_markers`` marker words from the training rows. Evidence is 0 unless both classes occur.

    ``levels`` are ordered from coarse to fine, as in :func:`url_levels`; null is a valid site key.
    An unlabelled document contributes to its site's prior by its probability of being good, which
    is re-estimated in each iteration. Documents without words are ignored.
    """
    site_cols = [f"site_{depth}" for depth in range(len(levels))]
    with working_tables() as store:
        doc_labels = store(
            resolve_labels(labels, label).join(
                docs.select("doc_id").distinct(), "doc_id"
            )
        )
        sampled_labels = store(
            sample(doc_labels, doc_labels.count(), max_training_rows, "doc_id")
        )
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        markers = learn_markers(labelled, max_markers)
        features, is_good = _build_training_matrix(labelled, markers, max_training_rows)
        corpus_quality = (is_good.sum() + 1) / (len(is_good) + 2)
        text_model = TextModel(markers, *_fit_logistic_regression(features, is_good))

        with_sites = docs.select(
            "doc_id", "text", *map(Column.alias, _site_keys(levels), site_cols)
        )
        scored = _with_evidence(with_sites, text_model).filter("evidence IS NOT NULL")
        evidence_bin = (
            F.round(col("evidence") / _EVIDENCE_STEP) * _EVIDENCE_STEP
        ).alias("evidence")
        histogram = store(
            scored.join(doc_labels, "doc_id", "left")
            .groupBy(*site_cols, "good", evidence_bin)
            .count()
        )

        with_prior = histogram.withColumn("site_quality", lit(float(corpus_quality)))
        for iteration in range(1, n_iterations + 1):
            store_priors = materialize if iteration == n_iterations else store
            corpus_quality, site_priors = _estimate_site_priors(
                with_prior, site_cols, store, store_priors
            )
            with_prior = join_group_values(
                histogram, site_priors[-1], col(site_cols[-1]), ["evidence"]
            )
    return QualityClassifier(text_model, levels, site_priors, corpus_quality)


def classify_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``site_quality`` (the prior), ``evidence``, ``quality`` (the posterior) and ``kept``.

    Unseen sites fall back to the parent level's prior. The threshold is inclusive. Null and empty
    texts get null evidence and quality 0, and are never kept. The package conventions for long
    texts, duplicate rows, extra columns and empty tables apply.
    """
    # Pack each row into a struct, since levels may depend on columns that will be overwritten.
    site_keys = array(*_site_keys(model.levels))
    prior = lit(model.corpus_quality)
    packed = docs.select(struct("*"), site_keys, prior).toDF("row", "keys", "prior")
    for depth, level_priors in enumerate(model.sites):
        packed = join_group_values(
            packed, level_priors, col("keys")[depth], ["row.doc_id", "row.text"]
        )
        packed = packed.withColumn("prior", coalesce("site_quality", "prior"))
    with_prior = packed.select(
        col("row").withField("site_quality", col("prior")).alias("row")
    )
    scored = _with_evidence(with_prior.select("row.*"), model.text_model)
    meets_threshold = isnotnull("evidence") & (_posterior() >= threshold)
    return scored.withColumns({"quality": _posterior(), "kept": meets_threshold})


def _site_keys(levels: Sequence[Column | str]) -> list[Column]:
    key_parts = [struct(level, isnull(level)) for level in levels]
    return [xxhash64(*key_parts[: depth + 1]) for depth in range(len(key_parts))]


def _extract_features(words: TokenizedTexts, n_markers: np.ndarray) -> np.ndarray:
    """Build features from rule ratios, text length, marker densities and hashed term frequencies.

    Length is encoded as an inverse square root and term frequencies as square roots. A single
    marker may be noise, so the top grade gets an extra density that excludes its first occurrence.
    Densities saturate above 1% of words.
    """
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)[:, None]
    flat_indices = words.text_of * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(n_words) * _WORD_BUCKETS
    ).reshape(len(n_words), -1)
    n_extra_markers = np.maximum(n_markers[:, :1] - 1, 0)
    density = np.tanh(100 * np.hstack([n_markers, n_extra_markers]) / n_words)
    columns = (
        compute_text_statistics(words, hashes)[1],
        n_words**-0.5,
        density,
        np.sqrt(bucket_counts / n_words),
    )
    return np.hstack(columns, dtype=np.float32)


def _build_training_matrix(
    labelled: DataFrame, markers: Markers, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    def compute_features(texts: pa.Array, is_good: pa.Array) -> dict:
        n_markers = markers.count(texts, np.asarray(is_good))
        return {
            "features": matrix_to_list_array(
                _extract_features(TokenizedTexts(texts), n_markers)
            )
        }

    with_features = add_computed_columns(
        labelled, compute_features, "features ARRAY<FLOAT>", "text", "good"
    )
    # doc_id is not necessarily unique, so reapply the row limit.
    training_rows = (
        with_features.drop("text").orderBy("doc_id", "features").limit(max_rows)
    )
    return collect_feature_matrix(training_rows, _N_FEATURES)


def _fit_logistic_regression(
    features: np.ndarray, is_good: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with Newton's method.

    Return the weights and the intercept minus the training sample's prior log-odds.
    """
    if is_good.all() or not is_good.any():
        return np.zeros(_N_FEATURES), 0.0
    mean = features.mean(axis=0, dtype=float)
    scale = np.ones(_N_FEATURES)
    scale[:_N_STATISTICS] = np.maximum(features[:, :_N_STATISTICS].std(axis=0), 0.01)
    ridge = np.diag([1.0] * _N_FEATURES + [1e-6])
    coefficients = np.zeros(_N_FEATURES + 1)
    for _ in range(100):
        hessian = ridge.copy()
        gradient = -ridge @ coefficients
        for rows in np.array_split(
            np.arange(len(is_good)), len(is_good) // _FITTING_BLOCK_ROWS + 1
        ):
            design = np.column_stack(
                [(features[rows] - mean) / scale, np.ones(len(rows))]
            )
            probability = (1 + np.tanh(design @ coefficients / 2)) / 2
            hessian += (design.T * (probability * (1 - probability))) @ design
            gradient += design.T @ (is_good[rows] - probability)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max() / 2, 1)
        if np.abs(step).max() < 1e-6:
            break
    weights = coefficients[:-1] / scale
    return weights, float(
        coefficients[-1] - mean @ weights - np.log(is_good.sum() / (~is_good).sum())
    )


def _with_evidence(docs: DataFrame, model: TextModel) -> DataFrame:
    def compute_evidence(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        evidence = (
            _extract_features(words, model.markers.count(texts)) @ model.weights
            + model.offset
        )
        return {"evidence": pa.array(evidence, mask=words.counts == 0)}

    return add_computed_columns(docs, compute_evidence, "evidence DOUBLE", "text")


def _posterior() -> Column:
    log_odds = "evidence + ln((site_quality + 1e-9) / (1 - site_quality + 1e-9))"
    return expr(f"coalesce((1 + tanh(({log_odds}) / 2)) / 2, 0)")


def _estimate_site_priors(
    histogram: DataFrame, site_cols: list[str], store: Store, store_priors: Store
) -> tuple[float, list[DataFrame]]:
    """Return the corpus-wide prior and one ``(site, site_quality)`` DataFrame per level."""
    expected_good = col("count") * coalesce(col("good").cast("double"), _posterior())
    site_counts = store(
        histogram.groupBy(*site_cols).agg(
            F.sum("count").alias("n"), F.sum(expected_good).alias("n_good")
        )
    )
    agg_exprs = F.sum("n").alias("n"), F.sum("n_good").alias("n_good")
    n, n_good = site_counts.agg(*agg_exprs).fillna(0).first()
    corpus_quality = (n_good + 1) / (n + 2)
    site_priors = []
    for depth, site_col in enumerate(site_cols):
        groups = site_counts.groupBy(*site_cols[: depth + 1]).agg(*agg_exprs)
        if site_priors:
            groups = join_group_values(
                groups, site_priors[-1], col(site_cols[depth - 1]), [site_col]
            )
        else:
            groups = groups.withColumn("site_quality", lit(corpus_quality))
        strength = _prior_strength(groups)
        smoothed = (col("n_good") + strength * col("site_quality")) / (
            col("n") + strength
        )
        site_priors.append(
            store_priors(
                groups.select(
                    col(site_col).alias("site"), smoothed.alias("site_quality")
                )
            )
        )
    return corpus_quality, site_priors


def _prior_strength(groups: DataFrame) -> float:
    """Estimate the pseudo-count of the parent's ``site_quality`` by the method of moments.

    With within-site correlation r, the good-document count has variance n p (1 - p) (1 + (n - 1) r).
    """
    variance = "site_quality * (1 - site_quality)"
    excess_variance, max_excess_variance = groups.selectExpr(
        f"sum(pow(n_good - n * site_quality, 2) / n - {variance})",
        f"sum((n - 1) * {variance})",
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if not max_excess_variance or excess_variance <= 0:
        return max_strength
    return min(
        max(max_excess_variance / excess_variance - 1, min_strength), max_strength
    )
