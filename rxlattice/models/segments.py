"""Segment clients by furniture and decoration revenue using k-means."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log1p,
)

from rxlattice.scratch import materialize

logger = logging.getLogger(__name__)

FEATURES = {"log_meuble": "ventes_meuble", "log_deco": "ventes_deco"}

# Initial centroids are chosen on a grid of this spacing. The logarithm of any amount is below 90,
# which bounds the number of cells regardless of the number of clients.
_GRID_SPACING = 0.25
_N_STARTS = 20


def segment_clients(
    category_sales: DataFrame, k: int = 4, max_iterations: int = 100, seed: int = 0
) -> DataFrame:
    """Return the features and a zero-based ``segment`` for each client in the category report.

    Each feature is ``log1p`` of a revenue, with null and negative revenue treated as 0.
    """
    features = (
        log1p(greatest(revenue, lit(0.0))).alias(n) for n, revenue in FEATURES.items()
    )
    clients = materialize(
        category_sales.filter("client_id IS NOT NULL").select("client_id", *features)
    )
    means = [avg(name) for name in FEATURES]

    grid = clients.groupBy(*(floor(col(name) / _GRID_SPACING) for name in FEATURES))
    cells = np.array(
        sorted(cell[-3:] for cell in grid.agg(*means, count("*")).collect())
    )
    if not len(cells):
        return clients.withColumn("segment", lit(0))
    centroids = _initialize_centroids(
        cells[:, :2], cells[:, 2], k, np.random.default_rng(seed)
    )

    for _ in range(max_iterations):
        segments = (
            clients.groupBy(_nearest_centroid(centroids)["segment"])
            .agg(*means)
            .collect()
        )
        updated = np.array(sorted(segment[1:] for segment in segments))
        if len(updated) < k:
            updated = _add_farthest_centroid(clients, updated)
        if updated.shape == centroids.shape and np.allclose(
            updated, centroids, rtol=0, atol=1e-6
        ):
            break
        centroids = updated
    else:
        logger.warning(
            "The segments had not settled after %d iterations", max_iterations
        )
    return clients.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the squared ``distance`` to the nearest centroid, and its index as ``segment``."""
    x, y = FEATURES
    distance_exprs = ", ".join(
        f"struct(pow({x} - {cx:.17e}, 2) + pow({y} - {cy:.17e}, 2) AS distance, {i} AS segment)"
        for i, (cx, cy) in enumerate(centroids)
    )
    return expr(f"array_min(array({distance_exprs}))")


def _add_farthest_centroid(clients: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Add a centroid at the client farthest from its nearest one, unless all distances are zero."""
    distances = clients.select(
        _nearest_centroid(centroids)["distance"].alias("distance"), *FEATURES
    )
    distance, *point = distances.orderBy(desc("distance"), *FEATURES).first()
    return np.vstack([centroids, point]) if distance > 1e-20 else centroids


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick the best of several k-means++ runs on weighted grid cells to avoid poor local optima."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sample_weights = weights
        for _ in range(min(k, len(points))):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sample_weights / sample_weights.sum())]
            )
            sample_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(20):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (
                weights * (labels == segment) for segment in np.unique(labels)
            )
            centroids = np.array(
                [np.average(points, axis=0, weights=w) for w in member_weights]
            )
        return np.array(sorted(centroids.tolist()))

    runs = (run_kmeans() for _ in range(_N_STARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
