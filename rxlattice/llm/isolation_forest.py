"""An isolation forest (Liu, Ting and Zhou, 2008) trained on inliers only.

A point is anomalous if few random splits are needed to isolate it. A point outside a node's range
would have extended that range had it been in the training sample, and a split in the extension
would have isolated it immediately. Scoring uses the expected path length given that probability.
Without this adjustment, a feature that is constant across inliers, such as a symbol count of
zero, could never signal an anomaly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in arrays indexed by (tree, node); node i has children 2i and 2i + 1."""

    feature: np.ndarray
    low: np.ndarray
    split: np.ndarray
    high: np.ndarray
    size: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, tree_rows: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample of up to ``tree_rows`` points."""
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(points))
        shape = (n_trees, 2 << math.ceil(math.log2(tree_rows)))
        feature = rng.integers(points.shape[1], size=shape)
        size = np.zeros(shape, np.int64)
        low, split, high = np.zeros((3, *shape))
        for tree in range(n_trees):
            stack = [(1, rng.choice(points, tree_rows, replace=False))]
            while stack:
                node, samples = stack.pop()
                index = tree, node
                size[index] = len(samples)
                if len(samples) > 1 and 2 * node < shape[1]:
                    values = samples[:, feature[index]]
                    low[index], high[index] = values.min(), values.max()
                    split[index] = rng.uniform(low[index], high[index])
                    right_mask = values > split[index]
                    stack += (2 * node, samples[~right_mask]), (
                        2 * node + 1,
                        samples[right_mask],
                    )
        return cls(feature, low, split, high, size)

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each point; scores up to about 0.5 are normal."""
        n_trees, n_nodes = self.size.shape
        tree = np.arange(n_trees)
        node = np.ones((len(points), n_trees), np.int64)
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(n_nodes.bit_length() - 2):
            index = tree, node
            is_internal = self.size[index] > 1
            low = self.low[index]
            high = self.high[index]
            value = np.take_along_axis(points, self.feature[index], 1)
            extended_range = np.maximum(high, value) - np.minimum(low, value)
            path_length += survival_prob * is_internal
            out_of_range = is_internal & (extended_range > high - low)
            survival_prob[out_of_range] *= (high - low)[out_of_range] / extended_range[
                out_of_range
            ]
            node = np.where(is_internal, 2 * node + (value > self.split[index]), node)
        path_length += survival_prob * _average_path_length(self.size[tree, node])
        return 2 ** -(path_length.mean(axis=1) / _average_path_length(self.size[0, 1]))


def _average_path_length(n_samples: np.ndarray) -> np.ndarray:
    """Return the average number of splits needed to isolate one of ``n_samples`` points."""
    harmonic = np.cumsum(1 / np.arange(1, np.max(n_samples) + 2))
    return 2 * (harmonic[np.maximum(n_samples, 1) - 1] - 1)
