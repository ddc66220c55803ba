"""Array-backed isolation forest, based on Liu, Ting and Zhou (ICDM 2008)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees, stored one per array row. Node i has children 2i + 1 and 2i + 2.

    A leaf above the maximum depth routes every point left, so all paths have the same length and
    traversal can be vectorized. `path_length` is normalized by the average path length.
    """

    feature: np.ndarray
    cut: np.ndarray
    path_length: np.ndarray

    @staticmethod
    def grow(
        points: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of `points`.

        Each split picks a non-constant feature and a threshold in its range, both uniformly at
        random. With fewer than two samples, the forest scores every point 0.5.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(points))
        max_depth = max(sample_size - 1, 0).bit_length()
        shape = trees, 2 ** (max_depth + 1) - 1
        forest = IsolationForest(
            np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape)
        )

        def split_node(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
            low = samples.min(axis=0)
            high = samples.max(axis=0)
            splittable_features = np.flatnonzero(low < high)
            if depth == max_depth or not len(splittable_features):
                leftmost_leaf = (node + 1) * 2 ** (max_depth - depth) - 1
                length = depth + _average_path_length(len(samples))
                forest.path_length[tree, leftmost_leaf] = length / _average_path_length(
                    sample_size
                )
                return
            feature = rng.choice(splittable_features)
            threshold = rng.uniform(low[feature], np.nextafter(high[feature], -np.inf))
            forest.feature[tree, node], forest.cut[tree, node] = feature, threshold
            split_node(
                tree, 2 * node + 1, depth + 1, samples[samples[:, feature] <= threshold]
            )
            split_node(
                tree, 2 * node + 2, depth + 1, samples[samples[:, feature] > threshold]
            )

        for tree in range(trees if sample_size > 1 else 0):
            split_node(tree, 0, 0, rng.choice(points, sample_size, replace=False))
        return forest

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Points isolated in fewer splits score higher."""
        row_indices = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.feature, self.cut, self.path_length
        ):
            node = np.zeros(len(points), np.intp)
            for _ in range(len(thresholds).bit_length() - 1):
                node = (
                    2 * node
                    + 1
                    + (points[row_indices, features[node]] > thresholds[node])
                )
            total_length += path_lengths[node]
        return 2 ** (-total_length / len(self.cut))


def _average_path_length(n_leaves: int) -> float:
    """Return the mean leaf depth of a random binary tree with `n_leaves` leaves."""
    return 2 * sum(1 / i for i in range(2, n_leaves + 1))
