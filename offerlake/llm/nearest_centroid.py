"""Exact nearest-centroid search with equal-average equal-variance pruning.

Uses the bounds from Guan and Kamel (Pattern Recognition Letters, 1992) and Baek, Jeon and Sung
(IEEE Signal Processing Letters, 1997). A d-dimensional vector is summarized by its *projection*
onto the all-ones direction (its mean times sqrt(d)) and its *residual norm* (its L2 norm after
subtracting the mean). For any two vectors

    squared distance >= (projection difference) ** 2 + (residual norm difference) ** 2.

Centroids are therefore visited in order of projection difference. The search stops when that
difference alone exceeds the best distance so far, and prunes a centroid when the full bound does.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The floating-point bounds are relaxed by this fraction of the vector magnitude. It far exceeds any
# rounding error, so the choice between two centroids depends only on exact integer distances.
_ROUNDING_TOLERANCE = 1e-9


class NearestCentroidResult(NamedTuple):
    """Each vector's nearest centroid and squared distance, and the number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: int


class CentroidSearch:
    """Search index over integer centroids, with 0-based cluster IDs in input order."""

    def __init__(self, centroids: Sequence[Sequence[int]]) -> None:
        matrix = np.array(centroids, np.int64)
        projections, residual_norms = _compute_mean_and_residual_norm(matrix)
        self._numbers = np.argsort(projections, kind="stable")
        self._centroids, self._deviations = (
            matrix[self._numbers],
            residual_norms[self._numbers],
        )
        # Sentinel that stops the scan in either direction: at index -1 or past the last centroid.
        self._levels = np.append(projections[self._numbers], np.inf)

    def nearest(self, vectors: np.ndarray) -> NearestCentroidResult:
        """Find the nearest centroid for each row of an integer matrix. Ties go to the lowest ID."""
        n_dims = vectors.shape[1]
        max_diff = max_abs_value(vectors) + max_abs_value(self._centroids)
        dtype = select_safe_dtype(n_dims * max_diff**2 + 1)
        tolerance = _ROUNDING_TOLERANCE * max_diff * np.sqrt(n_dims)
        projections, residual_norms = _compute_mean_and_residual_norm(vectors)

        best_ids = np.zeros(len(vectors), np.int32)
        best_sq_dist = np.full(len(vectors), n_dims * max_diff**2 + 1, dtype)
        radius = np.full(len(vectors), np.finfo(float).max)
        upper_idx = np.searchsorted(self._levels, projections)
        lower_idx = upper_idx - 1
        active = np.arange(len(vectors))
        n_computed = 0
        while len(active):
            lower_gap = np.abs(self._levels[lower_idx[active]] - projections[active])
            upper_gap = self._levels[upper_idx[active]] - projections[active]
            in_radius = np.minimum(lower_gap, upper_gap) <= radius[active]
            active = active[in_radius]
            lower_gap = lower_gap[in_radius]
            upper_gap = upper_gap[in_radius]
            centroid_idx = np.where(
                upper_gap < lower_gap, upper_idx[active], lower_idx[active]
            )
            upper_idx[active] += upper_gap < lower_gap
            lower_idx[active] -= upper_gap >= lower_gap

            gaps = (
                np.minimum(lower_gap, upper_gap),
                self._deviations[centroid_idx] - residual_norms[active],
            )
            is_candidate = np.hypot(*gaps) <= radius[active]
            rows = active[is_candidate]
            centroid_idx = centroid_idx[is_candidate]
            difference = vectors[rows].astype(dtype) - self._centroids[
                centroid_idx
            ].astype(dtype)
            sq_dist = (difference * difference).sum(axis=1)
            ids = self._numbers[centroid_idx]
            is_better = (sq_dist < best_sq_dist[rows]) | (
                (sq_dist == best_sq_dist[rows]) & (ids < best_ids[rows])
            )
            best_ids[rows[is_better]], best_sq_dist[rows[is_better]] = (
                ids[is_better],
                sq_dist[is_better],
            )
            radius[rows[is_better]] = (
                np.sqrt(sq_dist[is_better].astype(float)) + tolerance
            )
            n_computed += len(rows)
        return NearestCentroidResult(best_ids, best_sq_dist, n_computed)


def max_abs_value(matrix: np.ndarray) -> int:
    """Return the largest absolute value in an integer matrix."""
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def select_safe_dtype(max_value: int) -> type:
    """Return a dtype that holds integers up to `max_value` without overflow."""
    return np.int64 if max_value < 2**63 else object


def _compute_mean_and_residual_norm(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    means = vectors.mean(axis=1)
    return means * np.sqrt(vectors.shape[1]), np.linalg.norm(
        vectors - means[:, None], axis=1
    )
