"""NumPy kernels that run inside tasks, on data that Spark has partitioned or aggregated.

The module is pickled by value, so executors need NumPy, pandas and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of distances held in memory at once.
_BLOCK_SIZE = 200_000

_ROUNDING_TOLERANCE = 1e-12


def pairwise_moments(blocks: Iterable[np.ndarray], num_cols: int) -> np.ndarray:
    """Compute six moment matrices, using for each column pair the rows where neither is NaN.

    They hold the row count, both means, both sums of squared deviations and the co-moment. Each
    column is shifted by a typical value before summing, which preserves numerical precision and
    keeps the sums of a constant column at 0.
    """
    count, sum_x, sum_sq, sum_xy = np.zeros((4, num_cols, num_cols))
    shift = np.full(num_cols, np.nan)
    for block in blocks:
        is_valid = ~np.isnan(block)
        needs_shift = np.isnan(shift) & is_valid.any(axis=0)
        if needs_shift.any():
            shift[needs_shift] = np.nanmedian(block[:, needs_shift], axis=0)
        values = np.where(is_valid, block - shift, 0.0)
        mask = is_valid.astype(float)
        count += mask.T @ mask
        sum_x += values.T @ mask
        sum_sq += (values**2).T @ mask
        sum_xy += values.T @ values
    shifted_mean = sum_x / np.maximum(count, 1)
    mean = shift[:, None] + shifted_mean
    m2 = sum_sq - sum_x * shifted_mean
    m2[m2 <= _ROUNDING_TOLERANCE * sum_sq] = 0
    return np.stack([count, mean, mean.T, m2, m2.T, sum_xy - sum_x * shifted_mean.T])


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances between ``points`` (rows) and ``others`` (columns)."""
    result = points @ (-2 * others.T)
    result += (points**2).sum(axis=1)[:, None]
    result += (others**2).sum(axis=1)
    return np.maximum(result, 0, out=result)


def weighted_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the weighted centroid of each label; labels must be contiguous from 0."""
    sums = [np.bincount(labels, weights * coordinate) for coordinate in points.T]
    return np.column_stack(sums) / np.bincount(labels, weights)[:, None]


def weighted_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_init: int,
    max_iterations: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means ``n_init`` times and return the best run's labels and squared distances.

    Points must be distinct. Clusters are numbered in ascending lexicographic order of centroid.
    """
    rng = np.random.default_rng(seed)
    runs = []
    for _ in range(n_init):
        centroids = _init_kmeans_plus_plus(points, weights, min(k, len(points)), rng)
        labels = None
        for _ in range(max_iterations):
            nearest = squared_distances(points, centroids).argmin(axis=1)
            if np.array_equal(nearest, labels):
                break
            labels = np.cumsum(np.bincount(nearest) > 0)[nearest] - 1
            centroids = weighted_centroids(points, weights, labels)
        cluster_ids = np.lexsort(centroids.T[::-1]).argsort()
        runs.append(
            (cluster_ids[labels], ((points - centroids[labels]) ** 2).sum(axis=1))
        )
    return min(runs, key=lambda run: weights @ run[1])


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Seed with greedy k-means++: sample distant candidates and keep the lowest-inertia one."""
    centroid_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_dists = squared_distances(points, points[centroid_indices])[:, 0]
    while len(centroid_indices) < k:
        candidates = rng.choice(
            len(points), size=4, p=weights * min_sq_dists / (weights @ min_sq_dists)
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists[:, None], squared_distances(points, points[candidates])
        )
        best = (weights @ candidate_sq_dists).argmin()
        centroid_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[:, best]
    return points[centroid_indices]


def estimate_silhouettes(
    points: np.ndarray,
    labels: np.ndarray,
    landmarks: np.ndarray,
    variances: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return a lower bound, estimate and upper bound (rows) of each point's silhouette (columns).

    A landmark is the centroid of a subset of a cluster; cluster ``c``'s start at ``offsets[c]``. By
    Jensen's inequality, the subset's mean distance from a point lies between the landmark distance
    ``d`` and ``sqrt(d**2 + variance)``. The estimate counts the variance along every axis except
    the one from the point to the landmark, which contributes little.
    """
    variance_factors = np.array([0, 1 - 1 / points.shape[1], 1])[:, None, None]

    def sum_cluster_distances(block: np.ndarray) -> np.ndarray:
        distances = np.sqrt(
            squared_distances(block, landmarks) + variance_factors * variances
        )
        return np.add.reduceat(distances * weights, offsets, axis=2)

    blocks = np.array_split(points, 1 + 3 * len(points) * len(landmarks) // _BLOCK_SIZE)
    dist_sums = np.hstack([sum_cluster_distances(block) for block in blocks])
    cluster_sizes = np.add.reduceat(weights, offsets)
    point_indices = np.arange(len(points))
    intra_dist = dist_sums[::-1, point_indices, labels] / np.maximum(
        cluster_sizes[labels] - 1, 1
    )
    mean_dists = dist_sums / cluster_sizes
    mean_dists[:, point_indices, labels] = np.inf
    inter_dist = mean_dists.min(axis=2)
    scale = np.maximum(intra_dist, inter_dist)
    is_defined = (cluster_sizes[labels] > 1) & (scale > 0) & np.isfinite(scale)
    return np.divide(
        inter_dist - intra_dist, scale, out=np.zeros_like(scale), where=is_defined
    )
