"""Nearest-centroid assignment and centroid initialization from a small set of weighted points."""

from __future__ import annotations

import numpy as np

_NUM_CANDIDATES = 6
_LLOYD_ITERATIONS = 20
_NUM_INITIALIZATIONS = 8
_DISTANCES_PER_BATCH = 1 << 16


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and squared distance. Equal vectors get bitwise identical results."""
    labels = np.empty(len(vectors), np.int32)
    min_distances = np.empty(len(vectors))
    batch_size = _DISTANCES_PER_BATCH // len(centroids) + 1
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        distances = sum(
            (values[:, None] - centroid_values) ** 2
            for values, centroid_values in zip(vectors[batch].T, centroids.T)
        )
        labels[batch], min_distances[batch] = distances.argmin(axis=1), distances.min(
            axis=1
        )
    return labels, min_distances


def initialize_centroids(
    points: np.ndarray, weights: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs, or `points` if there are at most `size`."""
    if len(points) <= size:
        return points
    rng = np.random.default_rng(seed)
    centroid_sets = [
        _refine_centroids(
            points, weights, _kmeans_plus_plus(points, weights, size, rng)
        )
        for _ in range(_NUM_INITIALIZATIONS)
    ]
    return min(
        centroid_sets,
        key=lambda centroids: find_nearest_centroids(points, centroids)[1] @ weights,
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: repeatedly sample candidates by weighted squared distance and add the lowest-cost one."""
    centroid_indices = [rng.choice(len(points), p=weights / weights.sum())]
    columns = np.ascontiguousarray(points.T)
    costs = weights * ((columns - points[centroid_indices[0], :, None]) ** 2).sum(
        axis=0
    )
    while len(centroid_indices) < size and costs.sum() > 0:
        candidates = rng.choice(len(points), _NUM_CANDIDATES, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * ((columns - points[candidates, :, None]) ** 2).sum(axis=1)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centroid_indices.append(candidates[best])
        costs = candidate_costs[best]
    return points[centroid_indices]


def _refine_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(_LLOYD_ITERATIONS):
        labels, _ = find_nearest_centroids(points, centroids)
        cluster_weights = np.bincount(labels, weights, len(centroids))[:, None]
        weighted_sums = np.column_stack(
            [
                np.bincount(labels, weights * values, len(centroids))
                for values in points.T
            ]
        )
        centroids = np.where(
            cluster_weights > 0,
            weighted_sums / np.maximum(cluster_weights, 1),
            centroids,
        )
    return centroids
