"""Inverted file (IVF) index helpers: train centroids and estimate how many lists to probe."""

from __future__ import annotations

import numpy as np

_KMEANS_ITERATIONS = 12
_RECALL_SAMPLE_QUERIES = 1000
_MAX_SCORES_PER_BATCH = 2**22

# Probing fewer lists than this saves little and makes per-query recall unreliable.
_MIN_PROBES = 16


def fit_centroids(
    vectors: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Run spherical k-means on unit vectors, with at most one centroid per distinct vector."""
    distinct = np.unique(vectors, axis=0)
    centroids = rng.choice(distinct, min(n_lists, len(distinct)), replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_neighbours(vectors, centroids, 1)[:, 0], vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each query's `n` nearest candidates. Expects unit vectors."""
    n = min(n, len(candidates))
    batch_size = _MAX_SCORES_PER_BATCH // len(candidates) + 1
    nearest = np.empty((len(queries), n), np.int32)
    for start in range(0, len(queries), batch_size):
        distances = queries[start : start + batch_size] @ -candidates.T
        if n == 1:
            top_indices = distances.argmin(axis=1, keepdims=True)
        else:
            top_indices = np.argpartition(distances, n - 1, axis=1)[:, :n]
        order = np.take_along_axis(distances, top_indices, axis=1).argsort(
            axis=1, kind="stable"
        )
        nearest[start : start + batch_size] = np.take_along_axis(
            top_indices, order, axis=1
        )
    return nearest


def estimate_probes_for_recall(
    vectors: np.ndarray, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists to probe for a top-`k` search of `vectors` to reach `recall`.

    Neighbours are closer in the full table than in a sample, so the estimate is conservative.
    """
    queries = vectors[:_RECALL_SAMPLE_QUERIES]
    neighbours = find_nearest_neighbours(queries, vectors, k + 1)[:, 1:]
    if not neighbours.size:
        return len(centroids)
    neighbour_list_ids = find_nearest_neighbours(vectors, centroids, 1)[neighbours, 0]
    probe_ranks = find_nearest_neighbours(queries, centroids, len(centroids)).argsort(
        axis=1
    )
    required_probes = np.take_along_axis(probe_ranks, neighbour_list_ids, axis=1) + 1
    return max(int(np.quantile(required_probes, recall, method="higher")), _MIN_PROBES)
