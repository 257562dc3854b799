"""Nearest-neighbour search within one index segment, reading as few dimensions as possible.

After a random rotation, the squared distance over the first d of D dimensions estimates d / D of
the total. Dimensions are therefore scanned block by block, and after each block a candidate is
pruned if the hypothesis "it is within the query's distance bound" can be rejected. The test is from
Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations" (2023).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

DIMENSIONS_PER_BLOCK = 16

# Rotated vectors are single precision. This tolerance stops rounding errors from pruning ties.
_ROUNDING_TOLERANCE = 1e-5

# Below this fraction of remaining pairs, compute distances per pair instead of by matrix product.
_SPARSE_THRESHOLD = 1 / 16

_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True, eq=False)
class Vectors:
    """Vector ids, the original vectors, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    @classmethod
    def of(
        cls, ids: np.ndarray, originals: np.ndarray, rotation: np.ndarray
    ) -> Vectors:
        """Normalize and rotate the vectors, then split them into blocks of dimensions."""
        rotated = (normalize_vectors(originals) @ rotation).astype(np.float32)
        split_points = range(DIMENSIONS_PER_BLOCK, len(rotation), DIMENSIONS_PER_BLOCK)
        return cls(
            ids,
            originals,
            list(map(np.ascontiguousarray, np.hsplit(rotated, split_points))),
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_nearest_in_segment(
    queries: Vectors, min_scores: np.ndarray, segment: Vectors, k: int, margin: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact cosine similarities for up to `k` hits per query.

    Ties are broken by the smaller id. `min_scores` holds, per query, a similarity that `k`
    candidates outside this segment are known to reach, or -1 if there is no such bound.
    """
    rows, columns = prune_candidate_pairs(queries, min_scores, segment, k, margin)
    scores = _cosine_similarities(queries.originals, rows, segment.originals, columns)
    order = np.lexsort([segment.ids[columns], -scores, rows])
    ranks = np.arange(len(order)) - np.searchsorted(rows, rows[order])
    top_k = order[ranks < k]
    return queries.ids[rows[top_k]], segment.ids[columns[top_k]], scores[top_k]


def prune_candidate_pairs(
    queries: Vectors, min_scores: np.ndarray, segment: Vectors, k: int, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query indices (ascending) and segment indices of the pairs left after pruning.

    A larger `margin` requires more confidence before a candidate is pruned.
    """
    first_distances = _pairwise_distances(queries.blocks[0], segment.blocks[0])
    first_distances[queries.ids[:, None] == segment.ids] = np.inf
    bounds = 2 - 2 * np.maximum(
        min_scores, _estimate_score_lower_bounds(queries, segment, first_distances, k)
    )
    n_dims = sum(block.shape[1] for block in segment.blocks)

    def get_thresholds(dims_scanned: int) -> np.ndarray:
        fraction = min(
            1.0, dims_scanned / n_dims * (1 + margin / math.sqrt(dims_scanned)) ** 2
        )
        return (bounds * fraction + _ROUNDING_TOLERANCE).astype(np.float32)

    dims_scanned = segment.blocks[0].shape[1]
    rows, columns = np.nonzero(first_distances <= get_thresholds(dims_scanned)[:, None])
    partial_distances = first_distances[rows, columns]
    for query_block, segment_block in zip(queries.blocks[1:], segment.blocks[1:]):
        if len(rows) < _SPARSE_THRESHOLD * first_distances.size:
            partial_distances += np.square(
                query_block[rows] - segment_block[columns]
            ).sum(axis=1)
        else:
            partial_distances += _pairwise_distances(query_block, segment_block)[
                rows, columns
            ]
        dims_scanned += segment_block.shape[1]
        retained = np.flatnonzero(
            partial_distances <= get_thresholds(dims_scanned)[rows]
        )
        rows = rows[retained]
        columns = columns[retained]
        partial_distances = partial_distances[retained]
    return rows, columns


def _estimate_score_lower_bounds(
    queries: Vectors, segment: Vectors, first_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's lowest cosine similarity among its top `k` by first-block distance."""
    if len(segment.ids) <= k:
        return np.full(len(first_distances), -1.0)
    columns = np.argpartition(first_distances, k - 1, axis=1)[:, :k].ravel()
    rows = np.repeat(np.arange(len(first_distances)), k)
    scores = _cosine_similarities(queries.originals, rows, segment.originals, columns)
    return (
        np.where(np.isinf(first_distances[rows, columns]), -1.0, scores)
        .reshape(-1, k)
        .min(axis=1)
    )


def _pairwise_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    distances = queries @ (-2 * candidates.T)
    distances += np.square(queries).sum(axis=1)[:, None]
    distances += np.square(candidates).sum(axis=1)
    return distances


def _cosine_similarities(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity per pair, so equal vectors score equally regardless of position."""
    scores = np.empty(len(rows))
    batch_size = _VALUES_PER_BATCH // queries.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        a = _rescale_vectors(queries[rows[batch]])
        b = _rescale_vectors(candidates[columns[batch]])
        norm_products = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        scores[batch] = (a * b).sum(axis=1) / norm_products
    return scores


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return float64 rows, scaling float64 input by powers of two so squaring cannot overflow."""
    if vectors.dtype != np.float64:
        return vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
