"""Find similar pairs among a bounded number of sets by traversing two signature trees.

Each set is encoded as a bitmap of the tokens it could share. A node covers a contiguous range of
sets and stores the OR of their bitmaps and their size bounds. The intersection of two nodes'
bitmaps is an upper bound on the overlap between their sets, so most node pairs can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa

from arrearflow.llm.batches import RaggedArray

SETS_PER_LEAF = 32
CHILDREN_PER_NODE = 4


@dataclass(frozen=True, eq=False)
class Node:
    """A tree node covering the sets in `[start, stop)`. `most_bits` is their maximum popcount."""

    start: int
    stop: int
    bitmap: np.ndarray
    min_size: int
    max_size: int
    most_bits: int
    children: tuple[Node, ...] = ()

    @classmethod
    def above(cls, children: list[Node]) -> Node:
        """Build the parent of consecutive nodes."""
        return cls(
            children[0].start,
            children[-1].stop,
            np.bitwise_or.reduce([child.bitmap for child in children]),
            min(child.min_size for child in children),
            max(child.max_size for child in children),
            max(child.most_bits for child in children),
            tuple(children),
        )


def find_similar_pairs(
    sets: RaggedArray, threshold: Fraction, n_left: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs of non-empty sets with Jaccard similarity >= `threshold`.

    Each pair is yielded once, in batches. If `n_left` is given, only compare the first `n_left`
    sets against the rest. Pruning is more effective when similar sets are close in the input.
    """
    sizes = sets.lengths()
    bitmaps = _build_bitmaps(sets, n_left)
    if n_left is None:
        left = right = build_tree(bitmaps, sizes, 0, len(sizes))
    else:
        left = build_tree(bitmaps, sizes, 0, n_left)
        right = build_tree(bitmaps, sizes, n_left, len(sizes))
    for a, b in find_candidate_leaf_pairs(left, right, threshold):
        shared_words = np.flatnonzero(a.bitmap & b.bitmap)
        rows_a, rows_b = (
            bitmaps[node.start : node.stop].take(shared_words, axis=1)
            for node in (a, b)
        )
        overlap = np.bitwise_count(rows_a[:, None] & rows_b[None]).sum(
            axis=2, dtype=np.int64
        )
        union = sizes[a.start : a.stop, None] + sizes[None, b.start : b.stop] - overlap
        is_similar = _meets_threshold(overlap, union, threshold)
        indices_a, indices_b = np.nonzero(
            np.triu(is_similar, 1) if a is b else is_similar
        )
        if len(indices_a):
            yield indices_a + a.start, indices_b + b.start


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, start: int, stop: int) -> Node:
    """Build a signature tree over the sets in `[start, stop)` and return its root."""
    level = []
    for offset in range(start, stop, SETS_PER_LEAF):
        rows = slice(offset, min(offset + SETS_PER_LEAF, stop))
        size_range = int(sizes[rows].min()), int(sizes[rows].max())
        max_popcount = int(np.bitwise_count(bitmaps[rows]).sum(axis=1).max())
        leaf_bitmap = np.bitwise_or.reduce(bitmaps[rows])
        level.append(
            Node(rows.start, rows.stop, leaf_bitmap, *size_range, max_popcount)
        )
    while len(level) > 1:
        offsets = range(0, len(level), CHILDREN_PER_NODE)
        level = [
            Node.above(level[offset : offset + CHILDREN_PER_NODE]) for offset in offsets
        ]
    return level[0]


def find_candidate_leaf_pairs(
    a: Node, b: Node, threshold: Fraction
) -> Iterator[tuple[Node, Node]]:
    """Traverse both trees together and yield the leaf pairs that may contain similar sets."""
    if not _may_be_similar(a, b, threshold):
        return
    if not a.children and not b.children:
        yield a, b
        return
    if a is b:
        pairs = combinations_with_replacement(a.children, 2)
    else:
        pairs = product(a.children or [a], b.children or [b])
    for pair in pairs:
        yield from find_candidate_leaf_pairs(*pair, threshold)


def _may_be_similar(a: Node, b: Node, threshold: Fraction) -> bool:
    if not _meets_threshold(
        min(a.max_size, b.max_size), max(a.min_size, b.min_size), threshold
    ):
        return False
    max_overlap = min(
        int(np.bitwise_count(a.bitmap & b.bitmap).sum()), a.most_bits, b.most_bits
    )
    return _meets_threshold(
        max_overlap, a.min_size + b.min_size - max_overlap, threshold
    )


def _meets_threshold(numerator, denominator, threshold: Fraction):
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _build_bitmaps(sets: RaggedArray, n_left: int | None) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per token shared by any pair."""
    # Numbering tokens by first occurrence keeps neighbouring sets' bits in the same few words.
    tokens = pa.array(sets.values).dictionary_encode().indices.to_numpy()
    row_indices = sets.owners()
    token_counts = np.bincount(tokens)
    if n_left is None:
        is_shared = token_counts > 1
    else:
        left_counts = np.bincount(
            tokens[: sets.offsets[n_left]], minlength=len(token_counts)
        )
        is_shared = (left_counts > 0) & (left_counts < token_counts)
    shared_mask = is_shared[tokens]
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[tokens[shared_mask]], 64)
    bitmaps = np.zeros(
        (len(sets.offsets) - 1, int(is_shared.sum()) // 64 + 1), np.uint64
    )
    flat_indices = row_indices[shared_mask] * bitmaps.shape[1] + word
    np.add.at(bitmaps.reshape(-1), flat_indices, np.uint64(1) << bit.astype(np.uint64))
    return bitmaps
