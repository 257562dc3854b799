"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest

from arrearflow.llm.batches import RaggedArray
from arrearflow.llm.words import convert_words, remaining_in_row, iter_ngram_hashes


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A shorter text produces a
    single shingle of all its words; a text with no words produces none.
    """
    words = convert_words(texts, _hash_words, np.uint64)
    n_words = words.lengths()
    starts = words.offsets[:-1]
    is_shingle = remaining_in_row(words) >= shingle_size
    hashes = np.empty_like(words.values)
    for length, ngram_hashes in iter_ngram_hashes(words.values, shingle_size):
        if length == shingle_size:
            np.copyto(hashes, ngram_hashes, where=is_shingle)
        else:
            hashes[starts[n_words == length]] = ngram_hashes[starts[n_words == length]]
    is_shingle[starts[n_words > 0]] = True
    return _deduplicate_within_rows(
        RaggedArray(hashes.view(np.int64), words.offsets).where(is_shingle)
    )


def hash_sets(sets: RaggedArray) -> np.ndarray:
    """Hash each set by summing its elements, wrapping on overflow."""
    prefix_sums = np.concatenate([[0], np.cumsum(sets.values)])
    return np.diff(prefix_sums[sets.offsets])


def _hash_words(segments: list[bytes]) -> list[bytes]:
    return [
        b"".join(map(xxh3_64_digest, segment.lower().split())) for segment in segments
    ]


def _deduplicate_within_rows(rows: RaggedArray) -> RaggedArray:
    values, offsets = rows
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return rows.where(is_first[:-1])
