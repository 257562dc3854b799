"""Word-level text conversion, cached so that each distinct word is converted only once.

Most words in a corpus are repeats. A vectorized lookup is much cheaper than running a
tokenizer, regex or hash function on every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrearflow.llm.batches import RaggedArray

# Maps words to their values, serialized as bytes. Converters that compare equal share a cache.
Converter = Callable[[list[bytes]], list[bytes]]

# Cache limits per Python worker: word count and bytes per word. Roughly 25 MB for prose.
CACHED_WORDS, LONGEST_CACHED_WORD = 800_000, 48

# UTF-8 bytes that can start a control character, whitespace or a special token.
_MAY_START_NO_WORD = np.isin(
    np.arange(256), [*range(0x21), *b"<[", 0xC2, 0xE1, 0xE2, 0xE3]
)

# Punctuation that never appears in a special token or a contraction.
_IS_MARK = bytes(chr(byte) in '!"#$%&)*,.:;?' for byte in range(256))

# An odd multiplier, 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def convert_words(
    texts: pa.Array, converter: Converter, dtype: type, cut_marks: bool = False
) -> RaggedArray:
    """Apply `converter` to the words of each text and concatenate the values per text.

    Texts are split before every space or line feed that is directly followed by an ordinary
    character, so a "word" includes its leading separator and no bytes are lost. With `cut_marks`,
    punctuation is also split from a preceding Latin letter, giving far fewer distinct words.
    """
    data, text_offsets = RaggedArray.from_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    separators = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    is_boundary[separators[~_MAY_START_NO_WORD[data[separators + 1]]]] = True
    # Don't split at a trailing separator: the byte after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    if cut_marks:
        is_boundary[_find_punctuation_after_letters(data)] = True
    boundaries = np.flatnonzero(is_boundary)

    words = RaggedArray(data, boundaries).to_bytes().dictionary_encode()
    converted = _get_word_cache(converter).values_of(words.dictionary)
    values, word_offsets = RaggedArray.from_bytes(converted.take(words.indices), dtype)
    return RaggedArray(values, word_offsets[np.searchsorted(boundaries, text_offsets)])


def iter_ngram_hashes(
    hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to `max_length` with the n-gram hash at every position.

    The caller must discard n-grams that extend past the end of a row or of the array. The yielded
    array is overwritten on each iteration.
    """
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for length in range(1, max_length + 1):
        last_word_hashes = hashes[length - 1 :]
        ngram_hashes[: len(last_word_hashes)] ^= last_word_hashes
        ngram_hashes *= _MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        yield length, ngram_hashes


def remaining_in_row(rows: RaggedArray) -> np.ndarray:
    """Return the number of values from each position to the end of its row, inclusive."""
    return np.repeat(rows.offsets[1:], rows.lengths()) - np.arange(len(rows.values))


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    positions = (
        np.flatnonzero(np.frombuffer(data[2:].tobytes().translate(_IS_MARK), bool)) + 2
    )
    prev_lower = data[positions - 1] | 0x20
    # U+00C0 to U+00FF are all letters except the multiplication and division signs.
    is_accented = (data[positions - 2] == 0xC3) & (prev_lower != 0xB7)
    return positions[
        is_accented | ((prev_lower >= ord("a")) & (prev_lower <= ord("z")))
    ]


class _WordCache:
    """Word-to-value cache backed by two Arrow arrays, which use a fifth of a dict's memory."""

    def __init__(self, converter: Converter):
        self._convert = converter
        self._words = self._values = pa.array([], pa.binary())

    def values_of(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))

        words = distinct_words.take(misses)
        values = pa.array(
            self._convert(words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        result = pa.concat_arrays([self._values, values]).take(slots)
        self._remember(words, values)
        return result

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        # Evict the newest entries first: words first seen later are likely to be rarer.
        is_full = len(self._words) + len(words) > CACHED_WORDS
        retained = slice(3 * CACHED_WORDS // 4 if is_full else None)
        is_cacheable = pc.less_equal(pc.binary_length(words), LONGEST_CACHED_WORD)
        self._words = pa.concat_arrays(
            [self._words[retained], words.filter(is_cacheable)]
        )
        self._values = pa.concat_arrays(
            [self._values[retained], values.filter(is_cacheable)]
        )


_get_word_cache = lru_cache(maxsize=1)(_WordCache)
