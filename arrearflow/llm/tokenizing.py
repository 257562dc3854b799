"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import zlib
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from arrearflow.llm.batches import RaggedArray
from arrearflow.llm.words import convert_words

# Token ids in binary columns are always little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Text with varied whitespace, used to check whether tokenization crosses word boundaries.
_WHITESPACE_PROBE_TEXT = "It's a  test.\nOf\n\nall \n gaps:\r\n\tin  \n\n  12 345, of the (same) kind!\n\n# é \n"


@dataclass(frozen=True)
class Encoder:
    """A tokenizer and its end-of-document id, serialized to the executors with each task.

    With `special_as_text`, strings such as `<|endoftext|>` inside a text are encoded as ordinary
    text; otherwise they map to their special token ids, which is the library default.
    """

    packed_definition: bytes = field(repr=False)
    end_id: int
    special_as_text: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> Encoder:
        """Load the tokenizer file `name` from `folder`, which defaults to `$TOKENIZER_DIR`."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        return cls(zlib.compress(definition, 1), end_id, special_as_text)

    def greatest_id(self) -> int:
        """Return the maximum token id that an encoded document can contain."""
        return max(self.end_id, *_load_tokenizer(self).get_vocab().values())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, followed by the end id.

        The ids match the library's output for the full text. If a probe shows that tokenization
        does not cross word boundaries, each distinct word is encoded only once.
        """
        ids = (
            self._word_by_word(texts)
            if _supports_wordwise_encoding(self)
            else self._at_once(texts)
        )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        )
        return RaggedArray(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text as packed unsigned 32-bit token ids, without an end id."""
        encode = _load_tokenizer(self).encode
        return [
            array("I", encode(text.decode(), add_special_tokens=False).ids).tobytes()
            for text in texts
        ]

    def _word_by_word(self, texts: pa.Array) -> RaggedArray:
        return convert_words(texts, self, np.uint32, cut_marks=True)

    def _at_once(self, texts: pa.Array) -> RaggedArray:
        ids = self(texts.cast(pa.large_binary()).to_pylist())
        return RaggedArray.from_bytes(pa.array(ids, pa.large_binary()), np.uint32)


@lru_cache(maxsize=1)
def _load_tokenizer(encoder: Encoder) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(zlib.decompress(encoder.packed_definition))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = encoder.special_as_text
    return tokenizer


@lru_cache(maxsize=1)
def _supports_wordwise_encoding(encoder: Encoder) -> bool:
    added_tokens = [
        token.content
        for token in _load_tokenizer(encoder).get_added_tokens_decoder().values()
    ]
    probe_texts = pa.array(
        [
            _WHITESPACE_PROBE_TEXT,
            *(f"a\n\n{token}  b{token}." for token in added_tokens),
        ]
    )
    return np.array_equal(
        encoder._word_by_word(probe_texts).values, encoder._at_once(probe_texts).values
    )
