"""Normalize text to a template by replacing numbers, names and units with typed placeholders.

    Alice walks 3.5 km a day.   ->   <name> walks <number> <unit> a <unit>

Case and punctuation are dropped. A name is a capitalised word that is not a common function word,
regardless of position, so a passage has the same template at the start or middle of a sentence.
"""

from __future__ import annotations

import struct
import unicodedata
from enum import IntEnum

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from arrearflow.llm.batches import RaggedArray
from arrearflow.llm.words import convert_words

# Numbers spelled out in English.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)

# Units of length, weight, volume, time, speed, temperature, money and proportion, in the singular.
UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yard mile mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l liter litre cup pint quart gallon sec second min minute hr hour day week month year
    mph kph degree celsius fahrenheit cent dollar euro peso rupee yen percent""".split()
)
UNIT_SIGNS = "$¢£¥€₹%°"

# English words that often start a sentence and should not be classified as names.
FUNCTION_WORDS = frozenset(
    """a after all an and are as at before but by can do does each every find for from given he her
    his how i if in is it its let of on or she since so that the their then there these they this
    to we what when where which while who why with you""".split()
)

_TOKEN = regex.compile(
    r"[[\p{L}\p{M}]--\p{Han}]++|\p{Han}|\d++(?:[.,:/]\d++)*+(?:(?:st|nd|rd|th)\b)?"
    f"|[{UNIT_SIGNS}]",
    regex.V1,
)


class TokenKind(IntEnum):
    """Token category, stored in the two lowest bits of the token's hash."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


KIND_MASK = 3

_PLACEHOLDERS = np.array(
    [xxh3_64_intdigest(f"<{kind.name}>".encode()) for kind in TokenKind], np.uint64
)

_KIND_BY_TOKEN = (
    dict.fromkeys(
        [*UNITS, *(f"{unit}s" for unit in UNITS), *UNIT_SIGNS], TokenKind.UNIT
    )
    | dict.fromkeys(NUMBER_WORDS, TokenKind.NUMBER)
    | dict.fromkeys(FUNCTION_WORDS, TokenKind.WORD)
)
_HASH = struct.Struct("Q")


def tokenize_with_kinds(text: str) -> list[tuple[str, TokenKind]]:
    """Split a text into case-folded tokens, each paired with its kind."""
    tokens = []
    for token in _TOKEN.findall(unicodedata.normalize("NFKC", text)):
        word, first_char = token.casefold(), token[0]
        default_kind = (
            TokenKind.NAME
            if first_char.isupper()
            else TokenKind.NUMBER if first_char.isdigit() else TokenKind.WORD
        )
        tokens.append((word, _KIND_BY_TOKEN.get(word, default_kind)))
    return tokens


def token_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the tokens of each text, storing each token's kind in the `KIND_MASK` bits."""
    return convert_words(texts, _hash_tokens, np.uint64)


def as_written(tokens: np.ndarray) -> np.ndarray:
    """Mask the kind bits so that token hashes compare case-insensitively."""
    return tokens | np.uint64(KIND_MASK)


def as_template(tokens: np.ndarray) -> np.ndarray:
    """Replace each number, name and unit hash with the placeholder hash for its kind."""
    kinds = tokens.view(np.int64) & KIND_MASK
    return np.where(kinds == TokenKind.WORD, tokens, _PLACEHOLDERS.take(kinds))


def _hash_tokens(segments: list[bytes]) -> list[bytes]:
    hashed_segments = []
    for segment in segments:
        hashes = bytearray()
        for word, kind in tokenize_with_kinds(segment.decode()):
            hashes += _HASH.pack(xxh3_64_intdigest(word.encode()) & ~KIND_MASK | kind)
        hashed_segments.append(bytes(hashes))
    return hashed_segments
