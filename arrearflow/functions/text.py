"""Column functions for trimming, validating and cleaning text."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"

# Settings for `clean_text`: maximum field length, characters to replace with a space,
# characters to remove, and filler substrings in removal order.
MAX_TEXT_LENGTH = 32767
WORD_SEPARATORS = "$_"
JUNK_CHARACTERS = '\\|,"}@'
FILLER_SUBSTRINGS = ("     ????", "?", "yyyymmdd")

# ASCII transliterations of Latin letters that do not decompose into a base letter and an accent.
_LETTER_EXPANSIONS = {"ß": "ss", "æ": "ae", "œ": "oe", "þ": "th", "ĳ": "ij"}
_STROKED_LETTER_MAP = {
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ħ": "h",
    "ı": "i",
    "ł": "l",
    "ŧ": "t",
}
_LATIN_CODE_POINTS = (*range(0x41, 0x5B), *range(0xAA, 0x250), *range(0x1E00, 0x1F00))


def trim_to_null(text: Column) -> Column:
    """Trim surrounding spaces, tabs and line breaks, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    """Check whether `text` is non-empty and contains only ASCII digits."""
    return matches(text, "[0-9]+")


def without(text: Column, piece: str) -> Column:
    """Remove every occurrence of the substring `piece` in a single left-to-right pass."""
    return F.replace(text, F.lit(piece), F.lit(""))


def clean_text(text: Column) -> Column:
    """Clean free text of the separators, junk characters and filler that break delimited files."""
    cleaned = F.translate(
        F.substring(text, 1, MAX_TEXT_LENGTH),
        WORD_SEPARATORS + JUNK_CHARACTERS,
        " " * len(WORD_SEPARATORS),
    )
    for filler in FILLER_SUBSTRINGS:
        cleaned = without(cleaned, filler)
    return F.trim(cleaned)


def slug(name: Column) -> Column:
    """Convert `name` to lowercase ASCII, replacing each space with `_`.

    Accents are stripped from Latin letters. Any other non-ASCII character becomes `_`.
    """
    letter_map = _build_base_letter_map()
    normalized = F.translate(name, "".join(letter_map), "".join(letter_map.values()))
    for letter, expansion in _LETTER_EXPANSIONS.items():
        normalized = F.replace(normalized, F.lit(letter), F.lit(expansion))
    return F.regexp_replace(
        F.regexp_replace(normalized, r"\p{M}", ""), r" |\P{ASCII}", "_"
    )


def _build_base_letter_map() -> dict[str, str]:
    """Map each Latin letter to its lowercase base letter using Unicode decomposition."""
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, _LATIN_CODE_POINTS)):
        base = letter.lower()
        if base not in _LETTER_EXPANSIONS:
            base = unicodedata.normalize("NFKD", base)[0]
        letter_map[letter] = _STROKED_LETTER_MAP.get(base, base)
    return letter_map
