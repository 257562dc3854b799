"""Rules for standardising raw payment fields.

A rule is any `Column -> Column` function, so callers can supply their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.dates import ALL_YEARS, parse_date_strict
from arrearflow.functions.numbers import packed_amount, scaled_number
from arrearflow.functions.text import clean_text, is_digits, slug, without
from arrearflow.functions.written_dates import is_written_date

Rule = Callable[[Column], Column]

# Markers that the feed uses for missing values, in addition to null.
MISSING_WORKER_NUMBERS = ("Null", "None", " " * 4, " " * 8, " " * 11)
MISSING_FOLIOS = ("Null", "None", "", " " * 8)
MISSING_DATES = (*MISSING_FOLIOS, "00000000")

# Agreed sentinel values for missing and invalid data.
UNKNOWN_WORKER = "999999999999999"
UNKNOWN_DISTRICT = "99"
OPEN_ENDED_DATE = "99991231"
INVALID_DATE = "19000101"

# The marker that banks add to payment identifiers, and the prefix of the feed's file names.
BANK_MARKER = "0353"
FEED_PREFIX = "RSUA"


@dataclass(frozen=True)
class DefaultRule:
    """A rule that substitutes `value` wherever the `replaces` predicate is true."""

    value: str
    replaces: Callable[[Column], Column]

    def __call__(self, text: Column) -> Column:
        return F.when(self.replaces(text), self.value).otherwise(text)


def default_missing(value: str, missing_markers: Sequence[str]) -> DefaultRule:
    """Build a rule that replaces null and any of `missing_markers` with `value`."""
    return DefaultRule(value, lambda text: text.isNull() | text.isin(*missing_markers))


def default_invalid_date(formats: Sequence[str] = ("yyyyMMdd",)) -> DefaultRule:
    """Build a rule that keeps valid dates in any of `formats` and defaults to `INVALID_DATE`."""
    if not formats:
        raise ValueError("at least one date format is needed")

    def is_invalid(text: Column) -> Column:
        return F.coalesce(
            *[parse_date_strict(text, fmt, ALL_YEARS) for fmt in formats]
        ).isNull()

    return DefaultRule(INVALID_DATE, is_invalid)


def implied_decimals(scale: int) -> Rule:
    """Build a rule that parses a number with `scale` implied decimal places."""
    return partial(scaled_number, implied_decimals=scale)


def add_feed_prefix(name: Column) -> Column:
    """Prefix a source file name with `FEED_PREFIX`, as downstream consumers expect."""
    return F.concat(F.lit(FEED_PREFIX), name)


default_worker_number = default_missing(UNKNOWN_WORKER, MISSING_WORKER_NUMBERS)
default_folio = default_missing("0", MISSING_FOLIOS)
default_incident_date = default_missing(OPEN_ENDED_DATE, MISSING_DATES)
default_district = DefaultRule(UNKNOWN_DISTRICT, lambda text: text.eqNullSafe("0"))
default_non_date = DefaultRule(
    INVALID_DATE, lambda text: text.isNull() | ~is_written_date(text)
)
digits_or_zero = DefaultRule("0", lambda text: text.isNotNull() & ~is_digits(text))

# Rule registry, keyed by the names used in configuration files.
NAMED_RULES: dict[str, Rule] = {
    "keep": lambda text: text,
    "trim": F.trim,
    "clean_text": clean_text,
    "slug": slug,
    "remove_commas": partial(without, piece=","),
    "remove_bank_marker": partial(without, piece=BANK_MARKER),
    "add_feed_prefix": add_feed_prefix,
    "default_worker_number": default_worker_number,
    "default_folio": default_folio,
    "default_incident_date": default_incident_date,
    "default_district": default_district,
    "default_invalid_date": default_invalid_date(),
    "default_non_date": default_non_date,
    "digits_or_zero": digits_or_zero,
    "packed_amount": packed_amount,
    **{f"implied_decimals_{scale}": implied_decimals(scale) for scale in range(1, 10)},
}
