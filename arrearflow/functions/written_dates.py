"""Validation of date strings in common human-readable formats.

The calendar rules are encoded in a single regular expression. Trying a list of date formats in
turn would give the same result, but Spark raises and catches an exception for each failed parse.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column

from arrearflow.functions.text import matches

_MONTH_NAMES = (
    "jan(?:uary)?",
    "feb(?:ruary)?",
    "mar(?:ch)?",
    "apr(?:il)?",
    "may",
    "june?",
    "july?",
    "aug(?:ust)?",
    "sep(?:t|tember)?",
    "oct(?:ober)?",
    "nov(?:ember)?",
    "dec(?:ember)?",
)
_WEEKDAY = "(?:mon|tue|wed|thu|fri|sat|sun|(?:mon|tues|wednes|thurs|fri|satur|sun)day)"

# Year patterns are (four-digit, two-digit) pairs.
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_EVERY_YEAR = ("(?!0000)[0-9]{4}", "[0-9]{2}")
_LEAP_YEAR = (
    f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)",
    f"(?:{_MULTIPLE_OF_FOUR}|00)",
)

# Valid (years, months, days) combinations in the Gregorian calendar.
_CALENDAR = (
    (_EVERY_YEAR, range(1, 13), range(1, 29)),
    (_EVERY_YEAR, (1, *range(3, 13)), (29, 30)),
    (_EVERY_YEAR, (1, 3, 5, 7, 8, 10, 12), (31,)),
    (_LEAP_YEAR, (2,), (29,)),
)

_DATE_SEPARATOR = r"(?:\s*+[-/.,]\s*+|\s++(?:of\s++)?)"
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_MINUTES = rf":{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:[.,][0-9]++)?)?"
_CLOCK = (
    rf"(?:(?:0?[0-9]|1[0-2])(?:{_MINUTES})?\s*+[ap]\.?m\.?|(?:{_HOUR}|[0-9]){_MINUTES})"
)
_COMPACT_CLOCK = f"{_HOUR}{_MINUTE_OR_SECOND}(?:{_MINUTE_OR_SECOND})?"
_ZONE = rf"\s*+(?:z|utc|gmt|[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?)"
_TIME = rf"(?:t|,?\s++(?:at\s++)?)(?:{_CLOCK}|{_COMPACT_CLOCK})(?:{_ZONE})?"


def is_written_date(text: Column) -> Column:
    """Check whether `text` represents a valid calendar day or month.

    Accepts year-month-day, day-month-year and month-day-year order; compact (`20220303`) or
    delimited formats; English month names (`3 Mar 22`, `March 3rd, 2022`); and an optional
    weekday, time of day and padding. A bare number, weekday or time is rejected.
    """
    return matches(text, _build_date_pattern())


@cache
def _build_date_pattern() -> str:
    full_dates = _any_of(
        pattern for rule in _CALENDAR for pattern in _full_date_patterns(*rule)
    )
    partial_dates = _any_of(
        pattern for rule in _CALENDAR for pattern in _partial_date_patterns(*rule)
    )
    return rf"(?i)\s*+(?:{_WEEKDAY}[.,]?\s++)?(?:{full_dates}(?:{_TIME})?|{partial_dates})\s*+"


def _full_date_patterns(
    years: tuple[str, str], months: Sequence[int], days: Sequence[int]
) -> list[str]:
    """Return regex patterns for full dates with the given years, months and days."""
    long_year, short_year = years
    year = _any_of(years)
    month_name = _month_name_pattern(months)
    day = _day_of_month_pattern(days)
    month = _any_of([_number_pattern(months), month_name])
    mm = _two_digit_pattern(months)
    dd = _two_digit_pattern(days)
    return [
        f"{long_year}{mm}{dd}(?:{_COMPACT_CLOCK})?",
        _DATE_SEPARATOR.join([year, month, day]),
        _DATE_SEPARATOR.join([day, month, year]),
        _DATE_SEPARATOR.join([month, day, year]),
        f"{month_name}{_DATE_SEPARATOR}{day}{_TIME}{_DATE_SEPARATOR}{long_year}",
        day + month_name + year,
        short_year + mm + dd,
        dd + mm + short_year,
        mm + dd + short_year,
    ]


def _partial_date_patterns(
    years: tuple[str, str], months: Sequence[int], days: Sequence[int]
) -> list[str]:
    """Return regex patterns for partial dates: a month and year, or a day and month name."""
    long_year = years[0]
    month_name = _month_name_pattern(months)
    day = _day_of_month_pattern(days)
    month = _any_of([_number_pattern(months), month_name])
    pairs = [
        (long_year, month),
        (month, long_year),
        (day, month_name),
        (month_name, day),
    ]
    return [_DATE_SEPARATOR.join(pair) for pair in pairs]


def _month_name_pattern(months: Sequence[int]) -> str:
    return _any_of(_MONTH_NAMES[month - 1] for month in months)


def _day_of_month_pattern(days: Sequence[int]) -> str:
    return _number_pattern(days) + "(?:st|nd|rd|th)?"


def _number_pattern(numbers: Sequence[int]) -> str:
    return _any_of(f"0?{number}" if number < 10 else str(number) for number in numbers)


def _two_digit_pattern(numbers: Sequence[int]) -> str:
    return _any_of(f"{number:02}" for number in numbers)


def _any_of(patterns: Iterator[str] | Sequence[str]) -> str:
    return f"(?:{'|'.join(patterns)})"
