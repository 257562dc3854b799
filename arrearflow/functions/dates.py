"""Strict date and time parsing, independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.text import matches

# Regex patterns for the accepted year ranges.
BUSINESS_YEARS = "(?:19|20)[0-9]{2}"
ALL_YEARS = "(?!0000)[0-9]{4}"

_CAPTURE_FORMAT = "dd/MM/yyyy"
_FORMAT_PARTS = re.compile("(yyyy|MM|dd)")
_CLOCK_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date_strict(
    text: Column, date_format: str, year_pattern: str = BUSINESS_YEARS
) -> Column:
    """Parse `text` as a date, returning null unless it matches `date_format` exactly.

    A format consists of `yyyy`, `MM`, optionally `dd`, and separators. Without `dd` the result
    is the first day of the month. Padding, missing leading zeros and invalid days return null.
    """
    return _to_iso_date_string(text, date_format, year_pattern).try_cast("date")


def period_start(periodo: Column) -> Column:
    """Return the first day of the month the debt is owed for."""
    return parse_date_strict(periodo, "yyyyMM")


def cutoff_start(anio_corte: Column, mes_corte: Column) -> Column:
    """Return the first day of a cut-off month."""
    return parse_date_strict(F.concat(anio_corte, F.lit("-"), mes_corte), "yyyy-MM")


def movement_date(fec_movto: Column) -> Column:
    """Parse the date on which a movement occurred."""
    return parse_date_strict(fec_movto, "yyyy-MM-dd")


def capture_date(fec_captura: Column) -> Column:
    """Parse the date on which a user entered a movement."""
    return parse_date_strict(fec_captura, _CAPTURE_FORMAT)


def capture_delay_days(fec_movto: Column, fec_captura: Column) -> Column:
    """Return the days from movement date to capture date, or null if either is invalid."""
    return F.datediff(capture_date(fec_captura), movement_date(fec_movto))


def is_clock_time(text: Column) -> Column:
    """Check whether `text` is a time of day from 00:00:00 to 23:59:59."""
    return matches(text, _CLOCK_TIME)


def capture_time(fec_captura: Column, hora_captura: Column) -> Column:
    """Parse the capture timestamp, returning null if the date or time is invalid."""
    iso_date = _to_iso_date_string(fec_captura, _CAPTURE_FORMAT, BUSINESS_YEARS)
    timestamp = F.concat(iso_date, F.lit(" "), hora_captura).try_cast("timestamp_ntz")
    return F.when(is_clock_time(hora_captura), timestamp)


def format_load_time(load_time: datetime) -> Column:
    """Format a load time as stored in the tables: yyyy-MM-dd HH:mm:ss.ffffff."""
    return F.lit(
        load_time.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a timestamp literal without a time zone."""
    return format_load_time(timestamp).cast("timestamp_ntz")


def _to_iso_date_string(text: Column, date_format: str, year_pattern: str) -> Column:
    """Reformat `text` as yyyy-MM-dd, which Spark parses fastest; null on a format mismatch."""
    tokens = _FORMAT_PARTS.split(date_format)
    parts = sorted(tokens[1::2])
    separators = "".join(tokens[::2])
    if parts not in (["MM", "yyyy"], ["MM", "dd", "yyyy"]) or any(
        map(str.isalpha, separators)
    ):
        raise ValueError(
            f"a date format takes yyyy, MM, dd and separators, not {date_format!r}"
        )

    def extract_part(name: str) -> Column:
        if name not in parts:
            return F.lit("01")
        return F.substring(text, date_format.index(name) + 1, len(name))

    part_patterns = {
        "yyyy": year_pattern,
        "MM": "(?:0[1-9]|1[0-2])",
        "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    }
    date_pattern = "".join(
        part_patterns.get(token, re.escape(token)) for token in tokens
    )
    iso_date = (
        text
        if date_format == "yyyy-MM-dd"
        else F.concat_ws("-", *map(extract_part, part_patterns))
    )
    return F.when(matches(text, date_pattern), iso_date)
