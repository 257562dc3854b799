"""Tests for strict and lenient date parsing, using datetime and dateutil as references."""

from datetime import date, datetime
from itertools import product

import pytest
from dateutil import parser
from pyspark.sql import functions as F

from arrearflow.functions.dates import capture_date, capture_time
from arrearflow.functions.written_dates import is_written_date
from arrearflow.plans.payments import lenient_date_default
from tests.support import (
    run_duckdb_query,
    evaluate_column_function,
    collect_sorted_rows,
)

MONTHS = (
    "??? January Feb MARCH apr May June Jul August Sept Oct November Dec ???".split()
)
DATE_CANDIDATES = list(
    product([1899, 1900, 2000, 2023, 2024, 2099, 2100], range(14), range(33))
)


def date_or_none(year, month, day):
    try:
        return date(year, month, day)
    except ValueError:
        return None


def is_parseable(text):
    try:
        return bool(parser.parse(text))
    except (ValueError, TypeError, OverflowError):
        return False


def test_capture_date_parses_only_valid_dates_in_strict_format(spark):
    expected = {
        f"{d:02}/{m:02}/{y}": date_or_none(y, m, d) if 1900 <= y < 2100 else None
        for y, m, d in DATE_CANDIDATES
    }
    expected |= dict.fromkeys(
        ["1/1/2023", " 01/01/2023", "01/01/2023\n", "01-01-2023", "", None]
    )
    assert evaluate_column_function(spark, capture_date, list(expected)) == expected


def test_capture_time_accepts_time_in_session_timezone_dst_gap(spark, as_if_large):
    expected = {
        "02:30:00": datetime(2022, 3, 13, 2, 30),
        "24:00:00": None,
        "2:30:00": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda time: capture_time(F.lit("13/03/2022"), time), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "form",
    ["{y}{m:02}{d:02}", "{d} {name} {y}", "{name} {d}th, {y}", "{d:02}{name}{y} 23:59"],
)
def test_is_written_date_accepts_only_valid_calendar_dates(spark, form):
    expected = {
        form.format(y=y, m=m, d=d, name=MONTHS[m]): date_or_none(y, m, d) is not None
        for y, m, d in DATE_CANDIDATES
    }
    assert evaluate_column_function(spark, is_written_date, list(expected)) == expected


def test_is_written_date_matches_dateutil(spark):
    texts = [
        *[
            "2022-03-03",
            "2022/3/3",
            "31/08/2023",
            "08/31/2023",
            "3.3.22",
            "3 Mar 22",
            "220303",
        ],
        *[
            "20210205 ",
            " 2022-03-03T10:15:30Z",
            "2022-03-03 10:15:30.25+02:00",
            "20220303101530",
        ],
        *[
            "Thursday, March 3rd, 2022 at 4:05 pm",
            "Thu Mar 3 10:15:30 2022",
            "3rd of March 2022",
        ],
        *["March 2022", "2022-03", "03/2022", "March 3", "29 Feb 2024", "29 Feb 2023"],
        *[
            "13/13/2022",
            "31/04/2022",
            "2022-03-03 25:00",
            "2022011",
            "00000000",
            "yyyymmdd",
        ],
        *["", "   ", "N/D"],
    ]
    assert evaluate_column_function(spark, is_written_date, texts) == {
        text: is_parseable(text) for text in texts
    }


def test_is_written_date_rejects_bare_number_weekday_or_time(spark):
    assert not any(
        evaluate_column_function(
            spark, is_written_date, ["12", "Monday", "10:30"]
        ).values()
    )


def test_lenient_date_default_replaces_only_unparseable_values(spark, sample_dir):
    raw = run_duckdb_query(
        sample_dir, "SELECT row_id, fec_ini_desc_info FROM payment_rows ORDER BY row_id"
    )
    assert collect_sorted_rows(lenient_date_default(spark, sample_dir)) == [
        (row_id, text, False) if is_parseable(text) else (row_id, "19000101", True)
        for row_id, text in zip(*raw.to_pydict().values())
    ]
