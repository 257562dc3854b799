"""Tests for the field standardisation rules, using synthetic edge case values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrearflow.functions.errors import parse_exception_columns
from arrearflow.functions.numbers import money
from arrearflow.functions.rules import NAMED_RULES, default_invalid_date
from arrearflow.functions.text import slug
from arrearflow.operators.standardise import standardise
from tests.support import (
    evaluate_column_function,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)

NINES = "9" * 15

EXAMPLES = {
    "keep": {" a ": " a ", None: None},
    "trim": {
        " a b ": "a b",
        "\t a \t": "\t a \t",
        "\xa0a ": "\xa0a",
        "  ": "",
        None: None,
    },
    "clean_text": {
        "  a$b_c\\|d     ????e?yyyymmdd ": "a b cde",
        "yyyy?mmdd": "",
        "yyyyyyyymmddmmdd": "yyyymmdd",
        "a$$$$_????b": "ab",
        '{"É@,}\t': "{É\t",
        "x" * 40_000: "x" * 32_767,
        None: None,
    },
    "slug": {
        "Año Nuevo É": "ano_nuevo_e",
        " 1ª [Ç]\t.TXT": "_1a_[c]\t.txt",
        "Straße Øst Æ": "strasse_ost_ae",
        "N\N{COMBINING TILDE}u 名": "nu__",
        None: None,
    },
    "remove_commas": {"1,234,5": "12345", ",": "", None: None},
    "remove_bank_marker": {"0353A0353": "A", "03035353": "0353", None: None},
    "add_feed_prefix": {"20230524": "RSUA20230524", "": "RSUA", None: None},
    "default_worker_number": {
        **dict.fromkeys([None, "Null", "None", " " * 4, " " * 8, " " * 11], NINES),
        **{text: text for text in ["", " " * 5, "NULL"]},
    },
    "default_folio": {
        None: "0",
        "": "0",
        " " * 8: "0",
        "Null": "0",
        " ": " ",
        "F1": "F1",
    },
    "default_incident_date": {
        "00000000": "99991231",
        "": "99991231",
        "20230230": "20230230",
    },
    "default_district": {"0": "99", "00": "00", " 0": " 0", None: None},
    "default_invalid_date": {
        **{text: text for text in ["20240229", "99991231", "00010101"]},
        **dict.fromkeys(
            ["20230229", "19000229", "00000101", "2023-01-16", "", None], "19000101"
        ),
    },
    "default_non_date": {
        "3 Mar 22": "3 Mar 22",
        "yyyymmdd": "19000101",
        None: "19000101",
    },
    "digits_or_zero": {
        **dict.fromkeys(["", "1.5", "-3", "12\n", " 1", "١٢"], "0"),
        **{text: text for text in ["012", "9" * 50, None]},
    },
    "packed_amount": {
        "001": Decimal("0.01"),
        "00z": Decimal("0.61"),
        "1Aa": Decimal("45.00"),
        "zzz!": Decimal("2383.27"),
        **dict.fromkeys(["0-0", "ab", " 01", None], 0),
    },
    "implied_decimals_1": {
        **{"0015": 1.5, "-2.5": -0.25, ".5": 0.05, "1e3": 100, "\t5.\n": 0.5},
        **dict.fromkeys(
            ["1,250", "00125-", "NaN", "Infinity", "1e999", "1d", "", None]
        ),
    },
    "implied_decimals_2": {"12345": 123.45},
    "implied_decimals_5": {"1": 0.00001},
    "implied_decimals_6": {"2500000": 2.5},
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_rule(spark, name):
    assert (
        evaluate_column_function(spark, NAMED_RULES[name], list(EXAMPLES[name]))
        == EXAMPLES[name]
    )


def test_slug_is_ascii_and_ignores_case(spark):
    letters = "".join(
        letter for letter in map(chr, range(0xC0, 0x140)) if letter.isalpha()
    )
    slugs = set(
        evaluate_column_function(
            spark, slug, [letters, letters.upper(), letters.lower()]
        ).values()
    )
    assert len(slugs) == 1
    assert slugs.pop().isascii()


def test_date_rule_accepts_custom_formats(spark):
    rule = default_invalid_date(["dd.MM.yyyy", "yyyy-MM"])
    assert evaluate_column_function(
        spark, rule, ["29.02.2024", "29x02x2024", "2024-02", "20240229"]
    ) == {
        "29.02.2024": "29.02.2024",
        "29x02x2024": "19000101",
        "2024-02": "2024-02",
        "20240229": "19000101",
    }


@pytest.mark.parametrize("formats", [[], ["yyMMdd"], ["yyyyMMddHH"], ["yyyy"]])
def test_date_rule_rejects_unsupported_formats(spark, formats):
    with pytest.raises(ValueError, match="format"):
        default_invalid_date(formats)(F.lit(""))


def test_money_is_exact_or_null(spark):
    amounts = {
        " -1,234.5 ": Decimal("-1234.50"),
        "1.234": None,
        "9" * 13: None,
        "+1": None,
    }
    assert evaluate_column_function(spark, money, list(amounts)) == amounts


def test_parse_exception_columns(spark):
    expected = {
        "('boom', '[3.1]')": (True, "3.1", "boom"),
        "[[2.3]] (('a', 1)": (True, "", ""),
        "('it's' [2.2": (True, "2.2", "its [2.2"),
        "boom [1.0]": (False, "0", "boom [1.0]"),
        "": (False, "0", ""),
    }
    parsed = evaluate_column_function(
        spark, lambda text: F.struct(*parse_exception_columns(text).values()), expected
    )
    assert parsed == expected


def test_standardise_chains_named_and_custom_rules_in_order(spark):
    df = make_dataframe(
        spark, [(1, "N?one", "x"), (2, " a_b ", "y")], "id int, folio string, z string"
    )
    rules = ["clean_text", "default_folio", F.reverse]
    result = standardise(df, {"folio": rules, "id": "keep"})
    assert result.columns == ["folio", "id"]
    assert collect_sorted_rows(result) == [("0", 1), ("b a", 2)]
    assert "Exchange" not in get_physical_plan(result)


def test_standardise_rejects_unknown_rule(spark):
    with pytest.raises(ValueError, match="unknown rule 'tidy'"):
        standardise(spark.range(1), {"id": "tidy"})
