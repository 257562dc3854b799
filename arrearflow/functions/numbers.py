"""Numeric parsing functions. Invalid input returns null or a default instead of raising."""

from __future__ import annotations

import string
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.text import WHITE_SPACE, matches, without

# A packed amount encodes cents as three base-62 digits: 0-9, then A-Z, then a-z.
BASE62_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase
PACKED_WIDTH = 3

_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_MONEY = r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?"


def is_packed_amount(text: Column) -> Column:
    """Check whether `text` starts with three base-62 digits. Returns false for null."""
    return text.isNotNull() & text.rlike(rf"\A[0-9A-Za-z]{{{PACKED_WIDTH}}}")


def packed_amount(text: Column) -> Column:
    """Decode the base-62 amount in the first three characters, or return 0 if it is invalid."""
    cents = F.lit(0)
    for position in range(1, PACKED_WIDTH + 1):
        digit = F.instr(F.lit(BASE62_DIGITS), F.substring(text, position, 1)) - 1
        cents = cents * len(BASE62_DIGITS) + digit
    cents = F.when(is_packed_amount(text), cents).otherwise(0)
    return (cents * F.lit(Decimal("0.01"))).cast("decimal(10,2)")


def scaled_number(text: Column, implied_decimals: int) -> Column:
    """Parse `text` as a double and shift the decimal point left by `implied_decimals` places."""
    padding = f"[{WHITE_SPACE}]*"
    number = text.try_cast("double")
    is_valid = matches(text, padding + _DECIMAL_NUMBER + padding) & (
        F.abs(number) < float("inf")
    )
    return F.when(is_valid, number / float(10**implied_decimals))


def money(text: Column) -> Column:
    """Parse an amount such as `-1,234.50` as an exact decimal, or return null if it is invalid."""
    cleaned = F.trim(without(text, ","))
    return F.when(matches(cleaned, _MONEY), cleaned.try_cast("decimal(18,2)"))
