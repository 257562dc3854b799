"""Parse the errors reported by load steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.text import without

UNPARSED_CODE = "0"


def has_failed(error_text: Column) -> Column:
    """Check whether a step failed, i.e. has non-empty error text, regardless of its error code."""
    return error_text.isNotNull() & (error_text != "")


def parse_exception_columns(text: Column) -> dict[str, Column]:
    """`parsed`, `code` and `message` of an exception text such as `('boom', '[3.1]')`.

    A text of another shape is kept whole as the message, so that nothing is lost.
    """
    is_parseable = text.contains("[") & text.contains("(")
    return {
        "parsed": is_parseable,
        "code": F.when(is_parseable, extract_between(text, "[", "]")).otherwise(
            UNPARSED_CODE
        ),
        "message": F.when(is_parseable, extract_between(text, "(", ",")).otherwise(
            text
        ),
    }


def extract_between(text: Column, opening: str, closing: str) -> Column:
    """Extract the text from the first `opening` to the next `closing` or `opening`, removing `'`."""
    after_opening = F.split_part(text, F.lit(opening), F.lit(2))
    return without(F.substring_index(after_opening, closing, 1), "'")
