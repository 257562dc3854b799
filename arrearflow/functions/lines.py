"""Parse individual lines of record files, control files and delimited files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.text import matches, without

# Line number and prefix of the declared record count in a control file.
TOTAL_LINE_NO = 4
TOTAL_LABEL = "REG. ESC EN ARCH   :"

_QUOTED_VALUE = r'"(?:[^"\\]++|\\.)*+"'

# Spark's CSV parser fails on a line with more values than this.
_MAX_PARSED_VALUES = 20_480


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    # The comparison short-circuits on the first character, so most lines skip the regex.
    return (line < "!") & matches(line, "[ \t]*")


def extract_record(line: Column) -> Column:
    """Extract the record: the text inside enclosing quotes, or otherwise up to the first comma."""
    is_quoted = line.startswith('"') & matches(line, r'"[^"\\]*"')
    unquoted = F.substring(line, 2, F.length(line) - 2)
    before_comma = F.substring_index(line, ",", 1)
    return (
        F.when(is_quoted, unquoted)
        .when(line.contains(","), before_comma)
        .otherwise(line)
    )


def extract_total_text(line: Column) -> Column:
    """Extract the raw value from a control file's total line, without validating it."""
    return F.trim(without(line, TOTAL_LABEL))


def parse_declared_total(line: Column) -> Column:
    """Parse the record count from a control file's total line, returning null if it is invalid."""
    text = extract_total_text(line)
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def parse_delimited_line(
    line: Column, columns: Sequence[str], delimiter: str
) -> Column:
    """Parse a delimited line by position into a struct of strings, dropping extra values."""
    schema = ", ".join("`" + name.replace("`", "``") + "` string" for name in columns)
    separator = re.escape(delimiter)
    value_pattern = rf"(?>{_QUOTED_VALUE}(?:{separator}|\z)|.*?(?:{separator}|\z))"
    truncated_line = F.regexp_extract(
        line, rf"(?s)\A{value_pattern}{{{len(columns)}}}", 0
    )
    csv_line = F.when(F.octet_length(line) < _MAX_PARSED_VALUES, line).otherwise(
        truncated_line
    )
    return F.from_csv(csv_line, schema, {"sep": delimiter})


def count_delimited_values(line: Column, delimiter: str) -> Column:
    """Count the values in a delimited line, ignoring delimiters inside quotes."""
    separator = re.escape(delimiter)
    quoted_pattern = rf"(?s)(?<=\A|{separator}){_QUOTED_VALUE}(?={separator}|\z)"
    stripped_line = F.when(
        line.contains('"'), F.regexp_replace(line, quoted_pattern, "")
    ).otherwise(line)
    return F.regexp_count(stripped_line, F.lit(separator)) + 1
