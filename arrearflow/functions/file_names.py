"""Classify delivered files and extract metadata from their names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearflow.functions.text import matches, trim_to_null

# Landing area naming conventions, as regexes that match the full file name.
RECORD_FILE_PATTERN = r"(?s:EACEMEX_.*\.(?:txt|TXT))"
CONTROL_FILE_PATTERN = r"(?s:(?!EACEMEX_).*\.(?:txt|TXT))"
ANY_FILE_PATTERN = "(?s:.*)"
EXTENSION_LENGTH = 4

# File routing destinations.
RECORDS = "records"
CONTROL = "control"
IGNORED = "ignored"


def is_record_file(name: Column) -> Column:
    """Check whether `name` identifies a fixed-width record file."""
    return matches(name, RECORD_FILE_PATTERN)


def is_control_file(name: Column) -> Column:
    """Check for a control file. Any non-record text file is assumed to declare a record count."""
    return matches(name, CONTROL_FILE_PATTERN)


def route(name: Column) -> Column:
    """Route a file to the record load or the control load, or mark it as ignored."""
    return (
        F.when(is_record_file(name), RECORDS)
        .when(is_control_file(name), CONTROL)
        .otherwise(IGNORED)
    )


def cutoff_piece(record_file_name: Column) -> Column:
    """Extract the file name's second `_`-delimited token, which starts with the cut-off."""
    return F.substring_index(F.substring_index(record_file_name, "_", 2), "_", -1)


def cutoff_columns(piece: Column) -> dict[str, Column]:
    """Extract the leading year and month from a `cutoff_piece`, without checking they are numeric."""
    return {
        "anio_corte": trim_to_null(F.substring(piece, 1, 4)),
        "mes_corte": trim_to_null(F.substring(piece, 5, 2)),
    }


def stem(name: Column) -> Column:
    """Extract the join key for record and control files: from the first `_` to the extension."""
    underscore_pos = F.instr(name, "_")
    length = F.length(name) - underscore_pos - EXTENSION_LENGTH
    return F.when(underscore_pos > 0, F.substring(name, underscore_pos + 1, length))
