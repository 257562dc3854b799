"""Detect unreadable files in a landing folder and report the cause of each failure."""

from __future__ import annotations

import re
from dataclasses import replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.sources.direct_reads import HIDDEN_NAME_PATTERN, find_open_errors
from arrearflow.sources.folder import LandingFolder

# Python exceptions raised by a failed Spark job.
JOB_ERRORS = (PySparkException, Py4JJavaError)

# Above this many unreadable files, assume a storage failure and abort the load.
MOST_FAULTY_FILES = 100_000

# Maps each unreadable delivery's `file_id` to the cause of the error.
ReadErrors = dict[int, str]

_BYTE_ORDER_MARK_SIZE = 3


def unopenable(folder: LandingFolder, name_pattern: str) -> ReadErrors:
    """Probe matching deliveries in parallel and return errors for missing or inaccessible ones."""
    return _collect_read_errors(
        find_open_errors(folder.listing_of(name_pattern), folder.path)
    )


def identify_failed_file(folder: LandingFolder, error: Exception) -> ReadErrors:
    """Return the delivery read error behind a job failure, or an empty dict for other failures."""
    match = re.search(
        r"FAILED_READ_FILE.*? file [^{\n]*?/([^/\s]+)\.\s(.*)", str(error)
    )
    failed_file = (
        match and folder.listing.where(F.col("stored_name") == match[1]).first()
    )
    if not failed_file:
        return {}
    causes = re.findall(r"Caused by: (?:\w+\.)*(.*)", str(error)) or [match[2]]
    return {failed_file.file_id: re.sub(r"\w+:/\S*/", "", causes[-1]).strip()}


def find_truncated_files(
    folder: LandingFolder, name_pattern: str, known_errors: ReadErrors
) -> ReadErrors:
    """Find deliveries that yield too few bytes when errors are ignored, skipping `known_errors`."""
    reader = folder.scan.sparkSession.read.options(
        lineSep="\n", ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    permissive_folder = replace(folder, scan=reader.text(folder.path)).skipping(
        known_errors
    )
    bytes_per_file = (
        permissive_folder.scan_of(name_pattern)
        .groupBy(F.col("_metadata.file_name").alias("stored_name"))
        .agg(F.sum(F.octet_length("value") + 1).alias("bytes_read"))
    )
    bytes_read = F.zeroifnull("bytes_read")
    cause = F.format_string(
        "reading broke off after %d of %d bytes", bytes_read, "length"
    )
    return _collect_read_errors(
        permissive_folder.listing_of(name_pattern)
        .where(~F.col("stored_name").rlike(HIDDEN_NAME_PATTERN))
        .join(bytes_per_file, "stored_name", "left")
        .where(bytes_read + _BYTE_ORDER_MARK_SIZE < F.col("length"))
        .select("file_id", cause)
    )


def _collect_read_errors(errors_df: DataFrame) -> ReadErrors:
    errors = errors_df.limit(MOST_FAULTY_FILES + 1).toArrow()
    if len(errors) > MOST_FAULTY_FILES:
        raise OSError(
            f"more than {MOST_FAULTY_FILES} files cannot be read: {errors[1][0]}"
        )
    return dict(zip(*errors.to_pydict().values()))
