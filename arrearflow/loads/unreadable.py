"""Skip unreadable files so that they do not fail the whole load."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from arrearflow.audit.trail import AuditTrail
from arrearflow.session import settings
from arrearflow.sources import faults
from arrearflow.sources.folder import LandingFolder

Result = TypeVar("Result")

# Most deliveries are a few kilobytes. With Spark's default 4 MB file open cost, each task would get
# only 32 files, and the overhead of task startup and shuffle files would exceed the read time.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}


def run_on_readable_files(
    job: Callable[[LandingFolder], Result], folder: LandingFolder, name_pattern: str
) -> tuple[Result, DataFrame]:
    """Run an idempotent `job` on the files matching `name_pattern`, skipping unreadable ones.

    Files that cannot be opened are excluded up front, so most folders are read once. If a file
    fails mid-read, one extra scan finds all other truncated files and the job is retried. The job
    itself never ignores read errors, so a file is never partially loaded.

    Returns the job's result and a DataFrame with the `file_id` and `cause` of each skipped file.
    """
    spark = folder.scan.sparkSession
    bad_files = faults.unopenable(folder, name_pattern)
    needs_scan = False
    while True:
        try:
            with settings(spark, _SMALL_FILE_SETTINGS):
                if needs_scan:
                    bad_files |= faults.find_truncated_files(
                        folder, name_pattern, bad_files
                    )
                result = job(folder.skipping(bad_files))
        except faults.JOB_ERRORS as error:
            if not (
                failed_file := faults.identify_failed_file(
                    folder.skipping(bad_files), error
                )
            ):
                raise
            bad_files, needs_scan = bad_files | failed_file, True
        else:
            schema = pa.schema({"file_id": pa.int64(), "cause": pa.string()})
            skipped_files = pa.table(
                [list(bad_files), list(bad_files.values())], schema=schema
            )
            return result, spark.createDataFrame(skipped_files)


def audit_unreadable(outcomes: DataFrame, audit: AuditTrail, error_code: str) -> None:
    """Write an audit entry with the file name and cause for each file with a non-null `cause`."""
    failed_files = outcomes.where("cause IS NOT NULL")
    if audit.table and failed_files.count():
        audit.file_failures(failed_files, "read a landing file", error_code)
