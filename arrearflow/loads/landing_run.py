"""Load entry point: route each file in a landing folder to its loader."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.audit.trail import (
    INGEST_ERROR,
    PROCESSING_ERROR,
    AuditTrail,
    summarize_error,
)
from arrearflow.deadline import RUN_DEADLINE, deadline
from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.functions.file_names import CONTROL, IGNORED, RECORDS, route
from arrearflow.loads.controls import load_control_files
from arrearflow.loads.records import load_record_files
from arrearflow.operators.ranking import keep_last
from arrearflow.sinks.tables import append_by_name, ensure_table
from arrearflow.sources.faults import JOB_ERRORS, MOST_FAULTY_FILES
from arrearflow.sources.folder import LandingFolder

_LISTING_STEP = "list the landing folder"
_ATTEMPTS_SCHEMA = """
    file_id bigint, stored_name string, file_name string, arrived_at timestamp_ntz,
    rows_appended bigint, cause string, tried_at timestamp_ntz"""


@dataclass(frozen=True)
class LandingRun:
    """Loads record files through `staging_table`, and control files into `totals_table`.

    Loads append and are not idempotent; use `load_new_files` to load the remaining record files
    of an interrupted run. A run that reaches `time_limit` is audited immediately and continues
    unless `cancel_at_limit` is set. Set `tagged` if stored file names may include tags.
    `attempts_table` records the result for each file and is required by `retry`.
    """

    staging_table: str
    totals_table: str
    audit: AuditTrail
    time_limit: timedelta = RUN_DEADLINE
    cancel_at_limit: bool = False
    tagged: bool = False
    attempts_table: str | None = None

    def run(self, path: str, load_time: datetime | None = None) -> DataFrame:
        """Open and `load` the folder at `path`. Listing errors are audited and re-raised."""
        return self.load(self._open(path), load_time)

    def retry(self, path: str, load_time: datetime | None = None) -> DataFrame:
        """Load only the files in the folder that were unreadable on their latest attempt."""
        if self.attempts_table is None:
            raise ValueError("a retry needs the table of earlier attempts")
        folder, spark = self._open(path), self.audit.spark
        ensure_table(spark.createDataFrame([], _ATTEMPTS_SCHEMA), self.attempts_table)
        attempts = spark.table(self.attempts_table)
        failed = keep_last(attempts, ["stored_name"], ["tried_at"]).where(
            "cause IS NOT NULL"
        )
        to_retry = (
            folder.listing.join(failed, "stored_name", "left_semi")
            .select("file_id")
            .distinct()
        )
        file_ids = [file_id for (file_id,) in to_retry.take(MOST_FAULTY_FILES + 1)]
        if len(file_ids) > MOST_FAULTY_FILES:
            raise ValueError(
                "too many files to retry; load them as a folder of their own"
            )
        return self._load_routes(folder.only(file_ids), load_time)

    def load(
        self, folder: LandingFolder, load_time: datetime | None = None
    ) -> DataFrame:
        """Load `folder` and return each file's `route`, `rows_appended` and read failure `cause`.

        Unreadable files and folders with no usable files are audited and skipped.
        Table step failures are audited and re-raised.
        """
        if folder.listing.where(route(F.col("file_name")) != IGNORED).isEmpty():
            message = f"no usable file in {folder.path}"
            self.audit.early_failure(_LISTING_STEP, INGEST_ERROR, message)
        return self._load_routes(folder, load_time)

    def _open(self, path: str) -> LandingFolder:
        try:
            return LandingFolder.open(self.audit.spark, path, self.tagged)
        except (*JOB_ERRORS, FileNotFoundError, ValueError) as error:
            message = f"{type(error).__name__}: {summarize_error(error)}"
            self.audit.early_failure(_LISTING_STEP, INGEST_ERROR, message)
            raise

    def _load_routes(
        self, folder: LandingFolder, load_time: datetime | None
    ) -> DataFrame:
        """Run each route's loader. Control files are loaded even if the record load fails."""
        load_time = load_time or self.audit.started_at
        file_route = route(F.col("file_name"))
        routes = {
            name for (name,) in folder.listing.select(file_route).distinct().collect()
        }
        defaults = {
            "rows_appended": F.lit(0).cast("bigint"),
            "cause": F.lit(None).cast("string"),
        }
        file_results = folder.files().where(file_route == IGNORED).withColumns(defaults)
        with deadline(
            self.audit.spark, self.time_limit, self._audit_overdue, self.cancel_at_limit
        ):
            try:
                if RECORDS in routes:
                    attempts = load_record_files(
                        folder, self.staging_table, self.audit, load_time
                    )
                    file_results = file_results.unionByName(
                        self._noted(attempts, folder)
                    )
            finally:
                if CONTROL in routes:
                    attempts = load_control_files(
                        folder, self.totals_table, self.audit, load_time
                    )
                    file_results = file_results.unionByName(
                        self._noted(attempts, folder)
                    )
        return file_results.select(
            "file_id", "file_name", file_route.alias("route"), *defaults
        )

    def _noted(self, attempts: DataFrame, folder: LandingFolder) -> DataFrame:
        if self.attempts_table:
            entries = folder.listing.select("file_id", "stored_name").join(
                attempts, "file_id"
            )
            tried_at = timestamp_ntz_literal(datetime.now())
            append_by_name(
                entries.withColumn("tried_at", tried_at), self.attempts_table
            )
        return attempts

    def _audit_overdue(self) -> None:
        message = f"still running at the time limit of {self.time_limit}"
        self.audit.early_failure("wait for the loads", PROCESSING_ERROR, message)
