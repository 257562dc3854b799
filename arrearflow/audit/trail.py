"""Audit logging for running jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.audit.entries import (
    AUDIT_COLUMNS,
    FINAL_LAYER,
    SOURCE_NAME,
    STAGING_LAYER,
    build_landing_entries,
    build_table_entries,
)
from arrearflow.deadline import exempt_from_deadlines
from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.operators.ordered import with_global_row_number
from arrearflow.sinks.tables import append_by_name, ensure_table

# Error catalog codes used by these jobs.
SUCCESS = "0"
PROCESSING_ERROR = "1.0"
LOAD_ERROR = "2.2"
EXPORT_ERROR = "3.1"
INGEST_ERROR = "3.2"

# New ids continue from the table's max id, so appends must be serialised across threads.
_APPEND_LOCK = threading.Lock()


@dataclass(frozen=True)
class AuditTrail:
    """Logs the steps of a single process run to `table`. Auditing is disabled if `table` is unset.

    `error_types` is the error catalog; its `error_label` is prepended to the error text. Set
    `store_assigns_ids` if the table generates its own `id`, e.g. with an identity column.
    """

    spark: SparkSession
    table: str | None
    process_name: str = "carga"
    started_at: datetime = field(default_factory=datetime.now)
    error_types: DataFrame | None = None
    store_assigns_ids: bool = False

    def append(self, entries: DataFrame, order_by: Sequence[str]) -> None:
        """Append `entries` by column name, with ids continuing from the max id in `order_by` order.

        Columns other than the 18 audit fields, such as `file_id`, are stored if the table has them.
        """
        if self.table:
            with exempt_from_deadlines(self.spark):
                self.append_numbered(
                    with_global_row_number(entries, order_by, "id"), F.col("id")
                )

    def append_numbered(self, entries: DataFrame, row_number: Column) -> None:
        """Like `append`, for entries that already have a consecutive, 1-based `row_number`."""
        if not self.table:
            return
        with exempt_from_deadlines(self.spark), _APPEND_LOCK:
            row_number = row_number.cast("bigint")
            ensure_table(
                entries.select(row_number.alias("id"), *AUDIT_COLUMNS), self.table
            )
            self.spark.catalog.refreshTable(self.table)
            existing_entries = self.spark.table(self.table)
            extra_columns = (set(entries.columns) & set(existing_entries.columns)) - {
                "id",
                *AUDIT_COLUMNS,
            }
            columns = [*AUDIT_COLUMNS, *extra_columns]
            if "id" in existing_entries.columns and not self.store_assigns_ids:
                max_id = F.zeroifnull(existing_entries.agg(F.max("id")).scalar())
                columns.append((max_id + row_number).alias("id"))
            append_by_name(entries.select(*columns), self.table)

    @contextmanager
    def table_step(
        self, target: str, error_code: str = PROCESSING_ERROR
    ) -> Iterator[None]:
        """Audit the block as a step that writes `target`, recording the resulting row count.

        If the block fails, the entry is logged with `error_code` and the exception is re-raised.
        """
        started_at = datetime.now()
        with self.on_failure(target, error_code):
            yield
        self._record(target, SUCCESS, "", started_at)

    @contextmanager
    def on_failure(
        self, target: str, error_code: str = PROCESSING_ERROR
    ) -> Iterator[None]:
        """Like `table_step`, but write an entry only if the block fails."""
        get_audited_table_name(target)
        started_at = datetime.now()
        try:
            yield
        except Exception as error:
            self._record(target, error_code, summarize_error(error), started_at)
            raise

    def early_failure(self, step_name: str, error_code: str, error_text: str) -> None:
        """Audit a failure that has no target table."""
        single_row_df = self.spark.range(1, numPartitions=1)
        step = self._early(single_row_df, step_name, error_code, F.lit(error_text))
        self.append_numbered(build_landing_entries(step), F.lit(1))

    def file_failures(self, files: DataFrame, step_name: str, error_code: str) -> None:
        """Audit a failure for each row of `files`, using its `file_id`, `file_name` and `cause`."""
        error_text = F.concat_ws(": ", "file_name", "cause")
        steps = self._early(files, step_name, error_code, error_text)
        self.append(build_landing_entries(steps, ["file_id"]), ["file_id"])

    def as_steps(
        self, df: DataFrame, error_code: str, error_text: Column, started_at: datetime
    ) -> DataFrame:
        """Add this run's step columns to each row, using the current time as the end time."""
        return df.withColumns(
            {
                "process_name": F.lit(self.process_name),
                "run_started_at": timestamp_ntz_literal(self.started_at),
                "step_started_at": timestamp_ntz_literal(started_at),
                "step_ended_at": timestamp_ntz_literal(datetime.now()),
                "error_code": F.lit(error_code),
                "error_label": F.lit(self._label(error_code)),
                "error_text": error_text,
            }
        )

    def row_count(self, table: str) -> int:
        """Return the table's current row count, or 0 if it does not exist."""
        if not self.spark.catalog.tableExists(table):
            return 0
        with exempt_from_deadlines(self.spark):
            # Spark's cached file listing for the table is stale after a failed write.
            self.spark.catalog.refreshTable(table)
            return self.spark.table(table).count()

    def _record(
        self, target: str, error_code: str, error_text: str, started_at: datetime
    ) -> None:
        if self.table:
            table_stats = self.spark.range(1, numPartitions=1).select(
                F.lit(get_audited_table_name(target)).alias("target_table"),
                F.lit(self.row_count(target)).cast("bigint").alias("row_count"),
            )
            step = self.as_steps(table_stats, error_code, F.lit(error_text), started_at)
            self.append_numbered(build_table_entries(step), F.lit(1))

    def _early(
        self, df: DataFrame, step_name: str, error_code: str, error_text: Column
    ) -> DataFrame:
        step_fields = {"step_name": F.lit(step_name), "source_name": F.lit(SOURCE_NAME)}
        return self.as_steps(df, error_code, error_text, self.started_at).withColumns(
            step_fields
        )

    def _label(self, error_code: str) -> str:
        """Look up the error label. Unknown codes get an empty one, so they are still audited."""
        if self.error_types is None or error_code == SUCCESS:
            return ""
        with exempt_from_deadlines(self.spark):
            catalog_row = self.error_types.where(
                F.col("error_code") == error_code
            ).first()
        return (catalog_row and catalog_row.error_label) or ""


def get_audited_table_name(target: str) -> str:
    """Return `target` as `database.table`, validating that it is in the staging or final layer."""
    database_and_table = target.split(".")[-2:]
    if "." not in target or not database_and_table[0].startswith(
        (STAGING_LAYER, FINAL_LAYER)
    ):
        raise ValueError(
            f"{target} is not in a database that starts with {STAGING_LAYER} or {FINAL_LAYER}"
        )
    return ".".join(database_and_table)


def summarize_error(error: Exception) -> str:
    """Return the error message on a single line, unwrapping JVM exceptions raised through Py4J."""
    cause = getattr(error, "java_exception", None)
    message = str(error) if cause is None else cause.getMessage()
    return " ".join((message or "").split()) or type(error).__name__
