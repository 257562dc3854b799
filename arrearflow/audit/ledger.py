"""Per-file audit entries for a load.

Files are loaded in one batch but audited as if loaded sequentially in `file_id` order. Each entry
records the table's row count after that file. The counts are computed as a running total over the
files, so no table is counted more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.audit.entries import build_table_entries
from arrearflow.audit.trail import (
    PROCESSING_ERROR,
    SUCCESS,
    AuditTrail,
    get_audited_table_name,
)
from arrearflow.functions.lines import is_blank, extract_record
from arrearflow.layout import MOVEMENT_LAYOUT
from arrearflow.operators.ordered import with_global_row_number, with_running_total
from arrearflow.session import checkpoint
from arrearflow.sources.landing import Landing

_FILES_PER_BLOCK = 100_000


@contextmanager
def file_steps(
    files: DataFrame,
    target_table: str,
    audit: AuditTrail,
    staging_table: str | None = None,
    error_code: str = PROCESSING_ERROR,
) -> Iterator[None]:
    """Audit a block that appends `rows_appended` rows to `target_table` for each of `files`.

    If `staging_table` is given, each file also gets a staging entry. The first of these is
    written before the block runs, so a run that crashes inside it shows as incomplete.
    """
    if not audit.table:
        yield
        return
    started_at = datetime.now()
    steps = checkpoint(
        _build_file_steps(
            files, staging_table, target_table, audit.row_count(target_table)
        )
    )
    step_number = F.col("number")
    n_prewritten = 1 if staging_table else 0
    if n_prewritten:
        audit.append_numbered(
            _build_success_entries(
                steps.where(step_number == 1), audit, audit.started_at
            ),
            step_number,
        )
    with audit.on_failure(target_table, error_code):
        yield
    remaining_entries = _build_success_entries(
        steps.where(step_number > n_prewritten), audit, started_at
    )
    audit.append_numbered(remaining_entries, step_number - n_prewritten)


def append_run_audit_entries(
    landing: Landing,
    staging_table: str,
    final_table: str,
    totals_table: str,
    audit: AuditTrail,
) -> DataFrame:
    """Append the audit entries for a successful run into empty tables, without loading any data.

    Each record file gets a staging and a final step; each control file gets a totals table step.
    Returns the entries with their `file_id`.
    """
    keys_per_file = (
        landing.lines.where(~is_blank(F.col("line")))
        .withColumn("record", extract_record(F.col("line")))
        .groupBy("file_id")
        .agg(F.count_distinct(MOVEMENT_LAYOUT.key()).alias("rows_appended"))
    )
    record_files = (
        landing.record_files().join(keys_per_file, "file_id", "left").fillna(0)
    )
    control_files = landing.control_files().withColumn("rows_appended", F.lit(1))
    steps = _build_file_steps(record_files, staging_table, final_table, 0).union(
        _build_file_steps(control_files, None, totals_table, 0)
    )
    entries = checkpoint(
        _build_success_entries(steps, audit, audit.started_at).drop("number")
    )
    audit.append(entries, ["file_id", "des_capa"])
    return entries


def _build_file_steps(
    files: DataFrame,
    staging_table: str | None,
    target_table: str,
    initial_row_count: int,
) -> DataFrame:
    """Build each file's staging step, if any, and its target step, sequenced by `number`."""

    def build_step(table: str, row_count: Column, step_number: Column) -> Column:
        name = F.lit(get_audited_table_name(table)).alias("target_table")
        return F.struct(name, row_count.alias("row_count"), step_number.alias("number"))

    rows_appended = F.col("rows_appended")
    position = F.col("place")
    total_rows = initial_row_count + F.col("sum")
    numbered_files = with_global_row_number(
        files.select("file_id", "file_name", rows_appended), ["file_id"], "place"
    )
    running_totals = with_running_total(
        numbered_files,
        [],
        ["place"],
        rows_appended,
        "sum",
        F.floor(position / _FILES_PER_BLOCK),
    )
    if staging_table:
        steps = build_step(staging_table, rows_appended, 2 * position - 1), build_step(
            target_table, total_rows, 2 * position
        )
    else:
        steps = (build_step(target_table, total_rows, position),)
    return running_totals.select("file_id", "file_name", F.inline(F.array(*steps)))


def _build_success_entries(
    steps: DataFrame, audit: AuditTrail, started_at: datetime
) -> DataFrame:
    """Build entries for successful steps, appending the file name to each description."""
    successful_steps = audit.as_steps(steps, SUCCESS, F.lit(""), started_at)
    entries = build_table_entries(successful_steps, ["number", "file_id", "file_name"])
    description = F.concat_ws(": ", "des_proceso", "file_name")
    return entries.withColumn("des_proceso", description).drop("file_name")
