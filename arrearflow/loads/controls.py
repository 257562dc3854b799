"""Load the record count declared by each control file into the totals table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.audit.ledger import file_steps
from arrearflow.audit.trail import EXPORT_ERROR, PROCESSING_ERROR, AuditTrail
from arrearflow.functions.dates import format_load_time
from arrearflow.functions.file_names import CONTROL_FILE_PATTERN, is_control_file
from arrearflow.functions.lines import TOTAL_LINE_NO, extract_total_text
from arrearflow.loads.unreadable import audit_unreadable, run_on_readable_files
from arrearflow.operators.ranking import top_per_group
from arrearflow.session import checkpoint
from arrearflow.sinks.tables import append_by_position
from arrearflow.sources.folder import POSITION_COLUMNS, LandingFolder


def load_control_files(
    folder: LandingFolder, totals_table: str, audit: AuditTrail, load_time: datetime
) -> DataFrame:
    """Append one row per control file to the totals table, with its total as unvalidated text.

    The total is empty if the file is too short to contain one. A file that is unreadable, or is
    not valid UTF-8 through its total line, gets an audit entry instead of a row.

    Returns each control file with its `rows_appended`, and the `cause` if it could not be read.
    """
    with audit.on_failure(totals_table, EXPORT_ERROR):
        totals, unreadable_files = run_on_readable_files(
            _read_totals, folder, CONTROL_FILE_PATTERN
        )
        cause = F.coalesce("cause", F.when(~F.col("is_text"), "not UTF-8 text"))
        file_results = checkpoint(
            folder.files()
            .where(is_control_file(F.col("file_name")))
            .join(totals, "file_id", "left")
            .join(unreadable_files, "file_id", "left")
            .withColumns(
                {"cause": cause, "rows_appended": cause.isNull().cast("bigint")}
            )
        )
    audit_unreadable(file_results, audit, PROCESSING_ERROR)
    loaded_files = file_results.where("cause IS NULL")
    output_df = loaded_files.select(
        "file_name",
        F.coalesce("registros", F.lit("")).alias("registros"),
        *[F.lit("").alias(f"reserva_{number}") for number in (1, 2, 3)],
        *[
            format_load_time(load_time).alias(name)
            for name in ("fecha_carga", "fecha_proceso")
        ],
    )
    with file_steps(loaded_files, totals_table, audit, error_code=EXPORT_ERROR):
        append_by_position(output_df, totals_table)
    return file_results.drop("registros", "is_text")


def _read_totals(folder: LandingFolder) -> DataFrame:
    """Extract control totals, reading line by line because a misnamed record file may be huge."""
    order_by = [F.col(name) for name in POSITION_COLUMNS]
    lines = folder.lines(CONTROL_FILE_PATTERN)
    first_lines = top_per_group(lines, ["file_id"], order_by, TOTAL_LINE_NO, "line_no")
    total = F.when(F.col("line_no") == TOTAL_LINE_NO, extract_total_text(F.col("line")))
    return checkpoint(
        first_lines.groupBy("file_id").agg(
            F.max(total).alias("registros"),
            F.every(F.is_valid_utf8("line")).alias("is_text"),
        )
    )
