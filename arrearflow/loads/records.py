"""The main load: fixed-width record files into the final table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.audit.ledger import file_steps
from arrearflow.audit.trail import LOAD_ERROR, AuditTrail
from arrearflow.functions.file_names import RECORD_FILE_PATTERN, is_record_file
from arrearflow.layout import (
    CUTOFF_COLUMNS,
    FINAL_COLUMNS,
    MOVEMENT_LAYOUT,
    FixedWidthLayout,
)
from arrearflow.loads.final_table import FinalTable, is_plain_table
from arrearflow.loads.movements import movement_rows
from arrearflow.loads.publish import get_final_table_name
from arrearflow.loads.unreadable import audit_unreadable, run_on_readable_files
from arrearflow.operators.joins import KeyCounts, fits_broadcast, join_lookup
from arrearflow.operators.records import keep_last_per_key
from arrearflow.session import checkpoint
from arrearflow.sinks.tables import append_by_position, overwrite_table
from arrearflow.sources.folder import LandingFolder
from arrearflow.sources.landing import Landing


def load_record_files(
    folder: LandingFolder, staging_table: str, audit: AuditTrail, load_time: datetime
) -> DataFrame:
    """Publish the last record per file and key through the staging table.

    All files are staged in one scan, with the 24 published columns and each row's source
    `file_id`. Records are clustered by cut-off before parsing to avoid shuffling the wider
    parsed rows. Each file is audited separately.

    Returns each record file with its `rows_appended`, and the `cause` if it could not be read.
    """
    final_table = get_final_table_name(staging_table)

    def stage_records(readable_folder: LandingFolder) -> DataFrame:
        records = readable_folder.kept_records().hint("rebalance", *CUTOFF_COLUMNS)
        overwrite_table(
            movement_rows(records, load_time, keep=["file_id"]), staging_table
        )
        return audit.spark.table(staging_table)

    with audit.on_failure(staging_table):
        staged, unreadable_files = run_on_readable_files(
            stage_records, folder, RECORD_FILE_PATTERN
        )
        row_counts = staged.groupBy("file_id").agg(F.count("*").alias("rows_appended"))
        file_results = checkpoint(
            folder.files()
            .where(is_record_file(F.col("file_name")))
            .join(row_counts, "file_id", "left")
            .join(unreadable_files, "file_id", "left")
            .fillna({"rows_appended": 0})
        )
    audit_unreadable(file_results, audit, LOAD_ERROR)
    loaded_files = file_results.where("cause IS NULL")
    with file_steps(loaded_files, final_table, audit, staging_table):
        _publish(staged, loaded_files, final_table)
    return file_results


def parse_records(
    source: LandingFolder | Landing, layout: FixedWidthLayout = MOVEMENT_LAYOUT
) -> DataFrame:
    """Parse each record into the untrimmed fields of `layout`, with its per-file record number."""
    record_number = F.col("record_no").cast("string").alias("num_reg_txt")
    return source.numbered_records().select("file_id", *layout.fields(), record_number)


def dry_run_load(source: LandingFolder | Landing, max_records: int | None) -> DataFrame:
    """Preview each file's first `max_records` records, deduplicated. None means no limit."""
    has_limit = max_records is not None
    records = (
        source.first_records(max_records) if has_limit else source.numbered_records()
    )
    records = records.select("file_id", F.col("record_no").cast("bigint"), "record")
    return keep_last_per_key(records, ["record_no"]).select(
        "file_id", "record_no", *MOVEMENT_LAYOUT.values()
    )


def _publish(staged: DataFrame, files: DataFrame, final_table: str) -> None:
    """Append staged rows. An unmigrated plain table gets only the 24 columns, by position."""
    key_counts = KeyCounts(files, ["file_id"], "rows_appended")
    file_names = files.select("file_id", "file_name")
    enriched = join_lookup(staged, file_names, "file_id", counts=key_counts)
    if is_plain_table(staged.sparkSession, final_table):
        append_by_position(enriched.select(*FINAL_COLUMNS), final_table)
    else:
        table = FinalTable.open(staged.sparkSession, final_table)
        table.append(enriched, grouped=fits_broadcast(file_names))
        table.note(files)
