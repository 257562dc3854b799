"""Publish only the record files that reconcile with their control file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.movements import build_landed_movements
from arrearflow.reports.controls import MATCH, check_record_files
from arrearflow.session import checkpoint
from arrearflow.sinks.tables import overwrite_table
from arrearflow.sources.landing import Landing


def publish_verified_files(
    landing: Landing, table: FinalTable, held_table: str, load_time: datetime
) -> None:
    """Append record files whose count matches the control total; list the rest in `held_table`.

    Each file's status is checkpointed before any rows are written, so it is published in full or
    not at all. Each published row records its source file, line number and matching control file.
    """
    file_results = checkpoint(check_record_files(landing))
    is_match = F.col("status") == MATCH
    overwrite_table(
        file_results.where(~is_match).withColumnRenamed("status", "reason"), held_table
    )
    verified = landing.restricted_to(file_results.where(is_match))
    table.append(
        build_landed_movements(verified, load_time, "control_file_id"), grouped=True
    )
    table.note(verified.files)
