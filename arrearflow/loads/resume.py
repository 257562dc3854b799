"""Idempotent record file load that can be rerun after an interruption at any point."""

from __future__ import annotations

from datetime import datetime

from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.movements import build_landed_movements
from arrearflow.session import checkpoint
from arrearflow.sources.landing import Landing


def load_new_files(landing: Landing, table: FinalTable, load_time: datetime) -> None:
    """Load each record file into the final table exactly once, even across reruns.

    Files that any load has logged as complete are skipped. For the remaining files, any rows
    written by an interrupted load are replaced.
    """
    pending_files = checkpoint(
        landing.record_files().join(table.deliveries(), "file_id", "left_anti")
    )
    if not pending_files.isEmpty():
        movements = build_landed_movements(
            landing.restricted_to(pending_files), load_time
        )
        table.replace(pending_files, "file_id", movements, grouped=True)
        table.note(pending_files)
