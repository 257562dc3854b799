"""Isolated workspaces for the tables that plans write."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from arrearflow.audit.entries import FINAL_LAYER, STAGING_LAYER
from arrearflow.audit.trail import AuditTrail
from arrearflow.file_system import scratch_folder
from arrearflow.loads.final_table import FinalTable
from arrearflow.session import new_folder_uri
from arrearflow.sinks.tables import overwrite_table
from arrearflow.streaming.live_table import LiveTable

# Plans use a fixed load timestamp so that results are comparable across runs.
LOAD_TIME = datetime(2024, 8, 1)

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@contextmanager
def discarding_workspaces() -> Iterator[None]:
    """Delete all workspaces created within this context on exit.

    Workspaces created outside it are kept, because a plan's result may still read from them.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


@dataclass(frozen=True)
class Workspace:
    """A unique directory in shared storage containing a staging and a final database."""

    spark: SparkSession
    folder: str
    suffix: str

    @classmethod
    def create(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace."""
        suffix = uuid.uuid4().hex[:12]
        cleanup_stack = _cleanup.get()
        if cleanup_stack:
            folder = cleanup_stack.enter_context(scratch_folder(spark, "workspace"))
        else:
            folder = new_folder_uri(spark, "workspace")
        for layer in (STAGING_LAYER, FINAL_LAYER):
            database = f"{layer}_{suffix}"
            spark.sql(
                f"CREATE DATABASE {database} LOCATION :at", {"at": f"{folder}/{layer}"}
            )
            if cleanup_stack:
                cleanup_stack.callback(spark.sql, f"DROP DATABASE {database} CASCADE")
        return cls(spark, folder, suffix)

    def path(self, name: str) -> str:
        """Return the path to `name` within the workspace directory."""
        return f"{self.folder}/{name}"

    def staging(self, table_name: str) -> str:
        """Return the qualified name of a table in the staging database."""
        return f"{STAGING_LAYER}_{self.suffix}.{table_name}"

    def final(self, table_name: str) -> str:
        """Return the qualified name of a table in the final database."""
        return f"{FINAL_LAYER}_{self.suffix}.{table_name}"

    def final_copy(self, df: DataFrame, table_name: str) -> str:
        """Write `df` to a table in the final database and return its qualified name."""
        overwrite_table(df, self.final(table_name))
        return self.final(table_name)

    def final_table(self, movements: DataFrame | None = None) -> FinalTable:
        """Return the workspace's movements table, initially empty or seeded with `movements`."""
        name = self.final("movimientos")
        if movements is None:
            return FinalTable.open(self.spark, name)
        return FinalTable.create(movements, name)

    def audit_trail(self, error_types: DataFrame | None = None) -> AuditTrail:
        """Create an audit trail for a new run, backed by the workspace's `audit_log` table."""
        return AuditTrail(self.spark, self.final("audit_log"), error_types=error_types)

    def live_table(self, table_name: str) -> LiveTable:
        """Return a streaming sink table in the final database."""
        return LiveTable(self.final(table_name), self.path(f"streams/{table_name}"))
