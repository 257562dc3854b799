"""Audit completed steps from their reported results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.audit.entries import (
    build_landing_entries,
    build_table_entries,
    table_name,
)
from arrearflow.audit.trail import AuditTrail
from arrearflow.functions.errors import parse_exception_columns
from arrearflow.operators.joins import join_lookup
from arrearflow.operators.tables import summarise_tables
from arrearflow.session import checkpoint

_OUTCOME_COLUMNS = (
    "process_name",
    "run_started_at",
    "step_started_at",
    "step_ended_at",
    "error_text",
)


def label_step_errors(
    step_results: DataFrame, error_types: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated steps with `columns` and `error_label`, which is null for unknown codes.

    Resent reports are exact duplicates, so `distinct` is sufficient.
    """
    reports = step_results.select("step_id", "error_code", *columns)
    return join_lookup(reports, error_types, "error_code", "left").distinct()


def audit_reported_table_steps(
    step_results: DataFrame,
    error_types: DataFrame,
    tables: Mapping[str, DataFrame],
    audit: AuditTrail,
) -> DataFrame:
    """Append an entry for each step that wrote one of `tables`, and return them with `step_id`.

    Each table is counted once, regardless of how many steps reference it.
    """
    return _append_entries(
        _build_table_step_entries(step_results, error_types, tables), audit
    )


def audit_reported_early_steps(
    step_results: DataFrame, error_types: DataFrame, audit: AuditTrail
) -> DataFrame:
    """Append an entry for each step with no target table, and return them with `step_id`."""
    return _append_entries(_build_early_step_entries(step_results, error_types), audit)


def audit_reported_steps(
    step_results: DataFrame,
    error_types: DataFrame,
    tables: Mapping[str, DataFrame],
    audit: AuditTrail,
) -> DataFrame:
    """Append entries for table steps and early steps in one batch, assigning ids by start time."""
    entries = _build_table_step_entries(step_results, error_types, tables)
    return _append_entries(
        entries.union(_build_early_step_entries(step_results, error_types)), audit
    )


def parse_step_exceptions(step_results: DataFrame) -> DataFrame:
    """Parse the error code and message of each step that has raw exception text."""
    text = F.col("exception_text")
    exceptions = step_results.where(text.isNotNull()).select("step_id", text)
    return (
        exceptions.withColumns(parse_exception_columns(text))
        .drop("exception_text")
        .distinct()
    )


def _build_table_step_entries(
    step_results: DataFrame, error_types: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    table_steps = step_results.where(F.col("target_table").isNotNull())
    steps = label_step_errors(
        table_steps, error_types, "target_table", *_OUTCOME_COLUMNS
    )
    # Safe to broadcast: one row per table, regardless of table size.
    row_counts = F.broadcast(summarise_tables(tables).select("table_name", "row_count"))
    keyed_steps = steps.withColumn("table_name", table_name(F.col("target_table")))
    return build_table_entries(keyed_steps.join(row_counts, "table_name"), ["step_id"])


def _build_early_step_entries(
    step_results: DataFrame, error_types: DataFrame
) -> DataFrame:
    early_steps = step_results.where(F.col("target_table").isNull())
    steps = label_step_errors(
        early_steps, error_types, "step_name", "source_name", *_OUTCOME_COLUMNS
    )
    return build_landing_entries(steps, ["step_id"])


def _append_entries(entries: DataFrame, audit: AuditTrail) -> DataFrame:
    """Checkpoint and append `entries`, so the random ids returned match the ones stored."""
    checkpointed_entries = checkpoint(entries)
    audit.append(checkpointed_entries, ["fec_proceso_inicio", "step_id"])
    return checkpointed_entries
