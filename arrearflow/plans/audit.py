"""Plans that write to the audit table or analyse audit entries and step reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.audit import step_reports
from arrearflow.audit.ledger import append_run_audit_entries
from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.models.error_codes import predict_error_codes
from arrearflow.operators.ranking import get_latest_rows
from arrearflow.plans.workspace import Workspace
from arrearflow.reports import runs
from arrearflow.sources.landing import Landing
from arrearflow.sources.tables import read_table

AUDITED_TABLES = ("movements", "payment_rows", "staged_lines")


def audit_table_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return audit entries for the reported steps that wrote a table."""
    tables = {name: read_table(spark, data_dir, name) for name in AUDITED_TABLES}
    audit = Workspace.create(spark).audit_trail()
    return step_reports.audit_reported_table_steps(
        *_read_step_tables(spark, data_dir), tables, audit
    )


def audit_early_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return audit entries for the reported steps that ended before writing a table."""
    audit = Workspace.create(spark).audit_trail()
    return step_reports.audit_reported_early_steps(
        *_read_step_tables(spark, data_dir), audit
    )


def audit_table_append(
    spark: SparkSession,
    data_dir: str,
    second_batch_start: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Append the reported steps to a copy of the audit table in two batches and return the copy."""
    workspace = Workspace.create(spark)
    audit_table = workspace.final_copy(
        read_table(spark, data_dir, "audit_log"), "audit_log"
    )
    tables = {name: read_table(spark, data_dir, name) for name in AUDITED_TABLES}
    (steps_df, error_types_df), audit = (
        _read_step_tables(spark, data_dir),
        workspace.audit_trail(),
    )
    in_first_batch = F.col("step_started_at") < timestamp_ntz_literal(
        second_batch_start
    )
    for in_batch in (in_first_batch, ~in_first_batch):
        step_reports.audit_reported_steps(
            steps_df.where(in_batch), error_types_df, tables, audit
        )
    return spark.table(audit_table).select(
        "id",
        "nom_tabla",
        "des_capa",
        "fec_inicio",
        "fec_proceso_inicio",
        "num_registros",
        "num_error",
        "des_error",
        "des_estatus",
    )


def landing_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-file audit entries for a run over all landing files and return the main columns."""
    workspace = Workspace.create(spark)
    entries_df = append_run_audit_entries(
        Landing.read(spark, data_dir),
        staging_table=workspace.staging("movimientos"),
        final_table=workspace.final("movimientos"),
        totals_table=workspace.final("cifras"),
        audit=workspace.audit_trail(),
    )
    return entries_df.select(
        "file_id",
        "des_capa",
        "nom_tabla",
        "nom_proceso",
        "id_proceso",
        "nom_fuente",
        "num_registros",
        "num_error",
        "des_estatus",
        "nom_grupo",
    )


def newest_audit_rows(
    spark: SparkSession, data_dir: str, n: int | None = 100
) -> DataFrame:
    """Return the latest `n` rows of the audit table, or all rows if `n` is None or 0."""
    return get_latest_rows(read_table(spark, data_dir, "audit_log"), n)


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the steps, errors and duration of each run."""
    return runs.summarise_runs(read_table(spark, data_dir, "audit_log"))


def audit_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of rows each load added to its final table."""
    return runs.compute_table_growth(read_table(spark, data_dir, "audit_log"))


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failures per table and layer."""
    return runs.find_failure_streaks(read_table(spark, data_dir, "audit_log"))


def unfinished_publishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that were staged but not published and need a restart."""
    return runs.find_unpublished_loads(read_table(spark, data_dir, "audit_log"))


def monthly_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed steps by month, process and error type."""
    return runs.count_errors_by_month(*_read_step_tables(spark, data_dir))


def parse_exception_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the error code and message from each reported exception."""
    return step_reports.parse_step_exceptions(
        read_table(spark, data_dir, "step_results")
    )


def error_code_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Predict error codes for failures that are unlabelled or fall after the training period."""
    return predict_error_codes(*_read_step_tables(spark, data_dir), train_before)


def _read_step_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the step reports and the error type lookup table."""
    return read_table(spark, data_dir, "step_results"), read_table(
        spark, data_dir, "error_types"
    )
