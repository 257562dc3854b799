"""Pipeline monitoring reports built from the audit table and step reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearflow.audit.entries import ERROR, FINAL_LAYER, OK, STAGING_LAYER
from arrearflow.audit.step_reports import label_step_errors
from arrearflow.deadline import RUN_DEADLINE
from arrearflow.functions.errors import has_failed
from arrearflow.operators.ordered import with_running_total, with_next, with_previous
from arrearflow.operators.ranking import keep_first

_WRITE_ORDER = ["fec_fin", "id"]


def summarise_runs(
    audit_log: DataFrame, time_limit: timedelta = RUN_DEADLINE
) -> DataFrame:
    """Summarise each run's steps, errors and duration, and flag runs that reached `time_limit`."""
    status = F.col("des_estatus")
    published_table = F.when(
        (F.col("des_capa") == FINAL_LAYER) & (status == OK), F.col("nom_tabla")
    )
    first_error = F.min_by(
        "des_error", F.when(status == ERROR, F.struct(*_WRITE_ORDER))
    )
    duration = F.col("ended_at") - F.col("fec_inicio")
    return (
        _deduplicate_entries(audit_log, "fec_inicio", "des_error")
        .groupBy("fec_inicio")
        .agg(
            F.count("*").alias("steps"),
            F.count_if(status == ERROR).alias("errors"),
            F.count_distinct(published_table).alias("final_tables"),
            F.max("fec_fin").alias("ended_at"),
            first_error.alias("first_error"),
        )
        .select(
            "fec_inicio",
            "steps",
            "errors",
            "final_tables",
            "ended_at",
            (duration.cast("decimal(20,6)").cast("double") / 3600).alias("hours"),
            (duration >= F.lit(time_limit)).alias("overdue"),
            "first_error",
        )
    )


def compute_table_growth(audit_log: DataFrame) -> DataFrame:
    """Compute the rows each successful load added to its final table, from total row counts."""
    row_count = F.col("num_registros")
    has_final_count = (
        (F.col("des_capa") == FINAL_LAYER)
        & (F.col("des_estatus") == OK)
        & row_count.isNotNull()
    )
    columns = ["id", "nom_tabla", "fec_fin", "num_registros"]
    loads = (
        _deduplicate_entries(audit_log, "num_registros")
        .where(has_final_count)
        .select(*columns)
    )
    rows_added = row_count - F.col("size_before")
    return with_previous(
        loads, ["nom_tabla"], _WRITE_ORDER, row_count, "size_before"
    ).select(*columns, rows_added.alias("rows_added"), (rows_added < 0).alias("shrank"))


def find_failure_streaks(audit_log: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed steps per table and layer, with their recovery times."""
    group_keys = ["nom_tabla", "des_capa"]
    is_failed = F.col("des_estatus") == ERROR
    recovery_flag = (~is_failed).cast("int")
    entries = with_running_total(
        _deduplicate_entries(audit_log),
        group_keys,
        _WRITE_ORDER,
        recovery_flag,
        "recoveries",
    )
    failed_at = F.when(is_failed, F.col("fec_fin"))
    # Gaps and islands: a streak and the entry that ends it share the same count of prior recoveries.
    return (
        entries.groupBy(
            *group_keys, (F.col("recoveries") - recovery_flag).alias("streak")
        )
        .agg(
            F.min_by("id", F.struct(*_WRITE_ORDER)).alias("first_id"),
            F.count_if(is_failed).alias("failures"),
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.max(F.when(~is_failed, F.col("fec_fin"))).alias("recovered_at"),
        )
        .where(F.col("failures") >= max(min_failures, 1))
        .drop("streak")
    )


def find_unpublished_loads(audit_log: DataFrame) -> DataFrame:
    """Return loads that were staged but not published to their final table, with the reason."""
    steps = _deduplicate_entries(
        audit_log, "fec_inicio", "num_registros", "des_error"
    ).where(F.col("des_capa").isin(STAGING_LAYER, FINAL_LAYER))
    outcome = F.struct("des_capa", "des_estatus", "des_error")
    final_status = F.when(
        F.col("next.des_capa") == FINAL_LAYER, F.col("next.des_estatus")
    )
    was_staged = (F.col("des_capa") == STAGING_LAYER) & (F.col("des_estatus") == OK)
    return (
        with_next(steps, ["fec_inicio", "nom_tabla"], _WRITE_ORDER, outcome, "next")
        .where(was_staged & ~final_status.eqNullSafe(OK))
        .select(
            "id",
            "fec_inicio",
            "nom_tabla",
            F.col("num_registros").alias("staged_rows"),
            F.when(final_status.isNull(), "stopped")
            .otherwise("final_failed")
            .alias("reason"),
            F.when(final_status.isNotNull(), F.col("next.des_error")).alias(
                "final_error"
            ),
        )
    )


def count_errors_by_month(step_results: DataFrame, error_types: DataFrame) -> DataFrame:
    """Count failed steps by error type, with their share of all steps per month and process."""
    reports = step_results.withColumns(
        {
            "month": F.trunc("step_started_at", "month"),
            "failed": has_failed(F.col("error_text")),
        }
    )
    group_keys = ["month", "process_name"]
    error_type = F.when(F.isnotnull("error_label"), F.col("error_code")).otherwise(
        "unknown"
    )
    error_counts = (
        label_step_errors(reports, error_types, *group_keys, "run_id", "failed")
        .groupBy(*group_keys, error_type.alias("kind"), "error_label")
        .agg(
            F.count("*").alias("steps"),
            F.count_if("failed").alias("failures"),
            F.count_distinct(F.when(F.col("failed"), F.col("run_id"))).alias("runs"),
        )
    )
    # Window partitions stay small: one row per error catalog code rather than per step.
    total_steps = F.sum("steps").over(Window.partitionBy(*group_keys))
    failure_shares = error_counts.withColumn(
        "failure_share", F.col("failures") / total_steps
    )
    return failure_shares.where(F.col("failures") > 0).drop("steps")


def _deduplicate_entries(audit_log: DataFrame, *columns: str) -> DataFrame:
    """Remove duplicate audit inserts, keeping the row with the lowest `id` per `nom_grupo`."""
    base_columns = [
        "nom_grupo",
        "id",
        "nom_tabla",
        "des_capa",
        "des_estatus",
        "fec_fin",
    ]
    return keep_first(
        audit_log.select(*base_columns, *columns), ["nom_grupo"], ["id"]
    ).drop("nom_grupo")
