"""Plans that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrearflow.layout import CUTOFF_COLUMNS, MOVEMENT_LAYOUT
from arrearflow.plans.workspace import Workspace
from arrearflow.streaming.jobs import start_job


def stream_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last record for each file and key."""
    records = _run_stream_to_completion(spark, "records", data_dir)
    return records.select("file_id", "line_no", *CUTOFF_COLUMNS, *MOVEMENT_LAYOUT.names)


def stream_credit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently captured movement for each credit."""
    return _run_stream_to_completion(spark, "credits", data_dir)


def stream_control_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each record file's received count with its control total."""
    return _run_stream_to_completion(spark, "control-totals", data_dir)


def stream_hourly_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures per hour and district."""
    return _run_stream_to_completion(spark, "hourly-captures", data_dir)


def stream_step_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour windows in which a process had at least three failed steps."""
    return _run_stream_to_completion(spark, "step-alerts", data_dir)


def stream_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fees per day and district."""
    return _run_stream_to_completion(spark, "daily-fees", data_dir)


def _run_stream_to_completion(
    spark: SparkSession, job: str, data_dir: str
) -> DataFrame:
    table = Workspace.create(spark).live_table("result")
    start_job(spark, job, data_dir, table).awaitTermination()
    return table.read(spark)
