"""Analytical query plans over the final movements table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arrearflow.models.late_capture import predict_late_capture_risk
from arrearflow.models.user_anomalies import compute_anomaly_scores
from arrearflow.models.volume_trend import fit_volume_trends
from arrearflow.reports import credits, employers, estimates, offices, sessions
from arrearflow.sources.tables import read_table


def credit_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest movement type, employer and office for each credit."""
    return credits.get_current_state(read_table(spark, data_dir, "movements"))


def credit_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each credit's movement type."""
    return credits.build_type_history(read_table(spark, data_dir, "movements"))


def cutoff_credit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and dropped credits per cut-off."""
    return credits.count_changes_by_cutoff(read_table(spark, data_dir, "movements"))


def office_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find office codes used in movements that are missing from the office catalog."""
    movements = read_table(spark, data_dir, "movements")
    return offices.find_unknown_offices(
        movements, read_table(spark, data_dir, "offices")
    )


def stale_previous_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored previous-office codes that do not match the current derivation rules."""
    return offices.find_stale_previous_codes(read_table(spark, data_dir, "movements"))


def previous_office_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up movement, credit and employer counts by pre-reorganisation office."""
    return offices.rollup_by_previous_office(read_table(spark, data_dir, "movements"))


def cross_office_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captures where the user's office differs from the credit's office."""
    return offices.count_cross_office_captures(read_table(spark, data_dir, "movements"))


def merged_office_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each office to its post-merger office and total the combined movements."""
    movements = read_table(spark, data_dir, "movements")
    return offices.compute_totals_after_mergers(
        movements, read_table(spark, data_dir, "offices")
    )


def top_employers_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five employers by credit count for each office."""
    return employers.rank_top_employers(read_table(spark, data_dir, "movements"))


def linked_employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of employers linked by shared credits."""
    return employers.find_linked_groups(read_table(spark, data_dir, "movements"))


def operator_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's captures into sessions."""
    return sessions.sessionise_captures(read_table(spark, data_dir, "movements"))


def operator_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each user's capture behaviour is relative to other users."""
    return compute_anomaly_scores(read_table(spark, data_dir, "movements"))


def approx_capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the movement-to-capture delay in days, per district."""
    return estimates.capture_delay_percentiles(read_table(spark, data_dir, "movements"))


def late_capture_risk(
    spark: SparkSession, data_dir: str, train_before: date = date(2022, 10, 1)
) -> DataFrame:
    """Return the predicted late-capture risk per office and type, with holdout outcomes."""
    return predict_late_capture_risk(
        read_table(spark, data_dir, "movements"), train_before
    )


def office_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each office's monthly volume and forecast the next cut-off."""
    return fit_volume_trends(read_table(spark, data_dir, "movements"))
