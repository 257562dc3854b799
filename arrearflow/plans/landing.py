"""Plans that report on landing files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrearflow.plans.workspace import Workspace
from arrearflow.reports import (
    controls,
    deliveries,
    employers,
    estimates,
    reconciliation,
    records,
)
from arrearflow.sources.landing import Landing
from arrearflow.sources.tables import read_table


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's route, cut-off and delivery number within its file name."""
    return deliveries.plan_routes(read_table(spark, data_dir, "landing_files"))


def slug_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugify each file name to lower-case ASCII without spaces."""
    return deliveries.slugify_file_names(read_table(spark, data_dir, "landing_files"))


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise record file arrival delays per cut-off, including that of the last correction."""
    return deliveries.summarise_timeliness(Landing.read(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record files whose content duplicates an earlier delivery, regardless of file name."""
    return deliveries.find_duplicate_files(Landing.read(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive deliveries of the same file name by record key."""
    return deliveries.diff_redeliveries(Landing.read(spark, data_dir))


def control_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile control totals against landed record counts."""
    return controls.reconcile_totals(Landing.read(spark, data_dir))


def landing_final_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the final table against the landing files by key, summarised per cut-off."""
    landing = Landing.read(spark, data_dir)
    movements_df = read_table(spark, data_dir, "movements")
    differences_table = Workspace.create(spark).final("differences")
    return reconciliation.reconcile(landing, movements_df, differences_table)


def file_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each record file's line count with its blank, retained and superseded lines."""
    return records.reconcile_line_counts(Landing.read(spark, data_dir))


def superseded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record dropped by deduplication alongside the record that supersedes it."""
    return records.superseded(Landing.read(spark, data_dir))


def padding_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record keys that differ only in padding."""
    return records.find_padding_collisions(Landing.read(spark, data_dir))


def office_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of up to 20 deduplicated records per district."""
    return records.review_sample(Landing.read(spark, data_dir), seed=seed)


def approx_distinct_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct credit and employer counts by cut-off, by year and overall."""
    return estimates.estimate_distinct_credits(Landing.read(spark, data_dir))


def frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employers that account for at least 0.5% of the landed records."""
    return employers.find_frequent_employers(Landing.read(spark, data_dir))
