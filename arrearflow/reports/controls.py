"""Reconcile control file totals with the record counts actually received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.file_names import is_control_file, is_record_file, stem
from arrearflow.functions.lines import TOTAL_LINE_NO, parse_declared_total, is_blank
from arrearflow.operators.joins import join_lookup
from arrearflow.operators.ranking import keep_last
from arrearflow.session import checkpoint
from arrearflow.sources.landing import ARRIVAL_ORDER, Landing

MATCH = "match"


def reconcile_totals(landing: Landing) -> DataFrame:
    """Compare the latest record file's count with the latest control total for each file stem."""
    file_name = F.col("file_name")

    def get_latest_file(file_filter: Column, count_column: str) -> Column:
        return F.max(F.when(file_filter, F.struct(*ARRIVAL_ORDER, count_column)))

    file_pairs = (
        _get_file_counts(landing)
        .where(is_record_file(file_name) | is_control_file(file_name))
        .groupBy(stem(file_name).alias("stem"))
        .agg(
            get_latest_file(is_record_file(file_name), "records").alias("record_file"),
            get_latest_file(is_control_file(file_name), "declared").alias(
                "control_file"
            ),
        )
        .where(F.col("stem").isNotNull())
        .select(
            "stem",
            F.col("record_file.file_id").alias("record_file_id"),
            F.col("control_file.file_id").alias("control_file_id"),
            "record_file.records",
            "control_file.declared",
        )
    )
    difference = F.col("records") - F.col("declared")
    return file_pairs.withColumns(
        {"difference": difference, "status": _reconciliation_status()}
    )


def check_record_files(landing: Landing) -> DataFrame:
    """Check each record file, including older deliveries, against its latest control file."""
    file_counts = checkpoint(_get_file_counts(landing))
    control_files = get_latest_control_files(
        landing.restricted_to(file_counts), "declared"
    )
    record_files = file_counts.where(is_record_file(F.col("file_name"))).drop(
        "declared"
    )
    with_stem = record_files.withColumn("stem", stem(F.col("file_name")))
    return join_lookup(with_stem, control_files, "stem", "left").withColumn(
        "status", _reconciliation_status()
    )


def get_latest_control_files(landing: Landing, *columns: str) -> DataFrame:
    """Return the `control_file_id` and requested `columns` of each stem's latest control file."""
    control_files = landing.control_files().select(
        stem(F.col("file_name")).alias("stem"), *ARRIVAL_ORDER, *columns
    )
    latest_files = keep_last(control_files, ["stem"], ARRIVAL_ORDER)
    return latest_files.select(
        "stem", F.col("file_id").alias("control_file_id"), *columns
    )


def _get_file_counts(landing: Landing) -> DataFrame:
    """Add each file's `records` count and `declared` total in a single pass over the lines."""
    line = F.col("line")
    counts = landing.lines.groupBy("file_id").agg(
        F.count_if(~is_blank(line)).alias("records"),
        F.max(
            F.when(F.col("line_no") == TOTAL_LINE_NO, parse_declared_total(line))
        ).alias("declared"),
    )
    return landing.files.join(counts, "file_id", "left").fillna({"records": 0})


def _reconciliation_status() -> Column:
    return (
        F.when(F.isnull("records"), "no_record_file")
        .when(F.isnull("control_file_id"), "no_control_file")
        .when(F.isnull("declared"), "unreadable")
        .when(F.col("records") == F.col("declared"), MATCH)
        .otherwise("mismatch")
    )
