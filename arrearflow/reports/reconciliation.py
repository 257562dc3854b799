"""Reconciliation of the final table against the landed files, without running a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.layout import CUTOFF_COLUMNS, MOVEMENT_LAYOUT
from arrearflow.operators.key_filters import KeyFilter
from arrearflow.session import checkpoint
from arrearflow.sinks.tables import replace_table
from arrearflow.sources.landing import Landing

EQUAL = "equal"


def reconcile(
    landing: Landing, movements: DataFrame, differences_table: str
) -> DataFrame:
    """Count keys, landed rows and final rows per cut-off and reconciliation status.

    A key is `missing` from the final table, `extra` in it, `changed` if some capture details occur
    on one side only, or `count_differs` if their row counts differ. All keys that are not `equal`
    are written to `differences_table`.
    """
    key_columns = [*CUTOFF_COLUMNS, *MOVEMENT_LAYOUT.key_names]
    landed = F.col("landed")
    final = F.col("final")
    landed_records = landing.kept_records(*CUTOFF_COLUMNS).select(
        *CUTOFF_COLUMNS,
        *MOVEMENT_LAYOUT.values(),
        F.lit(1).alias("landed"),
        F.lit(0).alias("final"),
    )
    status = (
        F.when(F.sum(final) == 0, "missing")
        .when(F.sum(landed) == 0, "extra")
        .when(F.some(F.least(landed, final) == 0), "changed")
        .when(F.some(landed != final), "count_differs")
        .otherwise(EQUAL)
    )
    row_counts = F.sum(landed).alias("landed"), F.sum(final).alias("final")
    key_statuses = checkpoint(
        landed_records.union(
            movements.select(
                *CUTOFF_COLUMNS, *MOVEMENT_LAYOUT.names, F.lit(0), F.lit(1)
            )
        )
        .groupBy(*key_columns, *MOVEMENT_LAYOUT.detail_names)
        .agg(*row_counts)
        .groupBy(*key_columns)
        .agg(status.alias("status"), *row_counts)
    )
    replace_table(key_statuses.where(F.col("status") != EQUAL), differences_table)
    return key_statuses.groupBy(*CUTOFF_COLUMNS, "status").agg(
        F.count("*").alias("record_keys"),
        F.sum(landed).alias("landed_rows"),
        F.sum(final).alias("final_rows"),
    )


def compute_control_counts(movements: DataFrame) -> DataFrame:
    """Count the final table's rows, distinct keys and distinct records per cut-off.

    A row whose key is known to be unique counts as one key and one record, so these rows are
    aggregated map-side instead of being shuffled.
    """
    duplicate_filter = KeyFilter.of_repeated(
        movements, [*CUTOFF_COLUMNS, *MOVEMENT_LAYOUT.key_names]
    )
    key = F.when(F.col("may_repeat"), F.struct(*MOVEMENT_LAYOUT.key_names)).alias("key")
    details = F.when(
        F.col("may_repeat"), F.struct(*MOVEMENT_LAYOUT.detail_names)
    ).alias("details")
    is_unique = F.col("key").isNull()
    row_count = F.col("rows")
    record_count = F.col("records")
    return (
        duplicate_filter.flag(movements, "may_repeat")
        .groupBy(*CUTOFF_COLUMNS, key, details)
        .count()
        .groupBy(*CUTOFF_COLUMNS, "key")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("records"))
        .groupBy(*CUTOFF_COLUMNS)
        .agg(
            F.sum("rows").alias("table_rows"),
            F.sum(F.when(is_unique, row_count).otherwise(1)).alias("distinct_keys"),
            F.sum(F.when(is_unique, row_count).otherwise(record_count)).alias(
                "distinct_records"
            ),
        )
    )
