"""Build final table rows and the partition column that lets each month be rewritten separately."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import format_load_time
from arrearflow.functions.offices import previous_office_columns
from arrearflow.functions.text import matches, trim_to_null
from arrearflow.layout import (
    CUTOFF_COLUMNS,
    FINAL_COLUMNS,
    LOAD_TIME_COLUMNS,
    MOVEMENT_LAYOUT,
    OWNER_OFFICE,
)
from arrearflow.sources.landing import Landing

CUTOFF_PARTITION = "cutoff"

# Let each task keep one open file per partition, so it need not sort and spill all its rows.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "24"}


def movement_rows(
    records: DataFrame, load_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the 24 published columns from `record` and the cut-off, followed by `keep` columns."""
    period = F.trim(MOVEMENT_LAYOUT.field("periodo"))
    parsed = records.select(
        *keep,
        *CUTOFF_COLUMNS,
        *MOVEMENT_LAYOUT.values(),
        trim_to_null(F.substring(period, 1, 4)).alias("anio_periodo"),
        trim_to_null(F.substring(period, 5, 2)).alias("mes_periodo"),
    )
    derived_columns = {
        **previous_office_columns(*map(F.col, OWNER_OFFICE)),
        **dict.fromkeys(LOAD_TIME_COLUMNS, format_load_time(load_time)),
    }
    return parsed.withColumns(derived_columns).select(*FINAL_COLUMNS, *keep)


def build_landed_movements(
    landing: Landing, load_time: datetime, *file_columns: str
) -> DataFrame:
    """Return the last record per file and key in the published schema, with lineage columns.

    The result is clustered by cut-off. Records are shuffled before parsing to reduce shuffle size.
    """
    deduped = landing.kept_records(
        "file_name", *file_columns, *CUTOFF_COLUMNS, sifted=True
    )
    records = deduped.hint("rebalance", *CUTOFF_COLUMNS)
    return movement_rows(
        records, load_time, ["file_name", "file_id", "line_no", *file_columns]
    )


def with_cutoff_partition(df: DataFrame) -> DataFrame:
    """Add the `cutoff` partition column, with path-safe values such as `2023-01`.

    Partitioning directly by the cut-off columns would move them to the end of the schema. Also,
    directory names cannot distinguish null from empty and are case-insensitive on some file
    systems. Malformed values are therefore hashed.
    """

    def to_partition_value(value: Column) -> Column:
        return (
            F.when(value.isNull(), "_none")
            .when(matches(value, "[0-9a-z]{1,4}"), value)
            .otherwise(F.md5(value))
        )

    partition_values = [to_partition_value(F.col(name)) for name in CUTOFF_COLUMNS]
    return df.withColumn(CUTOFF_PARTITION, F.concat_ws("-", *partition_values))


def cluster_by_cutoff(df: DataFrame) -> DataFrame:
    """Add `cutoff` and rebalance on it to avoid small files and split large months across tasks."""
    return with_cutoff_partition(df).hint("rebalance", CUTOFF_PARTITION)
