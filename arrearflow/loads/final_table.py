"""The final table shared by all loads.

    <name>               the consumer-facing view of the 24 published columns
    <name>_rows          the data, partitioned by cut-off, with lineage columns where known
    <name>_deliveries    the log of loaded files, which cannot be derived from the rows alone

Writes either append rows or replace whole monthly partitions, which are written first and then
swapped in. A failed load therefore leaves existing rows and their files intact.

Rows are shuffled by cut-off before writing to limit the number of files per partition. Pass
`grouped` to skip the shuffle for rows read from this table or already clustered by cut-off.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.layout import FINAL_COLUMNS
from arrearflow.loads.movements import (
    CUTOFF_PARTITION,
    UNSORTED_WRITE_SETTINGS,
    with_cutoff_partition,
)
from arrearflow.operators.joins import KeyCounts, fits_broadcast, join_lookup
from arrearflow.session import checkpoint, settings
from arrearflow.sinks.tables import (
    append_by_name,
    append_by_position,
    ensure_table,
    overwrite_table,
    swap_contents,
)

ORIGIN_TYPES = {
    "file_name": "string",
    "file_id": "bigint",
    "line_no": "bigint",
    "control_file_id": "bigint",
}

_DELIVERIES_SCHEMA = """
    file_id bigint, file_name string, arrived_at timestamp_ntz, replaced_earlier boolean,
    noted_at timestamp_ntz"""

# Partition rewrites leave the old files in place, so use zstd to limit storage growth.
_WRITE_SETTINGS = UNSORTED_WRITE_SETTINGS | {
    "spark.sql.parquet.compression.codec": "zstd"
}


@dataclass(frozen=True)
class FinalTable:
    """An existing final table's view and backing tables. Use `open`, `create` or `adopt`."""

    spark: SparkSession
    name: str

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> FinalTable:
        """Open the table, creating an empty one if it is missing. Raise if it is a plain table."""
        if is_plain_table(spark, name):
            raise ValueError(
                f"{name} is a plain table; convert it with the command `adopt` first"
            )
        table = cls(spark, name)
        if not spark.catalog.tableExists(name):
            table._define()
        spark.catalog.refreshTable(table.rows_table)
        return table

    @classmethod
    def create(cls, movements: DataFrame, name: str) -> FinalTable:
        """Create a new table populated with `movements`."""
        if movements.sparkSession.catalog.tableExists(name):
            raise ValueError(f"{name} exists already")
        table = cls.open(movements.sparkSession, name)
        table.append(movements)
        return table

    @classmethod
    def adopt(cls, spark: SparkSession, name: str) -> FinalTable:
        """Migrate a plain 24-column table, keeping the original as `<name>_before_adoption`."""
        if is_plain_table(spark, name):
            df = _to_storage_schema(spark.table(name))
            with settings(spark, _WRITE_SETTINGS):
                overwrite_table(df, cls(spark, name).rows_table, CUTOFF_PARTITION)
            sql_params = {"name": name, "kept": f"{name}_before_adoption"}
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) RENAME TO IDENTIFIER(:kept)", sql_params
            )
        return cls.open(spark, name)

    @property
    def rows_table(self) -> str:
        return f"{self.name}_rows"

    @property
    def deliveries_table(self) -> str:
        return f"{self.name}_deliveries"

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the stored rows with lineage, optionally filtered to cut-off `partitions`."""
        df = self.spark.table(self.rows_table)
        return (
            df
            if partitions is None
            else df.where(F.col(CUTOFF_PARTITION).isin(*partitions))
        )

    def append(self, movements: DataFrame, grouped: bool = False) -> None:
        """Append rows with the 24 published columns. Lineage columns are optional."""
        df = _to_storage_schema(movements)
        clustered = df if grouped else df.hint("rebalance", CUTOFF_PARTITION)
        with settings(self.spark, _WRITE_SETTINGS):
            append_by_name(clustered, self.rows_table)

    def rewrite(
        self,
        movements: DataFrame,
        partitions: Collection[str] = (),
        grouped: bool = False,
    ) -> DataFrame:
        """Overwrite each partition in `movements` or `partitions` and return the written rows."""
        with settings(self.spark, _WRITE_SETTINGS):
            return swap_contents(
                _with_storage_columns(movements), self.rows_table, partitions, grouped
            )

    def replace(
        self,
        files: DataFrame,
        join_key: str,
        movements: DataFrame,
        grouped: bool = False,
    ) -> None:
        """Replace rows that match `files` on the lineage column `join_key` with `movements`.

        A file's name determines its cut-off, so only those partitions are read. Falls back to an
        append if no rows match.
        """
        partitions = collect_cutoff_partitions(with_cutoff_partition(files))
        existing = self.rows(partitions)
        replaced_keys = files.select(join_key)
        row_counts = checkpoint(existing.groupBy(join_key).count())
        if row_counts.join(replaced_keys, join_key, "left_semi").isEmpty():
            self.append(movements, grouped)
        else:
            key_counts = KeyCounts(row_counts, [join_key], "count")
            retained = join_lookup(
                existing, replaced_keys, join_key, "left_anti", key_counts
            )
            still_grouped = grouped and fits_broadcast(replaced_keys)
            self.rewrite(
                retained.unionByName(_to_storage_schema(movements)),
                partitions,
                still_grouped,
            )

    def deliveries(self) -> DataFrame:
        """Return the delivery log, with one row per file load."""
        self.spark.catalog.refreshTable(self.deliveries_table)
        return self.spark.table(self.deliveries_table)

    def note(self, files: DataFrame, replaced_earlier: bool = False) -> None:
        """Log `files` as loaded, and whether they replaced all earlier files of the same name."""
        now = timestamp_ntz_literal(datetime.now())
        entries = files.select(
            "file_id", "file_name", "arrived_at", F.lit(replaced_earlier), now
        )
        append_by_position(entries, self.deliveries_table)

    def _define(self) -> None:
        """Create the backing tables before the view, so an existing view implies they exist."""
        spark = self.spark
        schema = ", ".join(f"{name} string" for name in FINAL_COLUMNS)
        ensure_table(
            _to_storage_schema(spark.createDataFrame([], schema)),
            self.rows_table,
            CUTOFF_PARTITION,
        )
        ensure_table(
            spark.createDataFrame([], _DELIVERIES_SCHEMA), self.deliveries_table
        )
        view_query = f"SELECT {', '.join(FINAL_COLUMNS)} FROM {self.rows_table}"
        spark.sql(f"CREATE VIEW {self.name} AS {view_query}")


def is_plain_table(spark: SparkSession, name: str) -> bool:
    """Return whether `name` exists as a regular table rather than a view."""
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "VIEW"
    )


def collect_cutoff_partitions(df: DataFrame) -> list[str]:
    """Return the distinct cut-off partitions in `df`. Collects one row per month to the driver."""
    return [
        partition for (partition,) in df.select(CUTOFF_PARTITION).distinct().collect()
    ]


def _with_storage_columns(movements: DataFrame) -> DataFrame:
    missing_columns = ORIGIN_TYPES.keys() - set(movements.columns)
    null_columns = {
        name: F.lit(None).cast(ORIGIN_TYPES[name]) for name in sorted(missing_columns)
    }
    return with_cutoff_partition(movements.withColumns(null_columns))


def _to_storage_schema(movements: DataFrame) -> DataFrame:
    return _with_storage_columns(movements).select(
        *FINAL_COLUMNS, *ORIGIN_TYPES, CUTOFF_PARTITION
    )
