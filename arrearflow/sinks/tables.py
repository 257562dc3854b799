"""Write catalog tables, creating missing ones as Parquet.

These file-based tables are not transactional, so each supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import secrets
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from arrearflow.file_system import list_entry_names, make_folder

_log = logging.getLogger(__name__)

_VERSION_SUFFIX = re.compile(r"(__[0-9a-f]{12})?/?$")
_ALTER = "ALTER TABLE IDENTIFIER(:table)"


def ensure_table(
    template_df: DataFrame, table: str, partition_by: str | None = None
) -> None:
    """Create an empty table with the schema of `template_df` if it does not exist."""
    partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    if not template_df.sparkSession.catalog.tableExists(table):
        schema_ddl = template_df.schema.toNullable().toDDL()
        template_df.sparkSession.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({schema_ddl}) USING parquet {partition_clause}",
            {"table": table},
        )


def overwrite_table(
    rows: DataFrame, table: str, partition_by: str | None = None
) -> None:
    """Overwrite a table with `rows`, recreating it if the schema or partitioning differs.

    The table is created before the data is written. Otherwise, files left by a killed write would
    make Spark refuse to create it on retry.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        definition = spark.table(table).dtypes, get_partition_column(spark, table)
        if definition != (rows.dtypes, partition_by):
            rows.limit(0).write.saveAsTable(table, "parquet", "overwrite", partition_by)
    else:
        ensure_table(rows, table, partition_by)
    _insert(rows, table, "BY NAME", overwrite=True)


def append_by_position(rows: DataFrame, table: str) -> None:
    """Append `rows`, matching columns by position."""
    ensure_table(rows, table)
    _insert(rows, table)


def append_by_name(rows: DataFrame, table: str) -> None:
    """Append `rows`, matching columns by name. Missing columns get their default values."""
    ensure_table(rows, table)
    _insert(rows, table, "BY NAME")


def replace_table(rows: DataFrame, table: str) -> None:
    """Replace a table like `overwrite_table`, but leave it intact if the write fails.

    The rows are written to a new folder before the table location is updated.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        append_by_name(rows, table)
        return
    metadata = _get_table_metadata(spark, table)
    folder = _next_version_location(metadata["location"])
    rows.write.parquet(folder)
    is_unpartitioned_parquet = _is_parquet(metadata) and not metadata.get(
        "partition_columns"
    )
    if spark.table(table).dtypes == rows.dtypes and is_unpartitioned_parquet:
        _set_table_location(spark, table, folder)
    else:
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
        spark.catalog.createTable(table, folder, "parquet", rows.schema.toNullable())


def swap_contents(
    rows: DataFrame, table: str, partitions: Collection[str] = (), grouped: bool = False
) -> DataFrame:
    """Replace a Parquet table's data with `rows`, which may be derived from the same table.

    The rows are written to a new sibling folder before the catalog is updated, so an interrupted
    job loses no data. Partitioned tables are swapped one partition at a time, covering those
    present in `rows` and those in `partitions`; the latter are emptied if absent from `rows`.
    Old files are retained for in-flight readers and rollback. Rows are shuffled by the partition
    column unless `grouped` indicates that each task already holds only a few partitions.

    Returns the written rows. Columns outside the table schema are not visible to its readers.
    """
    spark = rows.sparkSession
    _require_parquet(spark, table)
    if missing := set(spark.table(table).columns) - set(rows.columns):
        raise ValueError(f"the new rows of {table} lack the columns {sorted(missing)}")
    folder = _next_version_location(_get_table_metadata(spark, table)["location"])
    partition_col = get_partition_column(spark, table)
    output_df = (
        rows.hint("rebalance", partition_col) if partition_col and not grouped else rows
    )
    output_df.write.parquet(folder, partitionBy=partition_col)
    if partition_col:
        _set_partition_locations(spark, table, partition_col, folder, partitions)
    else:
        _set_table_location(spark, table, folder)
    _log.info(
        "%s now reads from %s; its earlier files were left in place", table, folder
    )
    return spark.read.schema(rows.schema).parquet(folder)


def get_partition_column(spark: SparkSession, table: str) -> str | None:
    """Return the table's single partition column, or None if it is unpartitioned."""
    columns = _get_table_metadata(spark, table).get("partition_columns", [])
    if len(columns) > 1:
        raise ValueError(f"{table} is partitioned by more than one column")
    return columns[0] if columns else None


def _insert(
    rows: DataFrame, table: str, clause: str = "", overwrite: bool = False
) -> None:
    """Append `rows`, or `overwrite` all partitions, using statement-scoped write options."""
    # By default, writes to a table share one staging folder. An append would then also commit
    # the output of a killed append's completed tasks, creating duplicates.
    options = {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}
    if overwrite:
        options["partitionOverwriteMode"] = "static"
    options_sql = ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
    action = "OVERWRITE" if overwrite else "INTO"
    statement = f"INSERT {action} IDENTIFIER(:table) WITH ({options_sql}) {clause} TABLE {{rows}}"
    rows.sparkSession.sql(statement, {"table": table}, rows=rows)


def _require_parquet(spark: SparkSession, table: str) -> None:
    if not _is_parquet(_get_table_metadata(spark, table)):
        raise ValueError(f"{table} was not created USING parquet")


def _is_parquet(metadata: dict) -> bool:
    return metadata.get("provider", "").lower() == "parquet"


def _get_table_metadata(spark: SparkSession, table: str) -> dict:
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
    )
    return json.loads(metadata_df.collect()[0][0])


def _next_version_location(location: str) -> str:
    """Return a sibling path of `location` with a new version suffix."""
    return _VERSION_SUFFIX.sub(f"__{uuid.uuid4().hex[:12]}", location, count=1)


def _set_table_location(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"{_ALTER} SET LOCATION :folder", {"table": table, "folder": folder})
    spark.catalog.refreshTable(table)


def _set_partition_locations(
    spark: SparkSession,
    table: str,
    partition_col: str,
    folder: str,
    partitions: Collection[str],
) -> None:
    """Point partitions at their subfolders, creating empty ones for `partitions` without data."""
    locations = {
        value: f"{folder}/_empty_{index}" for index, value in enumerate(partitions)
    } | {
        unquote(name.partition("=")[2]): f"{folder}/{name}"
        for name in list_entry_names(spark, folder)
        if name.startswith(f"{partition_col}=")
    }
    partition_rows = spark.sql(
        "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table}
    ).collect()
    existing = {unquote(name.partition("=")[2]) for (name,) in partition_rows}
    partition_spec = f"PARTITION (`{partition_col}` = :value)"
    for value, location in locations.items():
        make_folder(spark, location)
        action = (
            f"{partition_spec} SET" if value in existing else f"ADD {partition_spec}"
        )
        params = {"table": table, "value": value, "folder": location}
        spark.sql(f"{_ALTER} {action} LOCATION :folder", params)
    spark.catalog.refreshTable(table)
