"""Publish in stages: pipe-delimited files, then a staging table, then the final table.

Staging tables are in databases prefixed with `lt` and hold only the latest batch. Each has a
final table of the same name in the matching `te` database, which retains every batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from arrearflow.audit.entries import FINAL_LAYER, STAGING_LAYER
from arrearflow.audit.trail import AuditTrail
from arrearflow.operators.tables import as_published_text
from arrearflow.sinks.pipe_files import read_pipe_files, write_pipe_files
from arrearflow.sinks.tables import append_by_position, overwrite_table, replace_table
from arrearflow.sources.delimited import PIPE, read_delimited


def get_final_table_name(staging_table: str) -> str:
    """Return the final table name for a staging table: `lt_x.name` maps to `te_x.name`."""
    *namespace, table = staging_table.split(".")
    if not namespace or not namespace[-1].startswith(STAGING_LAYER):
        raise ValueError(
            f"{staging_table} is not in a database that starts with {STAGING_LAYER}"
        )
    namespace[-1] = FINAL_LAYER + namespace[-1].removeprefix(STAGING_LAYER)
    return ".".join([*namespace, table])


def publish(
    df: DataFrame,
    staging_table: str,
    audit: AuditTrail,
    folder: str | None = None,
    statement: str | None = None,
) -> None:
    """Stage any DataFrame as trimmed strings, then publish it to the final table.

    Failures are audited and re-raised, so nothing reaches the final table if staging fails.
    `folder` is passed to `stage` and `statement` to `publish_staged`.
    """
    stage(as_published_text(df), staging_table, audit, folder)
    publish_staged(df.sparkSession, staging_table, audit, statement)


def stage(
    df: DataFrame, staging_table: str, audit: AuditTrail, folder: str | None = None
) -> None:
    """Overwrite the staging table with `df`, as an audited step.

    If `folder` is given, write pipe-delimited files there first and load the table from them.
    """
    get_final_table_name(staging_table)
    with audit.table_step(staging_table):
        if folder is not None:
            write_pipe_files(df, folder)
            df = read_pipe_files(df.sparkSession, folder, df.columns)
        overwrite_table(df, staging_table)


def publish_staged(
    spark: SparkSession,
    staging_table: str,
    audit: AuditTrail,
    statement: str | None = None,
) -> None:
    """Append the staging table to its final table by position, as an audited step.

    If `statement` is given, run that SQL instead of the append.
    """
    final_table = get_final_table_name(staging_table)
    with audit.table_step(final_table):
        if statement is None:
            append_by_position(spark.table(staging_table), final_table)
        else:
            run_statement(spark, statement)


def build_insert_new_keys_sql(staging_table: str, keys: Sequence[str]) -> str:
    """Build SQL that inserts the distinct staged rows whose key is not yet in the final table."""
    final_table = get_final_table_name(staging_table)
    join_condition = " AND ".join(f"staged.{key} <=> published.{key}" for key in keys)
    # Deduplicate both sides before the join so that duplicates cannot cause skew.
    return f"""
        INSERT INTO {final_table}
        SELECT staged.*
        FROM (SELECT DISTINCT * FROM {staging_table}) AS staged
        LEFT ANTI JOIN (SELECT DISTINCT {", ".join(keys)} FROM {final_table}) AS published
          ON {join_condition}
    """


def run_statement(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL statement with named `parameters` (`:name`). Invalid SQL raises immediately."""
    return spark.sql(statement, dict(parameters or {}))


def load_staged_files(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Replace `database.table` with the pipe-delimited files at `path`, which each have a header.

    Values map to `columns` by position. If `columns` is omitted, names come from the first header.
    The table is left unchanged if any file cannot be read.
    """
    df = read_delimited(
        spark, path, PIPE, header=True, columns=columns, recursiveFileLookup=True
    )
    replace_table(df, f"{database}.{table}")
