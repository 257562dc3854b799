"""Plans that publish through the staging layer, or run SQL on the published tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.audit.entries import FINAL_LAYER, STAGING_LAYER
from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.layout import CUTOFF_COLUMNS, FINAL_COLUMNS, MOVEMENT_LAYOUT
from arrearflow.loads.publish import (
    build_insert_new_keys_sql,
    publish,
    publish_staged,
    run_statement,
    stage,
)
from arrearflow.plans.workspace import Workspace
from arrearflow.reports.staging import check_headers
from arrearflow.session import checkpoint
from arrearflow.sources.delimited import staged_rows
from arrearflow.sources.tables import SCHEMAS, read_table, register_table

MOVEMENTS_PER_ZONE = """
    SELECT offices.zone_name,
           movements.tipo_registro,
           count(*) AS movement_rows,
           count(DISTINCT movements.cve_patron) AS employers,
           count(DISTINCT movements.credito) AS credits
    FROM {movements} AS movements
    LEFT JOIN {offices} AS offices
      ON offices.office_code = movements.cve_delegacion || movements.cve_subdelegacion
    GROUP BY offices.zone_name, movements.tipo_registro
"""


def stage_and_publish(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Publish payments in two batches and return the staging and final rows, tagged by `layer`."""
    workspace = Workspace.create(spark)
    staging_table = workspace.staging("pagos")
    final_table = workspace.final("pagos")
    payments = read_table(spark, data_dir, "payment_rows")
    audit = workspace.audit_trail()
    is_first_batch = F.col("received_at") < timestamp_ntz_literal(second_batch_from)
    for batch_filter in (is_first_batch, ~is_first_batch):
        batch = payments.where(batch_filter).select(
            "row_id",
            "cve_patron",
            "cve_nss",
            "nombre_trabajador",
            "folio_incapacidad",
            "importe",
        )
        publish(batch, staging_table, audit, folder=workspace.path("pipe_files"))
    staged_df = spark.table(staging_table).select(
        F.lit(STAGING_LAYER).alias("layer"), "*"
    )
    return staged_df.union(spark.table(final_table).select(F.lit(FINAL_LAYER), "*"))


def publish_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only staged rows with new keys and return before/after row counts per cut-off."""
    workspace = Workspace.create(spark)
    staging_table = workspace.staging("movimientos")
    audit = workspace.audit_trail()
    final_table = workspace.final_copy(
        read_table(spark, data_dir, "movements"), "movimientos"
    )

    def count_by_cutoff(alias: str) -> DataFrame:
        return (
            spark.table(final_table)
            .groupBy(*CUTOFF_COLUMNS)
            .agg(F.count("*").alias(alias))
        )

    counts_before = checkpoint(count_by_cutoff("before"))
    stage(
        staged_rows(read_table(spark, data_dir, "staged_lines"), FINAL_COLUMNS),
        staging_table,
        audit,
    )
    publish_staged(
        spark,
        staging_table,
        audit,
        build_insert_new_keys_sql(staging_table, MOVEMENT_LAYOUT.key_names),
    )
    rows_before = F.zeroifnull(F.sum("before"))
    rows_after = F.sum("after")
    return (
        counts_before.unionByName(count_by_cutoff("after"), allowMissingColumns=True)
        .groupBy(*CUTOFF_COLUMNS)
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("rows_added"),
            rows_after.alias("rows_after"),
        )
    )


def staged_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged file's header and rows against the final table's columns."""
    return check_headers(read_table(spark, data_dir, "staged_lines"))


def run_select_statement(
    spark: SparkSession, data_dir: str, statement: str = MOVEMENTS_PER_ZONE
) -> DataFrame:
    """Run SQL, resolving each `{name}` to a `data_dir` table registered in the final database."""
    workspace = Workspace.create(spark)
    for name in SCHEMAS:
        if (placeholder := "{" + name + "}") in statement:
            register_table(spark, data_dir, name, workspace.final(name))
            statement = statement.replace(placeholder, workspace.final(name))
    return run_statement(spark, statement)
