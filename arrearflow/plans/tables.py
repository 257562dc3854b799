"""Plans that apply the generic table operators to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.audit.entries import FINAL_LAYER
from arrearflow.operators import tables
from arrearflow.operators.ordered import with_global_row_number
from arrearflow.sources.tables import SCHEMAS, read_table, table_path

STEP_OUTCOME_COLUMNS = {
    "proceso": "VARCHAR2",
    "codigo": "varchar",
    "capa_final": "bool",
    "num_error": "Int",
    "registros": "dob",
}


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's row count and columns using its stored, not declared, schema."""
    stored_tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in SCHEMAS
    }
    return tables.summarise_tables(stored_tables)


def movement_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the final movements table."""
    return tables.profile_columns(read_table(spark, data_dir, "movements"))


def enumerate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global 1-based row number, as a string, to landing lines ordered by file and line."""
    lines = read_table(spark, data_dir, "landing_lines")
    numbered_lines = with_global_row_number(lines, ["file_id", "line_no"], "row_no")
    return numbered_lines.withColumn("row_no", F.col("row_no").cast("string"))


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename five movement columns by position, swapping the names of the two date columns."""
    movements = read_table(spark, data_dir, "movements")
    return tables.rename_columns(
        movements.select(
            "cve_patron", "credito", "fec_movto", "fec_captura", "usuario"
        ),
        ["r_cve_patron", "cve_credito", "fec_captura", "fec_movto", "usuario"],
    )


def typed_table_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the step outcomes from `audit_log` and `step_results` under a declared schema."""
    audit_log = read_table(spark, data_dir, "audit_log").select(
        "nom_proceso",
        "des_estatus",
        F.col("des_capa") == FINAL_LAYER,
        "num_error",
        "num_registros",
    )
    is_final_layer = F.col("target_table").startswith(FINAL_LAYER)
    step_results = read_table(spark, data_dir, "step_results").select(
        "process_name", "error_code", is_final_layer, F.lit(None), F.lit(None)
    )
    empty_df = tables.create_empty_table(spark, STEP_OUTCOME_COLUMNS)
    return tables.union_by_position(empty_df, audit_log, step_results)
