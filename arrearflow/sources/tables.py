"""Read tables from a data folder, where each is a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrearflow.layout import FINAL_COLUMNS

SCHEMAS = {
    "landing_files": "file_id bigint, file_name string, arrived_at timestamp_ntz",
    "landing_lines": "file_id bigint, line_no bigint, line string",
    "movements": ", ".join(f"{name} string" for name in FINAL_COLUMNS),
    "staged_lines": "stage_id bigint, line_no bigint, line string",
    "payment_rows": """
        row_id bigint, source_name string, cve_patron string, periodo string,
        cve_delegacion string, cve_nss string, nombre_trabajador string, folio_incapacidad string,
        fec_movto_incidencia string, fec_ini_desc_info string, dias_cotizados string,
        cuota_b62 string, importe string, referencia string, porcentaje string,
        salario_diario string, prima_riesgo string, factor_ajuste string,
        received_at timestamp_ntz""",
    "step_results": """
        step_id bigint, run_id bigint, process_name string, target_table string, step_name string,
        source_name string, run_started_at timestamp_ntz, step_started_at timestamp_ntz,
        step_ended_at timestamp_ntz, error_code string, error_text string, exception_text string""",
    "audit_log": """
        id bigint, id_proceso int, nom_grupo string, nom_tabla string, nom_fuente string,
        nom_proceso string, des_proceso string, des_capa string, nom_usuario string,
        fec_inicio timestamp_ntz, fec_fin timestamp_ntz, fec_proceso_inicio timestamp_ntz,
        fec_proceso_fin timestamp_ntz, num_registros bigint, num_error int, des_error string,
        num_advertencia int, des_advertencia string, des_estatus string""",
    "offices": "office_code string, office_name string, zone_name string, merged_into string",
    "error_types": "error_code string, error_label string",
}

BYTES_PER_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of bounded size."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    path_glob = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(path_glob)


def register_table(
    spark: SparkSession, data_dir: str, name: str, view_name: str
) -> None:
    """Register a table as the view `view_name`, so SQL can query it but not modify it."""
    path = table_path(data_dir, name).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{path}`")
