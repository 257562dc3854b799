"""Build audit table entries from load step results.

A step is a row with `process_name`, `run_started_at`, `step_started_at`, `step_ended_at`,
`error_code`, `error_text` and `error_label` (the code's label in the error catalog). A step is
filtered out if its code does not start with a digit, or if it failed with a code that has no label.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.functions.errors import has_failed

AUDIT_COLUMNS = (
    "id_proceso",
    "nom_grupo",
    "nom_tabla",
    "nom_fuente",
    "nom_proceso",
    "des_proceso",
    "des_capa",
    "nom_usuario",
    "fec_inicio",
    "fec_fin",
    "fec_proceso_inicio",
    "fec_proceso_fin",
    "num_registros",
    "num_error",
    "des_error",
    "num_advertencia",
    "des_advertencia",
    "des_estatus",
)

# Process and source identifiers in the audit table, and its length limit for error descriptions.
PROCESS_ID = 7
SOURCE_NAME = "cobranza"
MAX_ERROR_LENGTH = 149

# Data layers. Each database name is prefixed with its layer.
LANDING_LAYER = "la"
STAGING_LAYER = "lt"
FINAL_LAYER = "te"

OK = "OK"
ERROR = "ERROR"


def build_table_entries(
    steps: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build entries for steps that wrote to `target_table`, with its `row_count` after the write.

    The target must be `database.table` in the staging or the final layer.
    """
    target = F.col("target_table")
    table = table_name(target)
    step_name = F.concat("process_name", F.lit("-"), table)
    step_fields = {
        "nom_tabla": table,
        "nom_fuente": F.lit(SOURCE_NAME),
        "nom_proceso": step_name,
        "des_proceso": step_name,
        "des_capa": F.substring(target, 1, 2),
        "num_registros": F.col("row_count"),
    }
    is_valid_target = target.rlike(
        rf"\A(?:{STAGING_LAYER}|{FINAL_LAYER})[^.]*\.[^.]*\z"
    )
    return _build_entries(steps.where(is_valid_target), step_fields, extra_columns)


def build_landing_entries(
    steps: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build entries from `step_name` and `source_name` for steps that never reached a table."""
    step_fields = {
        "nom_tabla": F.col("process_name"),
        "nom_fuente": F.col("source_name"),
        "nom_proceso": F.col("process_name"),
        "des_proceso": F.col("step_name"),
        "des_capa": F.lit(LANDING_LAYER),
        "num_registros": F.lit(0).cast("bigint"),
    }
    return _build_entries(steps, step_fields, extra_columns)


def table_name(target: Column) -> Column:
    """Extract the table name from `database.table`."""
    return F.substring_index(target, ".", -1)


def generate_entry_id() -> Column:
    """Generate a random UUID for each row, as 32 hexadecimal digits."""
    return F.replace(F.uuid(), F.lit("-"), F.lit(""))


def _build_entries(
    steps: DataFrame, step_fields: Mapping[str, Column], extra_columns: Sequence[str]
) -> DataFrame:
    code = F.col("error_code")
    label = F.col("error_label")
    failed = has_failed(F.col("error_text"))
    description = F.substring(
        F.concat_ws("-", label, "error_text"), 1, MAX_ERROR_LENGTH
    )
    fields = {
        **step_fields,
        "id_proceso": F.lit(PROCESS_ID),
        "nom_grupo": generate_entry_id(),
        "nom_usuario": F.current_user(),
        "fec_inicio": F.col("run_started_at"),
        "fec_fin": timestamp_ntz_literal(datetime.now()),
        "fec_proceso_inicio": F.col("step_started_at"),
        "fec_proceso_fin": F.col("step_ended_at"),
        "num_error": F.substring(code, 1, 1).try_cast("int"),
        "des_error": F.when(failed, description).otherwise(""),
        "num_advertencia": F.lit(0),
        "des_advertencia": F.lit(""),
        "des_estatus": F.when(failed, ERROR).otherwise(OK),
    }
    valid_steps = steps.where(code.rlike(r"\A[0-9]") & (label.isNotNull() | ~failed))
    return valid_steps.select(
        *extra_columns, *[fields[name].alias(name) for name in AUDIT_COLUMNS]
    )
