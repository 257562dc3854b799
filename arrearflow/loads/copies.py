"""Export the final table for downstream consumers as pipe-delimited files or a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions import dates
from arrearflow.functions.text import trim_to_null
from arrearflow.layout import CUTOFF_COLUMNS, FINAL_COLUMNS
from arrearflow.loads.movements import (
    CUTOFF_PARTITION,
    UNSORTED_WRITE_SETTINGS,
    cluster_by_cutoff,
    with_cutoff_partition,
)
from arrearflow.session import settings
from arrearflow.sinks.pipe_files import pipe_line, write_pipe_files
from arrearflow.sinks.tables import overwrite_table


def export_movements(
    movements: DataFrame, output_dir: str, grouped: bool = False
) -> DataFrame:
    """Overwrite `output_dir` with trimmed, pipe-delimited movements partitioned by cut-off.

    Set `grouped` to skip the shuffle if rows are already clustered by cut-off, as in `FinalTable`.
    Returns each row's cut-off and the `line` written for it.
    """
    values = [trim_to_null(F.col(name)).alias(name) for name in FINAL_COLUMNS]
    clustered = (
        with_cutoff_partition(movements) if grouped else cluster_by_cutoff(movements)
    )
    with settings(movements.sparkSession, UNSORTED_WRITE_SETTINGS):
        write_pipe_files(
            clustered.select(*values, CUTOFF_PARTITION), output_dir, CUTOFF_PARTITION
        )
    return movements.select(*CUTOFF_COLUMNS, pipe_line(values).alias("line"))


def write_typed_movements(movements: DataFrame, table: str) -> None:
    """Overwrite `table` with the movements, parsing dates and timestamps (null if invalid)."""
    typed = movements.select(
        "cve_patron",
        "credito",
        "tipo_registro",
        "cve_delegacion",
        "usuario",
        dates.period_start(F.col("periodo")).alias("period_start"),
        dates.cutoff_start(F.col("anio_corte"), F.col("mes_corte")).alias(
            "cutoff_start"
        ),
        dates.movement_date(F.col("fec_movto")).alias("movement_date"),
        dates.capture_date(F.col("fec_captura")).alias("capture_date"),
        dates.capture_time(F.col("fec_captura"), F.col("hora_captura")).alias(
            "captured_at"
        ),
    )
    delay_days = F.datediff("capture_date", "movement_date")
    overwrite_table(typed.withColumn("delay_days", delay_days), table)
