"""Reports on the current state and history of credits.

Rows are reduced to one per credit and valid day or month before any window is applied, so window
partition size is bounded by the date range rather than by a credit's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearflow.functions.dates import cutoff_start, movement_date
from arrearflow.functions.evaluation import with_pushdown_barrier
from arrearflow.functions.text import is_digits
from arrearflow.layout import CUTOFF_COLUMNS, OWNER_OFFICE
from arrearflow.operators.ranking import keep_last


def get_current_state(movements: DataFrame) -> DataFrame:
    """Return each credit's latest type, employer and office, and its movement date range."""
    state_columns = ["tipo_registro", "cve_patron", *OWNER_OFFICE]
    latest = keep_last(
        _filter_valid_movements(movements, "fec_carga", *state_columns),
        ["credito"],
        ["day", "fec_carga", *state_columns],
        F.min("day").alias("first_date"),
        F.count_distinct("day").alias("movement_days"),
    )
    last_date = F.col("day").alias("last_date")
    return latest.select(
        "credito", *state_columns, "first_date", last_date, "movement_days"
    )


def build_type_history(movements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each credit's movement type; `valid_to` is exclusive.

    If a credit has several types on the same day, the maximum is used.
    """
    credit_window = Window.partitionBy("credito").orderBy("day")
    return (
        _filter_valid_movements(movements, "tipo_registro")
        .where(F.col("tipo_registro").isNotNull())
        .groupBy("credito", "day")
        .agg(F.max("tipo_registro").alias("tipo_registro"))
        .withColumn("type_before", F.lag("tipo_registro").over(credit_window))
        .where(~F.col("tipo_registro").eqNullSafe(F.col("type_before")))
        .select(
            "credito",
            F.row_number().over(credit_window).alias("version"),
            "tipo_registro",
            F.col("day").alias("valid_from"),
            F.lead("day").over(credit_window).alias("valid_to"),
        )
    )


def count_changes_by_cutoff(movements: DataFrame) -> DataFrame:
    """Count new, continuing, returning and dropped credits per cut-off month."""
    cutoff = F.col("cutoff")
    credit_window = Window.partitionBy("credito").orderBy(cutoff)
    credit_months = (
        movements.where(is_digits(F.col("credito")))
        .select(
            "credito",
            with_pushdown_barrier(cutoff_start(*map(F.col, CUTOFF_COLUMNS))).alias(
                "cutoff"
            ),
        )
        .where(cutoff.isNotNull())
        .distinct()
        .select(cutoff, F.lag(cutoff).over(credit_window).alias("seen_before"))
    )
    monthly_counts = credit_months.groupBy(cutoff).agg(
        F.count("*").alias("credits"),
        F.count_if(F.isnull("seen_before")).alias("new_credits"),
        F.count_if(F.col("seen_before") == F.add_months(cutoff, -1)).alias(
            "continuing_credits"
        ),
        F.count_if(F.col("seen_before") < F.add_months(cutoff, -1)).alias(
            "returning_credits"
        ),
    )
    # Carry each month's credit count forward to the next month to derive dropped credits.
    count_columns = monthly_counts.columns[1:]
    return (
        monthly_counts.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months(cutoff, F.col("ahead")).alias("cutoff"))
        .agg(
            *[
                F.sum(F.when(F.col("ahead") == 0, F.col(name))).alias(name)
                for name in count_columns
            ],
            F.sum(F.col("ahead") * F.col("credits")).alias("carried_in"),
        )
        .where(F.col("credits").isNotNull())
        .withColumn(
            "dropped_credits", F.col("carried_in") - F.col("continuing_credits")
        )
        .drop("carried_in")
    )


def _filter_valid_movements(movements: DataFrame, *columns: str) -> DataFrame:
    """Return the movements with a well-formed credit number and a valid date, parsed as `day`."""
    return (
        movements.where(is_digits(F.col("credito")))
        .select(
            "credito",
            with_pushdown_barrier(movement_date(F.col("fec_movto"))).alias("day"),
            *columns,
        )
        .where(F.col("day").isNotNull())
    )
