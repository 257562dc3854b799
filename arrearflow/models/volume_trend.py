"""Linear trend forecast of each office's monthly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import cutoff_start
from arrearflow.functions.evaluation import with_pushdown_barrier
from arrearflow.layout import CUTOFF_COLUMNS, MOVEMENT_LAYOUT, OWNER_OFFICE
from arrearflow.session import checkpoint

_EPSILON = 1e-9


def fit_volume_trends(movements: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each office's monthly volume and forecast the next month.

    Volume is the distinct key count per cut-off. Months are indexed from 0 over the whole table's
    cut-off range. Empty months contribute nothing to the regression sums, so need no zero-filling.
    """
    cutoff = F.col("cutoff")
    volumes = checkpoint(
        movements.withColumn(
            "cutoff", with_pushdown_barrier(cutoff_start(*map(F.col, CUTOFF_COLUMNS)))
        )
        .dropna(subset=["cutoff", *OWNER_OFFICE])
        .select(cutoff, *MOVEMENT_LAYOUT.key_names)
        .distinct()
        .groupBy(*OWNER_OFFICE, (F.year(cutoff) * 12 + F.month(cutoff)).alias("month"))
        .agg(F.count("*").alias("volume"))
    )
    ((first_month, last_month),) = (
        volumes.agg(F.min("month"), F.max("month")).fillna(0).collect()
    )
    num_months = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2
    sum_of_squares = num_months * (num_months**2 - 1) / 12

    mean_volume = F.sum("volume") / num_months
    slope = F.sum((F.col("month") - mean_month) * F.col("volume")) / (
        sum_of_squares or 1
    )
    trend_columns = {
        "slope": slope,
        "intercept": mean_volume + slope * (first_month - mean_month),
        "forecast": mean_volume + slope * (last_month + 1 - mean_month),
    }
    return volumes.groupBy(*OWNER_OFFICE).agg(
        F.lit(num_months).alias("months"),
        *[
            F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value).alias(name)
            for name, value in trend_columns.items()
        ],
    )
