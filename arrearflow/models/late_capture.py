"""Estimate the probability of late capture by office and movement type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearflow.functions.dates import capture_date, movement_date
from arrearflow.layout import OWNER_OFFICE
from arrearflow.session import checkpoint

# Prior weights as pseudo-counts: for marginal (office or type) rates, and for (office, type) cells.
_MARGIN_PRIOR_ROWS = 10
_CELL_PRIOR_ROWS = 100


def predict_late_capture_risk(
    movements: DataFrame, train_before: date, late_days: int = 30
) -> DataFrame:
    """Return the predicted `risk` and actual counts for each office and type in the test set.

    Rows captured before `train_before` form the training set, and rows from then on the test set.
    The office and the type each adjust the overall odds of late capture, and a pair's observed
    rate gains weight with its sample size. An unseen office or type has no effect on the odds.
    The table is scanned once; later steps run on one row per office and type.
    """
    group_keys = [*OWNER_OFFICE, "tipo_registro"]
    delay = F.datediff("captured_on", "moved_on")
    is_training = F.when(delay.isNotNull(), F.col("captured_on") < F.lit(train_before))
    is_late = delay > late_days
    cell_counts = checkpoint(
        movements.select(
            *group_keys,
            movement_date(F.col("fec_movto")).alias("moved_on"),
            capture_date(F.col("fec_captura")).alias("captured_on"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_training).alias("seen"),
            F.count_if(is_training & is_late).alias("seen_late"),
            F.count_if(~is_training).alias("test_rows"),
            F.count_if(~is_training & is_late).alias("late_rows"),
        )
    )
    overall_rate = cell_counts.agg(
        (F.sum("seen_late") + 1) / (F.sum("seen") + 2)
    ).scalar()
    overall = F.col("overall")

    def compute_marginal_rate(*columns: str) -> Column:
        window = Window.partitionBy(*columns)
        late_count = F.sum("seen_late").over(window)
        total_count = F.sum("seen").over(window)
        return _smooth_rate(late_count, total_count, overall, _MARGIN_PRIOR_ROWS)

    odds = _odds(F.col("office_rate")) * _odds(F.col("type_rate")) / _odds(overall)
    risk = _smooth_rate(
        F.col("seen_late"), F.col("seen"), odds / (1 + odds), _CELL_PRIOR_ROWS
    )
    return (
        cell_counts.withColumn("overall", overall_rate)
        .withColumns(
            {
                "office_rate": compute_marginal_rate(*OWNER_OFFICE),
                "type_rate": compute_marginal_rate("tipo_registro"),
            }
        )
        .where(F.col("test_rows") > 0)
        .select(*group_keys, "test_rows", "late_rows", risk.alias("risk"))
    )


def _smooth_rate(
    late_count: Column, total_count: Column, prior: Column, prior_weight: int
) -> Column:
    """Shrink the observed rate towards `prior`, using `prior_weight` pseudo-observations."""
    return (late_count + prior * prior_weight) / (total_count + prior_weight)


def _odds(rate: Column) -> Column:
    return rate / F.greatest(1 - rate, F.lit(1e-12))
