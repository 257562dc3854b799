"""Approximate metrics from mergeable sketches, using one scan and shuffling kilobytes per task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import capture_delay_days
from arrearflow.layout import CUTOFF_COLUMNS, MOVEMENT_LAYOUT
from arrearflow.sources.landing import Landing

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_credits(landing: Landing) -> DataFrame:
    """Count records and estimate distinct credits and employers by cut-off, by year and overall.

    `level` is the number of cut-off columns grouped by. Only monthly sketches are built from the
    records; the other levels merge those sketches.
    """
    sketch_fields = {"credits": "credito", "employers": "cve_patron"}
    monthly_sketches = (
        landing.records(*CUTOFF_COLUMNS)
        .select(
            *CUTOFF_COLUMNS,
            *[
                MOVEMENT_LAYOUT.value(field).alias(name)
                for name, field in sketch_fields.items()
            ],
        )
        .groupBy(*CUTOFF_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            *[
                F.hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
                for name in sketch_fields
            ],
        )
    )
    metrics = [
        F.zeroifnull(F.sum("records")).alias("records"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_fields
        ],
    ]
    level_dfs = [
        monthly_sketches.groupBy(*CUTOFF_COLUMNS[:level]).agg(
            F.lit(level).alias("level"), *metrics
        )
        for level in range(len(CUTOFF_COLUMNS) + 1)
    ]
    all_levels = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )
    return all_levels.select("level", *CUTOFF_COLUMNS, "records", *sketch_fields)


def capture_delay_percentiles(movements: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile capture delay in days for each district."""
    percentiles = F.percentile_approx(
        "delay", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        movements.withColumn(
            "delay", capture_delay_days(F.col("fec_movto"), F.col("fec_captura"))
        )
        .groupBy("cve_delegacion")
        .agg(F.count("delay").alias("movement_rows"), percentiles.alias("delays"))
        .where(F.col("movement_rows") > 0)
        .select(
            "cve_delegacion",
            "movement_rows",
            *[
                F.col("delays")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
        )
    )
