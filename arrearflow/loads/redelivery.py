"""Record file load in which a redelivered file replaces its previous delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.movements import build_landed_movements
from arrearflow.operators.ranking import keep_last
from arrearflow.session import checkpoint
from arrearflow.sources.landing import ARRIVAL_ORDER, Landing

_DELIVERY_COLUMNS = ["file_name", *ARRIVAL_ORDER]


def load_newest_deliveries(
    landing: Landing, table: FinalTable, load_time: datetime
) -> None:
    """Load the latest delivery of each file name, even if deliveries arrive out of order.

    Old rows are replaced in one swap per monthly partition, after all new rows have been read and
    written. Deliveries are logged last, so an interrupted run can be recovered by rerunning it.
    """
    pending = landing.restricted_to(
        checkpoint(_find_files_to_load(landing.record_files(), table.deliveries()))
    )
    if not pending.files.isEmpty():
        movements = build_landed_movements(pending, load_time)
        table.replace(pending.record_files(), "file_name", movements, grouped=True)
        table.note(pending.files, replaced_earlier=True)


def _find_files_to_load(
    incoming_files: DataFrame, loaded_files: DataFrame
) -> DataFrame:
    """Return incoming files that are the latest for their name but not yet its only loaded copy."""
    is_incoming = F.isnull("noted_at")
    deliveries = (
        loaded_files.unionByName(
            incoming_files.select(*_DELIVERY_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*_DELIVERY_COLUMNS)
        .agg(
            F.some(is_incoming).alias("is_offered"),
            F.count("noted_at").alias("loads"),
            F.max("noted_at").alias("loaded_at"),
            F.max(F.when(F.col("replaced_earlier"), F.col("noted_at"))).alias(
                "replaced_at"
            ),
        )
    )
    file_name_aggs = F.sum("loads").alias("all_loads"), F.max("loaded_at").alias(
        "last_loaded_at"
    )
    latest = keep_last(deliveries, ["file_name"], ARRIVAL_ORDER, *file_name_aggs)
    is_only_load = (F.col("loads") == 1) & (F.col("all_loads") == 1)
    replaced_all = F.coalesce(
        F.col("replaced_at") == F.col("last_loaded_at"), F.lit(False)
    )
    return latest.where(F.col("is_offered") & ~is_only_load & ~replaced_all).select(
        *_DELIVERY_COLUMNS
    )
