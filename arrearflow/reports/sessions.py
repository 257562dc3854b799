"""Sessionisation of movement captures by user."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearflow.functions.dates import capture_time
from arrearflow.functions.evaluation import with_pushdown_barrier
from arrearflow.layout import MOVEMENT_LAYOUT
from arrearflow.operators.joins import join_lookup
from arrearflow.session import checkpoint


def sessionise_captures(
    movements: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each user's captures into sessions, split by inactivity longer than `max_gap`.

    A single account, such as a batch user, may heavily skew the data. Captures are therefore
    pre-aggregated into time slots of length `max_gap`, which cannot span two sessions. The window
    that detects gaps then sees one row per slot, so the time range bounds its partition size.
    """
    captured_at = capture_time(F.col("fec_captura"), F.col("hora_captura"))
    slot = F.window(
        "captured_at", f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    per_credit = checkpoint(
        movements.where(F.col("usuario").isNotNull())
        .select(*MOVEMENT_LAYOUT.names)
        .distinct()
        .withColumn("captured_at", with_pushdown_barrier(captured_at))
        .select("usuario", slot.start.alias("slot"), "credito", "captured_at")
        .groupBy("usuario", "slot", "credito")
        .agg(
            F.min("captured_at").alias("first_at"),
            F.max("captured_at").alias("last_at"),
            F.count("*").alias("captures"),
        )
    )
    user_window = Window.partitionBy("usuario").orderBy("slot")
    is_same_session = F.col("first_at") <= F.lag("last_at").over(user_window) + F.lit(
        max_gap
    )
    slots = (
        per_credit.groupBy("usuario", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("start", F.when(is_same_session, None).otherwise(F.col("first_at")))
        .select("usuario", "slot", F.max("start").over(user_window).alias("started_at"))
    )
    return (
        join_lookup(per_credit, checkpoint(slots), ["usuario", "slot"])
        .groupBy("usuario", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("captures").alias("captures"),
            F.count_distinct("credito").alias("credits"),
        )
    )
