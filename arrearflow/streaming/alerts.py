"""Alert on repeated process failures in the step results stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrearflow.functions.errors import has_failed
from arrearflow.streaming.dedup import deduplicate_stream
from arrearflow.streaming.live_table import LiveTable


def alert_on_failures(
    step_results: DataFrame,
    table: LiveTable,
    min_failures: int = 3,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingQuery:
    """Upsert one alert into `table` per sliding window and process with at least `min_failures`.

    Duplicate step results count once. Late results update existing alerts without duplicating them.
    """
    ended_at = F.col("step_ended_at")
    failed = F.col("failed")
    finished_steps = step_results.where(ended_at.isNotNull()).select(
        "step_id",
        "process_name",
        ended_at,
        has_failed(F.col("error_text")).alias("failed"),
    )
    metrics = {
        "failures": F.count_if(failed),
        "steps": F.count("*"),
        "last_failed_at": F.max(F.when(failed, ended_at)),
    }
    alerts = (
        deduplicate_stream(finished_steps)
        .groupBy(F.window(ended_at, window_duration, slide_duration), "process_name")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .where(F.col("failures") >= min_failures)
        .select(F.col("window.start").alias("window_start"), "process_name", *metrics)
    )
    return table.start(alerts, ["window_start", "process_name"])
