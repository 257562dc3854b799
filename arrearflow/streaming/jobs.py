"""Registry mapping each streaming job name to its source reader and job function."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from arrearflow.sources.landing import Landing
from arrearflow.sources.tables import stream_table
from arrearflow.streaming import records
from arrearflow.streaming.alerts import alert_on_failures
from arrearflow.streaming.live_table import LiveTable
from arrearflow.streaming.payments import total_daily_fees

JOBS = {
    "records": (Landing.stream, records.load_records),
    "credits": (Landing.stream, records.track_credits),
    "control-totals": (Landing.stream, records.reconcile_totals),
    "hourly-captures": (Landing.stream, records.count_hourly_captures),
    "step-alerts": (partial(stream_table, name="step_results"), alert_on_failures),
    "daily-fees": (partial(stream_table, name="payment_rows"), total_daily_fees),
}


def start_job(
    spark: SparkSession, name: str, data_dir: str, table: LiveTable
) -> StreamingQuery:
    """Start or resume the named streaming job."""
    read_stream, job = JOBS[name]
    return job(read_stream(spark, data_dir), table)
