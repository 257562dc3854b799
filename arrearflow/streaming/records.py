"""Streaming jobs over landing data. Each takes a `Landing` whose lines are a streaming DataFrame."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrearflow.functions.dates import capture_time
from arrearflow.functions.evaluation import with_pushdown_barrier
from arrearflow.functions.file_names import stem
from arrearflow.functions.lines import TOTAL_LINE_NO, parse_declared_total
from arrearflow.functions.text import is_digits
from arrearflow.layout import CUTOFF_COLUMNS, MOVEMENT_LAYOUT
from arrearflow.loads.movements import (
    CUTOFF_PARTITION,
    movement_rows,
    with_cutoff_partition,
)
from arrearflow.operators.joins import join_lookup
from arrearflow.operators.ranking import keep_last
from arrearflow.reports.controls import get_latest_control_files
from arrearflow.session import checkpoint
from arrearflow.sources.landing import Landing
from arrearflow.streaming.dedup import deduplicate_stream
from arrearflow.streaming.live_table import LiveTable


def load_records(landing: Landing, table: LiveTable) -> StreamingQuery:
    """Upsert the latest record for each file and key into `table`, in the published format.

    Rows are versioned by line number, so a late-arriving line never overwrites a higher-numbered
    one. This relies only on the target table, so no streaming state accumulates. Each row gets the
    load time of its micro-batch. The table is partitioned by cutoff, so each month can be read and
    compacted independently.
    """

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        latest_df = landing.of_batch(batch_df).kept_records(*CUTOFF_COLUMNS)
        keyed_df = latest_df.withColumn("record_key", MOVEMENT_LAYOUT.key())
        movements_df = movement_rows(
            keyed_df, datetime.now(), keep=["file_id", "line_no", "record_key"]
        )
        return with_cutoff_partition(movements_df)

    merge_keys = [CUTOFF_PARTITION, "file_id", "record_key"]
    return table.start(
        landing.lines, merge_keys, "line_no", prepare_batch, CUTOFF_PARTITION
    )


def track_credits(landing: Landing, table: LiveTable) -> StreamingQuery:
    """Upsert each credit's most recently captured movement and record count into `table`."""
    order_columns = ["captured_at", "file_id", "line_no"]
    fields = ["credito", "cve_patron", "tipo_registro", "usuario"]
    captures = (
        landing.records()
        .withColumn("captured_at", _captured_at())
        .select(
            *order_columns,
            *[MOVEMENT_LAYOUT.value(name).alias(name) for name in fields],
        )
        .where(is_digits(F.col("credito")) & F.col("captured_at").isNotNull())
    )
    latest_df = keep_last(
        captures, ["credito"], order_columns, F.count("*").alias("records")
    )
    return table.start(latest_df, ["credito"])


def reconcile_totals(landing: Landing, table: LiveTable) -> StreamingQuery:
    """Upsert each record file's received count, declared total and status into `table`.

    A control file's total line is joined to the record files it describes, so a single aggregation
    reconciles counts and totals regardless of arrival order.
    """
    files = landing.record_files().withColumn("stem", stem(F.col("file_name")))
    matched_files = checkpoint(
        join_lookup(files, get_latest_control_files(landing), "stem").select(
            "file_id", "file_name", "control_file_id"
        )
    )
    totals = landing.lines.where(F.col("line_no") == TOTAL_LINE_NO).select(
        F.col("file_id").alias("control_file_id"),
        parse_declared_total(F.col("line")).alias("declared"),
    )
    records = landing.records("file_name").select("file_id", "file_name", "line_no")
    events = records.unionByName(
        join_lookup(matched_files, totals, "control_file_id"), allowMissingColumns=True
    )
    received = F.col("received")
    declared = F.col("declared")
    status = (
        F.when(declared.isNull(), "waiting")
        .when(received < declared, "short")
        .when(received == declared, "complete")
        .otherwise("over")
    )
    progress = (
        events.groupBy("file_id", "file_name")
        .agg(F.count("line_no").alias("received"), F.max("declared").alias("declared"))
        .where(received > 0)
        .withColumn("status", status)
    )
    return table.start(progress, ["file_id"])


def count_hourly_captures(landing: Landing, table: LiveTable) -> StreamingQuery:
    """Deduplicate records and upsert capture counts into `table` by hour and district."""
    counts = (
        deduplicate_stream(
            landing.records().select(MOVEMENT_LAYOUT.content().alias("record"))
        )
        .select(
            _captured_at().alias("at"),
            MOVEMENT_LAYOUT.value("cve_delegacion").alias("district"),
        )
        .groupBy(F.window("at", "1 hour"), F.col("district").alias("cve_delegacion"))
        .agg(F.count("*").alias("captures"))
        .select(F.col("window.start").alias("hour_start"), "cve_delegacion", "captures")
    )
    return table.start(counts, ["hour_start", "cve_delegacion"])


def _captured_at() -> Column:
    day = MOVEMENT_LAYOUT.field("fec_captura")
    time = MOVEMENT_LAYOUT.field("hora_captura")
    return with_pushdown_barrier(capture_time(day, time))
