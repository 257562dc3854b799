"""Check that streaming results are unaffected by micro-batch boundaries and restarts."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest

from arrearflow.plans import streams_sql
from arrearflow.sources.landing import Landing
from arrearflow.sources.tables import read_table, stream_table, table_path
from arrearflow.streaming import records
from arrearflow.streaming.alerts import alert_on_failures
from arrearflow.streaming.live_table import LiveTable
from arrearflow.streaming.payments import total_daily_fees
from tests.support import (
    assert_same_table,
    make_control_lines,
    run_duckdb_query,
    make_dataframe,
    make_landing_rows,
    record,
    collect_sorted_rows,
    write_tables,
)

JOBS = {
    "STREAM_RECORD_LOAD": ("landing_lines", records.load_records),
    "STREAM_CREDIT_STATE": ("landing_lines", records.track_credits),
    "STREAM_CONTROL_RECONCILIATION": ("landing_lines", records.reconcile_totals),
    "STREAM_HOURLY_CAPTURES": ("landing_lines", records.count_hourly_captures),
    "STREAM_STEP_ALERTS": ("step_results", alert_on_failures),
    "STREAM_PAYMENT_TOTALS": ("payment_rows", total_daily_fees),
}


class FailAfterWriteTable(LiveTable):
    """A LiveTable that fails after writing a micro-batch, before Spark commits it to the checkpoint."""

    def upsert(self, changes, batch_id):
        super().upsert(changes, batch_id)
        raise RuntimeError("stopped for the test")


@pytest.mark.parametrize("statement", JOBS)
def test_stream_matches_sql_after_reordering_restart_and_compaction(
    spark, workspace, awkward_dir, tmp_path, statement
):
    source_name, job = JOBS[statement]
    rows = pq.read_table(table_path(awkward_dir, source_name))
    shuffled_indices = Random(0).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / f"{source_name}.parquet"
    input_dir.mkdir()

    def write_chunks(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                rows.take(shuffled_indices[chunk_id::4]),
                input_dir / f"{chunk_id}.parquet",
            )

    def run_stream(table):
        source = stream_table(spark, str(tmp_path), source_name, bytes_per_batch=1)
        if source_name == "landing_lines":
            source = Landing(read_table(spark, awkward_dir, "landing_files"), source)
        job(source, table).awaitTermination()

    table = workspace.live_table("live")
    write_chunks(0)
    run_stream(table)
    write_chunks(1)
    with pytest.raises(Exception, match="stopped for the test"):
        run_stream(FailAfterWriteTable(table.name, table.checkpoint_folder))
    table.compact(spark)
    assert spark.table(table.changes_table).count() == table.read(spark).count()
    write_chunks(2, 3)
    run_stream(replace(table, compact_every=3))

    expected = run_duckdb_query(awkward_dir, getattr(streams_sql, statement))
    assert_same_table(table.read(spark).select(*expected.column_names), expected)
    assert spark.table(table.changes_table).where("batch_id BETWEEN 0 AND 2").isEmpty()


def test_stream_with_trigger_interval_keeps_running(
    spark, workspace, awkward_dir, tmp_path
):
    payments = read_table(spark, awkward_dir, "payment_rows")
    input_dir = tmp_path / "payment_rows.parquet"
    input_dir.mkdir()
    table = replace(workspace.live_table("fees"), interval="100 milliseconds")
    query = total_daily_fees(stream_table(spark, str(tmp_path), "payment_rows"), table)
    try:
        for delivery_count in (1, 2):
            payments.coalesce(1).write.parquet(str(input_dir), mode="append")
            # The first call may return based on a directory listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            payment_count = sum(row.payments for row in table.read(spark).collect())
            assert payment_count == delivery_count * payments.count()
    finally:
        query.stop()


def test_record_stream_loads_files_listed_after_start(spark, workspace, tmp_path):
    def write_landing_file(file_id):
        for name, rows in make_landing_rows(
            {file_id: ("EACEMEX_202301.txt", [record()])}
        ).items():
            make_dataframe(spark, rows, name).write.parquet(
                table_path(str(tmp_path), name), mode="append"
            )

    write_landing_file(1)
    table = replace(workspace.live_table("live"), interval="100 milliseconds")
    query = records.load_records(Landing.stream(spark, str(tmp_path)), table)
    try:
        write_landing_file(2)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read(spark), "file_id") == [(1,), (2,)]


def test_compaction_rewrites_only_changed_partitions(spark, workspace, tmp_path):
    files = {
        1: ("EACEMEX_202301.txt", [record()]),
        2: ("EACEMEX_202302.txt", [record()]),
    }
    landing = Landing.stream(spark, write_tables(tmp_path, make_landing_rows(files)))
    table = workspace.live_table("live")
    records.load_records(landing, table).awaitTermination()
    table.compact(spark)
    files_before = set(spark.table(table.changes_table).inputFiles())

    table.upsert(
        table.read(spark).where("file_id = 2").replace(1, 9, "line_no"), batch_id=1
    )
    table.compact(spark)
    (unchanged_file,) = files_before & set(
        spark.table(table.changes_table).inputFiles()
    )
    assert "cutoff=2023-01" in unchanged_file
    assert collect_sorted_rows(
        spark.table(table.changes_table), "file_id", "line_no"
    ) == [(1, 1), (2, 9)]


# Synthetic records: a correction with an earlier capture time, a second credit and a redelivered record.
LINES = [
    record(),
    "",
    record(usuario="LAST", hora_captura="09:59:59"),
    record(credito="2"),
]
LANDING_ROWS = make_landing_rows(
    {
        1: ("EACEMEX_a.txt", LINES),
        2: ("EACEMEX_b.txt", LINES[:1]),
        3: ("C_a.txt", make_control_lines(3)),
    }
)
NINE = datetime(2023, 1, 12, 9)
TEN = datetime(2023, 1, 12, 10)


@pytest.mark.parametrize(
    ("plan", "columns", "expected"),
    [
        ("stream_record_load", "file_id line_no", [(1, 3), (1, 4), (2, 1)]),
        (
            "stream_credit_state",
            "credito file_id records",
            [("100000001", 2, 3), ("2", 1, 1)],
        ),
        (
            "stream_control_reconciliation",
            "received status",
            [(1, "waiting"), (3, "complete")],
        ),
        ("stream_hourly_captures", "hour_start captures", [(NINE, 1), (TEN, 2)]),
    ],
)
def test_landing_line_streams_match_expected_rows(worked, plan, columns, expected):
    assert (
        collect_sorted_rows(worked(plan, **LANDING_ROWS), *columns.split()) == expected
    )


def test_alerts_match_expected_rows(worked):
    step_events = [(1, 0, "x"), (1, 0, "x"), (2, 7, "x"), (3, 9, ""), (4, 17, "x")]
    steps = [
        {
            "step_id": step_id,
            "step_ended_at": datetime(2023, 1, 2, hour),
            "error_text": error_text,
        }
        for step_id, hour, error_text in step_events
    ]
    assert collect_sorted_rows(
        worked("stream_step_alerts", step_results=steps).drop("process_name")
    ) == [
        (datetime(2023, 1, 1, 18), 3, 4, datetime(2023, 1, 2, 17)),
        (datetime(2023, 1, 2, 0), 3, 4, datetime(2023, 1, 2, 17)),
    ]


def test_daily_fees_match_expected_rows(worked):
    payments = [
        {"received_at": TEN, "cve_delegacion": district, "cuota_b62": fee}
        for district, fee in [("0", "1Aa"), ("99", "001"), ("99", "1-"), (None, None)]
    ]
    assert collect_sorted_rows(
        worked("stream_payment_totals", payment_rows=payments)
    ) == [
        (date(2023, 1, 12), None, 1, 1, 0),
        (date(2023, 1, 12), "99", 3, 1, Decimal("45.01")),
    ]
