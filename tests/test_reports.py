"""Edge case tests for reports, with hand-computed expected results."""

from datetime import date, datetime, timedelta

from arrearflow.reports import credits, deliveries, runs, sessions
from tests.support import (
    make_dataframe,
    make_landing,
    make_movement,
    collect_sorted_rows,
)


def make_audit_table(spark, *entries):
    """Build an audit table from (minutes since run start, layer, status) tuples in insertion order."""
    start = datetime(2023, 1, 1)
    rows = [
        {
            "id": entry_id,
            "nom_grupo": str(entry_id),
            "nom_tabla": "t",
            "des_capa": layer,
            "des_estatus": status,
        }
        | {"fec_inicio": start, "fec_fin": start + timedelta(minutes=minutes)}
        for entry_id, (minutes, layer, status) in enumerate(entries)
    ]
    return make_dataframe(spark, rows, "audit_log")


def test_checksum_collisions_are_resolved_by_comparing_lines(spark):
    contents = ["abc", "cba", "abc", "cba", "bca", "xxz", "yyz", "yyz", "", ""]
    files = {
        file_id: ("EACEMEX_1.txt", list(lines))
        for file_id, lines in enumerate(contents)
    }
    duplicates_df = deliveries.find_duplicate_files(make_landing(spark, files))
    assert collect_sorted_rows(duplicates_df, "file_id", "original_file_id") == [
        (2, 0),
        (3, 1),
        (7, 6),
    ]


def test_gap_of_exactly_thirty_minutes_continues_session_past_midnight(spark):
    capture_times = [
        ("11/01/2023", "23:45:00"),
        ("12/01/2023", "00:15:00"),
        ("12/01/2023", "00:45:01"),
    ]
    rows = [
        make_movement(fec_captura=day, hora_captura=time) for day, time in capture_times
    ]
    assert collect_sorted_rows(
        sessions.sessionise_captures(make_dataframe(spark, rows * 2, "movements"))
    ) == [
        ("USER1", datetime(2023, 1, 11, 23, 45), datetime(2023, 1, 12, 0, 15), 2, 1),
        (
            "USER1",
            datetime(2023, 1, 12, 0, 45, 1),
            datetime(2023, 1, 12, 0, 45, 1),
            1,
            1,
        ),
    ]


def test_no_credits_count_as_dropped_after_an_empty_month(spark):
    monthly_credits = [("01", "1"), ("01", "2"), ("02", "1"), ("04", "2"), ("04", "3")]
    df = make_dataframe(
        spark,
        [make_movement(mes_corte=m, credito=c) for m, c in monthly_credits],
        "movements",
    )
    assert collect_sorted_rows(credits.count_changes_by_cutoff(df)) == [
        (date(2023, 1, 1), 2, 2, 0, 0, 0),
        (date(2023, 2, 1), 1, 0, 1, 0, 1),
        (date(2023, 4, 1), 2, 1, 0, 1, 0),
    ]


def test_run_becomes_overdue_at_11_hours_57_minutes(spark):
    for minutes, overdue in {716.999: False, 717: True}.items():
        assert (
            runs.summarise_runs(make_audit_table(spark, (minutes, "te", "OK")))
            .first()
            .overdue
            == overdue
        )


def test_failure_streaks_are_ordered_by_end_time_not_id(spark):
    statuses = {5: "ERROR", 1: "ERROR", 3: "OK", 2: "ERROR", 4: "ERROR"}
    audit_df = make_audit_table(
        spark, *[(minutes, "te", status) for minutes, status in statuses.items()]
    )
    assert collect_sorted_rows(
        runs.find_failure_streaks(audit_df), "first_id", "failures", "recovered_at"
    ) == [
        (1, 2, datetime(2023, 1, 1, 0, 3)),
        (4, 2, None),
    ]
