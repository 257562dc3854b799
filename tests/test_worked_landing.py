"""Tests for landing file reports, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime

import pytest

from arrearflow.layout import FINAL_COLUMNS
from arrearflow.reports import records
from arrearflow.sources.landing import Landing
from tests.support import (
    make_control_lines,
    make_landing,
    make_landing_rows,
    make_movement,
    record,
    collect_sorted_rows,
)

NAME = "EACEMEX_202301.txt"


def test_routing_assigns_route_cutoff_and_delivery_number(worked):
    early = datetime(2023, 1, 1)
    late = datetime(2023, 1, 2)
    names = [
        "EACEMEX_202313_x.TXT",
        "EACEMEX_20 _.txt",
        "eacemex_202301.txt",
        "EACEMEX_202301.Txt",
    ]
    files = [(3, NAME, early), (1, NAME, late), (2, NAME, late)]
    files += [(file_id, name, early) for file_id, name in enumerate(names, 4)]
    assert collect_sorted_rows(
        worked("route_landing_files", landing_files=files).drop("file_name")
    ) == [
        (1, "records", "2023", "01", True, 2),
        (2, "records", "2023", "01", True, 3),
        (3, "records", "2023", "01", True, 1),
        (4, "records", "2023", "13", False, 1),
        (5, "records", "20", None, False, 1),
        (6, "control", None, None, None, 1),
        (7, "ignored", None, None, None, 1),
    ]


def test_timeliness_uses_first_delivery_per_file_name(worked):
    files = [
        (1, NAME, datetime(2023, 2, 15, 23)),
        (2, NAME, datetime(2023, 3, 2)),
        (3, "EACEMEX_202301_b.txt", datetime(2023, 2, 16)),
        (4, "EACEMEX_bad.txt", datetime(2023, 2, 1)),
        (5, "C_202301.txt", datetime(2024, 1, 1)),
    ]
    assert collect_sorted_rows(worked("delivery_timeliness", landing_files=files)) == [
        (None, 1, 0, 0, None, None),
        (date(2023, 1, 1), 2, 1, 1, 15.5, 30),
    ]


def test_redelivery_is_compared_with_previous_delivery(worked):
    files = {
        1: (NAME, [record(usuario="A"), record(usuario="B"), "same", "gone"]),
        2: (NAME, [record(usuario="A"), "same,cut", "new"]),
        3: (NAME, []),
        4: ("EACEMEX_other.txt", ["alone"]),
    }
    key = record()[:51]
    payload_a = "3911A       10:00:00"
    payload_b = "3911B       10:00:00"
    assert collect_sorted_rows(
        worked("redelivery_changes", **make_landing_rows(files))
    ) == [
        (2, 1, key, "changed", payload_b, payload_a),
        (2, 1, "gone", "removed", "", None),
        (2, 1, "new", "added", None, ""),
        (3, 2, key, "removed", payload_a, None),
        (3, 2, "new", "removed", "", None),
        (3, 2, "same", "removed", "", None),
    ]


def test_frequent_employer_threshold_is_half_a_percent(worked):
    lines = (
        ["BIG"] * 992 + [" EDGE", "EDGE\t"] * 2 + ["EDGE"] + ["edge"] * 3 + [",x"] * 50
    )
    result_df = worked(
        "frequent_employers",
        **make_landing_rows({1: (NAME, lines), 2: ("C.txt", ["BIG"])}),
    )
    assert collect_sorted_rows(result_df) == [("BIG", 992, 1000), ("EDGE", 5, 1000)]


def test_load_balance_counts_each_line_as_blank_kept_or_superseded(worked):
    lines = [record(), "", f"{record()}x", f'"{record()}"', " \t", f"ab,{record()}"]
    files = {1: (NAME, lines), 2: (NAME, []), 3: ("C.txt", lines)}
    assert collect_sorted_rows(
        worked("file_load_balance", **make_landing_rows(files))
    ) == [
        (1, NAME, 6, 2, 4, 1, 1, 2, 2, 3),
        (2, NAME, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_last_line_supersedes_duplicates_regardless_of_capture_time(worked):
    last_line = record(usuario="", hora_captura="08:00:00")
    files = {
        1: (NAME, [record(), f"{last_line}tail", record(credito="2"), last_line]),
        2: (NAME, [record()]),
    }
    assert collect_sorted_rows(
        worked("superseded_records", **make_landing_rows(files))
    ) == [
        (1, 1, 4, "USER1", "10:00:00", None, "08:00:00", False),
        (1, 2, 4, None, "08:00:00", None, "08:00:00", True),
    ]


@pytest.mark.parametrize("report", [records.superseded, records.review_sample])
def test_lines_are_scanned_at_most_three_times_without_broadcast(
    spark, as_if_large, report
):
    landing = make_landing(
        spark, {1: (NAME, [record(credito=str(n % 300)) for n in range(1000)])}
    )
    lines_read = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    lines_df = landing.lines.mapInArrow(count_lines, landing.lines.schema)
    assert report(Landing(landing.files, lines_df)).collect()
    assert lines_read.value <= 3000


def test_detects_padding_key_collisions_within_each_file(worked):
    lines = [
        record(credito=credit, tipo_registro="")
        for credit in ("7", "  7", "7", "07", "8", "8")
    ]
    files = {1: (NAME, lines), 2: (NAME, [record(credito=" 8", tipo_registro="")])}
    result_df = worked("padding_key_collisions", **make_landing_rows(files))
    columns = (
        "file_id",
        "credito",
        "tipo_registro",
        "raw_keys",
        "records",
        "last_line_no",
    )
    assert collect_sorted_rows(result_df, *columns) == [(1, "7", None, 2, 3, 3)]


def test_control_total_reconciliation_statuses(worked):
    files = {
        1: ("EACEMEX_a.txt", ["old"]),
        2: ("EACEMEX_a.TXT", ["x", "", "x"]),
        3: ("C_a.txt", make_control_lines(1)),
        4: ("D_a.txt", make_control_lines("002")),
        5: ("EACEMEX_b.txt", []),
        6: ("C_b.txt", make_control_lines(3)),
        7: ("EACEMEX_c.txt", ["x"]),
        8: ("C_c.txt", make_control_lines("1,0")),
        9: ("EACEMEX_d.txt", ["x"]),
        10: ("C_D.txt", make_control_lines(1)),
        11: ("stemless.txt", make_control_lines(1)),
    }
    assert collect_sorted_rows(
        worked("control_total_reconciliation", **make_landing_rows(files))
    ) == [
        ("D", None, 10, None, 1, None, "no_record_file"),
        ("a", 2, 4, 2, 2, 0, "match"),
        ("b", 5, 6, 0, 3, -3, "mismatch"),
        ("c", 7, 8, 1, None, None, "unreadable"),
        ("d", 9, None, 1, None, None, "no_control_file"),
    ]


def test_staged_header_check_statuses(worked):
    header = "|".join(FINAL_COLUMNS)
    files = {
        1: [" ", header.upper(), '"a|b"' + "|" * 23, "", "a|b"],
        2: ["|".join(reversed(FINAL_COLUMNS))],
        3: [f"{header} "],
        4: ["a||", "1|2|3"],
        5: ["\t"],
    }
    lines = [
        (file_id, *line)
        for file_id, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    assert collect_sorted_rows(worked("staged_header_check", staged_lines=lines)) == [
        (1, "ok", 24, 2, 1),
        (2, "reordered", 24, 0, 0),
        (3, "different", 24, 0, 0),
        (4, "different", 3, 1, 0),
        (5, "different", 0, 0, 0),
    ]


def test_landing_final_reconciliation_statuses(worked):
    landing_rows = make_landing_rows(
        {1: (NAME, [record(credito=credit) for credit in "1345"])}
    )
    final_rows = [make_movement(credito=credit) for credit in "23445"] + [
        make_movement(credito="3", usuario=None)
    ]
    result_df = worked(
        "landing_final_reconciliation", movements=final_rows, **landing_rows
    )
    assert collect_sorted_rows(result_df.drop("anio_corte", "mes_corte")) == [
        ("changed", 1, 1, 2),
        ("count_differs", 1, 1, 2),
        ("equal", 1, 1, 1),
        ("extra", 1, 0, 1),
        ("missing", 1, 1, 0),
    ]
