"""End-to-end tests for a landing run over a folder of synthetic files."""

import time
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException

from arrearflow.audit.entries import AUDIT_COLUMNS
from arrearflow.deadline import DeadlineReached, deadline
from arrearflow.loads.controls import load_control_files
from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.landing_run import LandingRun
from arrearflow.loads.resume import load_new_files
from arrearflow.operators.ranking import get_latest_rows
from arrearflow.reports import runs
from arrearflow.sources import faults
from arrearflow.sources.folder import LandingFolder
from tests.support import (
    make_control_lines,
    make_dataframe,
    make_movement,
    record,
    collect_sorted_rows,
    write_files,
)

FILES = {
    "EACEMEX_20230131_A.txt": [
        record(usuario="OLD"),
        "",
        record(credito="2"),
        record(),
    ],
    "EACEMEX_20230228_B.TXT": [record()],
    "EACEMEX_20230331_C.txt": [],
    "CIFRAS_20230131_A.txt": make_control_lines("003"),
    "CIFRAS_empty.txt": [],
    "notes.csv": ["a,b"],
}
TAGGED_FILES = {
    f"{tag}@{name}": lines for tag, (name, lines) in enumerate(FILES.items(), 1)
}


@pytest.fixture
def run(spark, workspace):
    error_labels = [("1.0", "Fault"), ("2.2", "Not loaded"), ("3.2", "No intake")]
    audit = workspace.audit_trail(make_dataframe(spark, error_labels, "error_types"))
    return LandingRun(workspace.staging("moves"), workspace.final("totals"), audit)


def collect_audit_rows(run, *columns):
    return collect_sorted_rows(run.audit.spark.table(run.audit.table), *columns)


def corrupt_checksum(path):
    """Write an invalid .crc checksum for a file so that reading the file fails."""
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )


def test_run_routes_and_loads_each_file_by_type(spark, workspace, run, tmp_path):
    result_df = run.run(write_files(tmp_path, FILES), datetime(2024, 8, 1))
    assert collect_sorted_rows(result_df, "file_name", "route", "rows_appended") == [
        ("CIFRAS_20230131_A.txt", "control", 1),
        ("CIFRAS_empty.txt", "control", 1),
        ("EACEMEX_20230131_A.txt", "records", 2),
        ("EACEMEX_20230228_B.TXT", "records", 1),
        ("EACEMEX_20230331_C.txt", "records", 0),
        ("notes.csv", "ignored", 0),
    ]
    assert collect_sorted_rows(
        spark.table(workspace.final("moves")), "mes_corte", "credito", "usuario"
    ) == [
        ("01", "100000001", "USER1"),
        ("01", "2", "USER1"),
        ("02", "100000001", "USER1"),
    ]
    common_values = (
        "",
        "",
        "",
        "2024-08-01 00:00:00.000000",
        "2024-08-01 00:00:00.000000",
    )
    assert collect_sorted_rows(spark.table(run.totals_table)) == [
        ("CIFRAS_20230131_A.txt", "003", *common_values),
        ("CIFRAS_empty.txt", "", *common_values),
    ]
    assert spark.table(run.audit.table).columns == ["id", *AUDIT_COLUMNS]


def test_every_file_is_audited_and_reflected_in_run_reports(spark, run, tmp_path):
    replace(run, tagged=True).run(write_files(tmp_path, TAGGED_FILES))
    assert collect_audit_rows(
        run, "id", "des_capa", "des_proceso", "num_registros"
    ) == [
        (1, "lt", "carga-moves: EACEMEX_20230131_A.txt", 2),
        (2, "te", "carga-moves: EACEMEX_20230131_A.txt", 2),
        (3, "lt", "carga-moves: EACEMEX_20230228_B.TXT", 1),
        (4, "te", "carga-moves: EACEMEX_20230228_B.TXT", 3),
        (5, "lt", "carga-moves: EACEMEX_20230331_C.txt", 0),
        (6, "te", "carga-moves: EACEMEX_20230331_C.txt", 3),
        (7, "te", "carga-totals: CIFRAS_20230131_A.txt", 1),
        (8, "te", "carga-totals: CIFRAS_empty.txt", 2),
    ]
    audit_df = spark.table(run.audit.table)
    assert collect_sorted_rows(get_latest_rows(audit_df, 2), "id") == [(7,), (8,)]
    assert collect_sorted_rows(
        runs.summarise_runs(audit_df), "steps", "errors", "final_tables"
    ) == [(8, 0, 2)]
    growth = collect_sorted_rows(
        runs.compute_table_growth(audit_df), "id", "rows_added"
    )
    assert growth == [(2, None), (4, 1), (6, 0), (7, None), (8, 1)]
    assert (
        runs.find_failure_streaks(audit_df).isEmpty()
        and runs.find_unpublished_loads(audit_df).isEmpty()
    )


def test_files_with_special_names_are_not_skipped_or_merged(spark, run, tmp_path):
    totals = {
        ".x.txt": "1",
        "2024@a.txt": "5",
        "2024@b.txt": "9",
        "_a=b.txt": "3",
        "_x y.txt": "2",
    }
    result_df = run.run(
        write_files(
            tmp_path,
            {name: make_control_lines(total) for name, total in totals.items()},
        )
    )
    assert collect_sorted_rows(result_df, "file_name", "rows_appended") == [
        (name, 1) for name in totals
    ]
    assert collect_sorted_rows(
        spark.table(run.totals_table), "file_name", "registros"
    ) == list(totals.items())


def test_crash_during_publish_is_reported_and_resumable(
    spark, workspace, run, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(FinalTable, "note", simulate_crash)
        run.run(write_files(tmp_path, FILES))
    assert collect_sorted_rows(
        runs.find_unpublished_loads(spark.table(run.audit.table)), "reason"
    ) == [("stopped",)]
    table = FinalTable.open(spark, workspace.final("moves"))
    load_new_files(
        LandingFolder.open(spark, str(tmp_path)).as_tables(), table, datetime.now()
    )
    assert table.rows().count() == 3


def test_published_row_has_expected_column_values(spark, workspace, run, tmp_path):
    line = record(
        cve_delegacion="40", cve_subdelegacion="58", periodo=" 20221", usuario="\t"
    )
    run.run(write_files(tmp_path, {"EACEMEX_202301.txt": [line]}), datetime(2023, 2, 1))
    assert spark.table(workspace.final("moves")).first().asDict() == make_movement(
        cve_delegacion="40",
        cve_subdelegacion="58",
        cve_delegacion_ant="37",
        cve_subdelegacion_ant="54",
        cve_deleg_usuario_ant="37",
        cve_subdel_usuario_ant="54",
        periodo="20221",
        anio_periodo="2022",
        mes_periodo="1",
        usuario=None,
    )


def test_second_run_overwrites_staging_and_appends_to_final(
    spark, workspace, run, tmp_path
):
    FinalTable.create(
        make_dataframe(spark, [make_movement()], "movements"), workspace.final("moves")
    )
    first_result_df = run.run(write_files(tmp_path / "first", FILES))
    run.run(write_files(tmp_path / "second", {"EACEMEX_202304.txt": [record()]}))
    assert spark.table(run.staging_table).count() == 1
    partition_counts_df = (
        spark.table(workspace.final("moves_rows")).groupBy("cutoff").count()
    )
    assert collect_sorted_rows(partition_counts_df) == [
        ("2023-01", 3),
        ("2023-02", 1),
        ("2023-04", 1),
    ]
    assert sum(row.rows_appended for row in first_result_df.collect()) == 5


def test_unreadable_files_are_audited_with_cause_and_retried(
    spark, workspace, run, tmp_path
):
    run = replace(run, attempts_table=workspace.final("attempts"))
    write_files(tmp_path, FILES | {"CIFRAS bad (1).txt": make_control_lines(1)})
    corrupt_checksum(tmp_path / "EACEMEX_20230131_A.txt")
    corrupt_checksum(tmp_path / "CIFRAS bad (1).txt")
    (tmp_path / "_binary.txt").write_bytes(b"\xff\xfe\n")
    loaded_df = run.run(str(tmp_path)).where("rows_appended > 0")
    assert collect_sorted_rows(loaded_df, "file_name") == [
        ("CIFRAS_20230131_A.txt",),
        ("CIFRAS_empty.txt",),
        ("EACEMEX_20230228_B.TXT",),
    ]
    assert spark.table(run.totals_table).count() == 2
    failures = [
        entry
        for entry in collect_audit_rows(run, "des_capa", "num_error", "des_error")
        if entry[1]
    ]
    assert [(*entry[:2], entry[2].split(": ")[:2]) for entry in failures] == [
        ("la", 1, ["Fault-CIFRAS bad (1).txt", "ChecksumException"]),
        ("la", 1, ["Fault-_binary.txt", "not UTF-8 text"]),
        ("la", 2, ["Not loaded-EACEMEX_20230131_A.txt", "ChecksumException"]),
    ]

    for checksum_file in tmp_path.glob(".*.crc"):
        checksum_file.unlink()
    write_files(tmp_path, {"_binary.txt": make_control_lines(7)})
    assert collect_sorted_rows(run.retry(str(tmp_path)), "rows_appended") == [
        (1,),
        (1,),
        (2,),
    ]
    assert run.retry(str(tmp_path)).isEmpty()
    assert [
        spark.table(workspace.final(name)).count() for name in ("moves", "totals")
    ] == [3, 4]


def test_file_deleted_after_listing_is_audited(spark, run, tmp_path):
    folder = LandingFolder.open(spark, write_files(tmp_path, FILES))
    (tmp_path / "CIFRAS_20230131_A.txt").unlink()
    load_control_files(folder, run.totals_table, run.audit, datetime.now())
    assert collect_sorted_rows(spark.table(run.totals_table), "file_name") == [
        ("CIFRAS_empty.txt",)
    ]
    assert collect_audit_rows(run, "des_capa", "num_error") == [("la", 1), ("te", 0)]


def test_scan_count_does_not_grow_with_unreadable_files(
    spark, run, tmp_path, monkeypatch
):
    names = [
        f"{kind}{n}.txt"
        for kind in ("good", "gone", "_gone", "spoilt")
        for n in range(4)
    ]
    folder = LandingFolder.open(
        spark, write_files(tmp_path, dict.fromkeys(names, ["text"]))
    )
    for path in list(tmp_path.iterdir()):
        if "gone" in path.name:
            path.unlink()
        elif "spoilt" in path.name:
            corrupt_checksum(path)
    scan_calls = []
    original_scan_of = LandingFolder.scan_of
    monkeypatch.setattr(
        LandingFolder,
        "scan_of",
        lambda *args: scan_calls.append(1) or original_scan_of(*args),
    )
    result_df = load_control_files(folder, run.totals_table, run.audit, datetime.now())
    assert len(scan_calls) == 3
    errors_by_file = dict(collect_sorted_rows(result_df, "file_name", "cause"))
    assert [name for name in names if errors_by_file[name] is None] == names[:4]
    assert all("No such file" in errors_by_file[name] for name in names[4:12])

    monkeypatch.setattr(faults, "MOST_FAULTY_FILES", 7)
    with pytest.raises(OSError, match="more than 7 files cannot be read"):
        load_control_files(folder, run.totals_table, run.audit, datetime.now())


def test_read_error_seen_only_by_spark_job_is_attributed_to_its_file(
    spark, run, tmp_path, monkeypatch
):
    folder = LandingFolder.open(
        spark, write_files(tmp_path, {"_a.txt": ["x"], "b.txt": ["y"]})
    )
    (tmp_path / "_a.txt").unlink()
    monkeypatch.setattr(faults, "unopenable", lambda *_: {})
    result_df = load_control_files(folder, run.totals_table, run.audit, datetime.now())
    assert collect_sorted_rows(result_df, "file_name", "rows_appended") == [
        ("_a.txt", 0),
        ("b.txt", 1),
    ]


def test_control_files_are_loaded_even_if_record_load_fails(
    spark, workspace, run, tmp_path
):
    workspace.final_copy(spark.range(1), "moves")
    with pytest.raises(AnalysisException):
        replace(run, tagged=True).run(write_files(tmp_path, TAGGED_FILES))
    assert collect_audit_rows(
        run, "des_capa", "nom_tabla", "num_registros", "des_estatus"
    ) == [
        ("lt", "moves", 2, "OK"),
        ("te", "moves", 1, "ERROR"),
        ("te", "totals", 1, "OK"),
        ("te", "totals", 2, "OK"),
    ]


@pytest.mark.parametrize(
    "files", [{}, {"notes.csv": ["a"], "EACEMEX_202301.Txt": [record()]}]
)
def test_folder_without_usable_files_produces_one_audit_row(run, tmp_path, files):
    result_df = run.run(write_files(tmp_path, files))
    assert collect_sorted_rows(result_df, "route", "rows_appended") == [
        ("ignored", 0)
    ] * len(files)
    ((layer, error_code, description),) = collect_audit_rows(
        run, "des_capa", "num_error", "des_error"
    )
    assert (layer, error_code) == ("la", 3)
    assert description.startswith("No intake-no usable file")


def test_missing_folder_is_audited_and_raises(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run.run(str(tmp_path / "missing"))
    assert collect_audit_rows(run, "num_error", "des_estatus") == [(3, "ERROR")]


@pytest.mark.parametrize("cancel", [False, True])
def test_timeout_is_audited_and_cancels_run_only_when_configured(run, tmp_path, cancel):
    time_limited_run = replace(run, time_limit=timedelta(0), cancel_at_limit=cancel)
    with pytest.raises(DeadlineReached) if cancel else nullcontext():
        result_df = time_limited_run.run(write_files(tmp_path, FILES))
        assert sum(row.rows_appended for row in result_df.collect()) == 5
    (timeout_entry,) = (
        run.audit.spark.table(run.audit.table).where("des_capa = 'la'").collect()
    )
    assert timeout_entry.num_error == 1
    assert "time limit" in timeout_entry.des_error
    assert {"moves", "totals"} <= {
        name for (name,) in collect_audit_rows(run, "nom_tabla")
    }
    assert len(set(collect_audit_rows(run, "id"))) == len(collect_audit_rows(run, "id"))


def test_deadline_cancels_running_job_but_not_subsequent_jobs(spark):
    start_time = time.monotonic()
    one_second_deadline = deadline(
        spark, timedelta(seconds=1), on_reached=lambda: None, cancel=True
    )
    with pytest.raises(DeadlineReached), one_second_deadline:
        spark.range(10**15).selectExpr("bit_xor(hash(id))").collect()
    assert time.monotonic() - start_time < 60
    assert spark.range(3).count() == 3


def test_auditing_can_be_disabled(spark, run, tmp_path):
    replace(run, audit=replace(run.audit, table=None)).run(write_files(tmp_path, FILES))
    assert not spark.catalog.tableExists(run.audit.table)
