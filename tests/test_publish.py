"""Tests for staged publishing and pipe-delimited files, using synthetic values."""

from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from arrearflow.layout import FINAL_COLUMNS
from arrearflow.loads.copies import export_movements
from arrearflow.loads.publish import (
    get_final_table_name,
    build_insert_new_keys_sql,
    load_staged_files,
    publish,
    publish_staged,
    run_statement,
)
from arrearflow.operators.tables import as_published_text
from arrearflow.plans.publishing import run_select_statement
from arrearflow.sinks.pipe_files import read_pipe_files, write_pipe_files
from arrearflow.sources.tables import read_table
from tests.support import (
    make_dataframe,
    make_movement,
    collect_sorted_rows,
    write_files,
)

PAIR_SCHEMA = "a string, b string"
EDGE_CASE_TEXT = st.none() | st.text('|"\\\r\n\t ,#\0\x01a😀', max_size=6)


def collect_audit_rows(workspace):
    audit_df = workspace.spark.table(workspace.final("audit_log"))
    return collect_sorted_rows(
        audit_df, "des_capa", "num_registros", "num_error", "des_estatus"
    )


def test_final_table_names():
    assert get_final_table_name("lt_salt.lt_table") == "te_salt.lt_table"
    assert get_final_table_name("lt_catalog.lt_x.t") == "lt_catalog.te_x.t"
    for name in ("lt_table", "te_x.t", "LT_x.t"):
        with pytest.raises(ValueError, match="starts with lt"):
            get_final_table_name(name)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=150, max_size=200)
)
def test_pipe_files_round_trip_published_text(spark, tmp_path, rows):
    published_df = as_published_text(make_dataframe(spark, rows, PAIR_SCHEMA))
    write_pipe_files(published_df, str(tmp_path))
    assert collect_sorted_rows(
        read_pipe_files(spark, str(tmp_path), ["a", "b"])
    ) == collect_sorted_rows(published_df)


def test_single_column_pipe_files_preserve_nulls(spark, tmp_path):
    write_pipe_files(
        make_dataframe(spark, [(None,), ("a",), (None,)], "a string"), str(tmp_path)
    )
    assert collect_sorted_rows(read_pipe_files(spark, str(tmp_path), ["a"])) == [
        (None,),
        (None,),
        ("a",),
    ]


def test_publish_overwrites_staging_and_appends_by_position(spark, workspace, tmp_path):
    staging = workspace.staging("t")
    audit = workspace.audit_trail()
    publish(
        make_dataframe(spark, [(1, " x|y\t")], "a int, b string"),
        staging,
        audit,
        str(tmp_path),
    )
    publish(
        make_dataframe(spark, [("007", " ")], "b string, a string"),
        staging,
        audit,
        str(tmp_path),
    )
    assert [path.read_text() for path in tmp_path.glob("part-*")] == ["b|a\n007|\n"]
    assert collect_sorted_rows(spark.table(staging)) == [("007", None)]
    assert collect_sorted_rows(spark.table(workspace.final("t")), "a", "b") == [
        ("007", None),
        ("1", "x|y"),
    ]
    assert [row[:2] for row in collect_audit_rows(workspace)] == [
        ("lt", 1),
        ("lt", 1),
        ("te", 1),
        ("te", 2),
    ]


def test_nothing_is_appended_if_staging_fails(spark, workspace):
    staging = workspace.staging("t")
    audit = workspace.audit_trail()
    publish(spark.range(2), staging, audit)
    failing_df = spark.range(2).select(
        F.when(F.col("id") > 0, F.raise_error("boom")).alias("id")
    )
    with pytest.raises(Exception, match="boom"):
        publish(failing_df, staging, audit)
    assert spark.table(workspace.final("t")).count() == 2
    assert collect_audit_rows(workspace) == [
        ("lt", 0, 1, "ERROR"),
        ("lt", 2, 0, "OK"),
        ("te", 2, 0, "OK"),
    ]


def test_insert_new_keys_is_idempotent(spark, workspace):
    staging = workspace.staging("t")
    audit = workspace.audit_trail()
    final_table = workspace.final_copy(
        make_dataframe(spark, [(None, "old"), ("k", "old")], PAIR_SCHEMA), "t"
    )
    staged_df = make_dataframe(
        spark,
        [(None, "new"), ("k", "new"), ("n", "1"), ("n", "1"), ("n", "2")],
        PAIR_SCHEMA,
    )
    statement = build_insert_new_keys_sql(staging, ["a"])
    publish(staged_df, staging, audit, statement=statement)
    publish_staged(spark, staging, audit, statement)
    assert collect_sorted_rows(spark.table(final_table)) == [
        (None, "old"),
        ("k", "old"),
        ("n", "1"),
        ("n", "2"),
    ]


def test_statement_error_is_audited_and_raised(spark, workspace):
    with pytest.raises(ParseException):
        publish(
            spark.range(1),
            workspace.staging("t"),
            workspace.audit_trail(),
            statement="INSRT",
        )
    assert collect_audit_rows(workspace) == [("lt", 1, 0, "OK"), ("te", 0, 1, "ERROR")]


def test_runs_user_supplied_select_statements(spark, sample_dir):
    assert collect_sorted_rows(
        run_statement(spark, "SELECT :text", {"text": "it's {x}"})
    ) == [("it's {x}",)]
    assert (
        run_select_statement(spark, sample_dir, "SELECT * FROM {error_types}").count()
        == 11
    )
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        run_select_statement(spark, sample_dir, "SELECT nothing FROM {offices}")


def test_load_staged_files_overwrites_target_table(spark, workspace, tmp_path):
    path = write_files(
        tmp_path, {"1.csv": [" ", "x|y", '007|"a|b"'], "2.csv": ["y|x|z", "1|2|3"]}
    )
    table = workspace.final_copy(spark.range(5), "t")
    load_staged_files(spark, path, *table.split("."), columns=["a", "b"])
    assert collect_sorted_rows(spark.table(table), "a", "b") == [
        ("007", "a|b"),
        ("1", "2"),
    ]
    load_staged_files(spark, f"{path}/2.csv", *table.split("."))
    assert spark.table(table).first().asDict() == {"y": "1", "x": "2", "z": "3"}


def test_exported_files_match_reported_lines(spark, sample_dir, tmp_path):
    report_df = export_movements(
        read_table(spark, sample_dir, "movements"), str(tmp_path)
    )
    written_lines = []
    for path in tmp_path.glob("cutoff=*/part-*"):
        header, *lines = path.read_text(encoding="utf-8").splitlines()
        assert header == "|".join(FINAL_COLUMNS)
        written_lines += [(path.parent.name, line) for line in lines]
    assert sorted(written_lines) == sorted(
        (f"cutoff={year or '_none'}-{month or '_none'}", line)
        for year, month, line in report_df.collect()
    )


def test_export_round_trips_trimmed_values(spark, awkward_dir, tmp_path):
    movements = read_table(spark, awkward_dir, "movements")
    export_movements(movements, str(tmp_path))
    exported_df = read_pipe_files(spark, str(tmp_path), FINAL_COLUMNS)
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        as_published_text(movements)
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    for month in ("01", "02"):
        export_movements(
            make_dataframe(spark, [make_movement(mes_corte=month)], "movements"),
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.glob("cutoff=*")] == ["cutoff=2023-02"]


@pytest.mark.parametrize("name", ["precious.txt", "_precious", ".precious"])
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    folder = write_files(tmp_path / "in [use]", {name: ["keep me"]})
    with pytest.raises(FileExistsError):
        write_pipe_files(spark.range(1), folder)
    assert Path(folder, name).exists()
