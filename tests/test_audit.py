"""Tests for audit table entries."""

import re
from dataclasses import replace

import pytest

from arrearflow.audit.entries import AUDIT_COLUMNS
from arrearflow.audit.ledger import append_run_audit_entries
from arrearflow.audit.step_reports import (
    audit_reported_early_steps,
    audit_reported_table_steps,
)
from arrearflow.audit.trail import AuditTrail
from arrearflow.plans import audit, audit_sql
from arrearflow.sources.landing import Landing
from arrearflow.sources.tables import read_table
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    make_dataframe,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (audit.audit_table_steps, audit_sql.TABLE_STEP_ENTRIES),
        (audit.audit_early_failures, audit_sql.EARLY_STEP_ENTRIES),
        (audit.landing_run_ledger, audit_sql.LEDGER_ENTRIES),
    ],
    ids=["table steps", "early steps", "ledger"],
)
def test_entries_match_reference_sql_and_have_unique_ids(spark, data_dir, plan, sql):
    entries = plan(spark, data_dir)
    expected = run_duckdb_query(data_dir, sql)
    deterministic_columns = set(entries.columns) - {
        "nom_grupo",
        "nom_usuario",
        "fec_fin",
    }
    assert deterministic_columns == set(expected.column_names)
    assert_same_table(entries.select(*expected.column_names), expected)
    ids = {row.nom_grupo for row in entries.collect()}
    assert len(ids) == expected.num_rows
    assert all(re.fullmatch("[0-9a-f]{32}", entry_id) for entry_id in ids)


def test_returned_entries_match_stored_entries(spark, workspace, awkward_dir):
    reports = [
        read_table(spark, awkward_dir, name) for name in ("step_results", "error_types")
    ]
    trail = workspace.audit_trail()
    results = [
        audit_reported_table_steps(*reports, {"movements": spark.range(3)}, trail),
        audit_reported_early_steps(*reports, trail),
        append_run_audit_entries(
            Landing.read(spark, awkward_dir), "lt.m", "te.m", "te.c", trail
        ),
    ]
    returned_rows = [
        row for result in results for row in collect_sorted_rows(result, *AUDIT_COLUMNS)
    ]
    assert set(returned_rows) == set(
        collect_sorted_rows(spark.table(trail.table), *AUDIT_COLUMNS)
    )
    assert collect_sorted_rows(spark.table(trail.table), "id") == [
        (n + 1,) for n in range(len(returned_rows))
    ]


def test_nothing_is_written_when_auditing_is_disabled(spark, workspace, awkward_dir):
    reports = [
        read_table(spark, awkward_dir, name) for name in ("step_results", "error_types")
    ]
    audit_reported_table_steps(
        *reports, {"movements": spark.range(3)}, AuditTrail(spark, None)
    )
    assert not spark.catalog.tableExists(workspace.final("audit_log"))


def test_entries_are_appended_by_column_name(spark, workspace):
    empty_df = make_dataframe(spark, [], "audit_log")
    table = workspace.final_copy(
        empty_df.select(*reversed(empty_df.columns)), "audit_log"
    )
    error_types_df = make_dataframe(spark, [("5.0", "No link")], "error_types")
    workspace.audit_trail(error_types_df).early_failure("connect", "5.0", "x" * 400)
    entry = spark.table(table).first()
    assert (entry.id, entry.des_proceso, entry.num_error) == (1, "connect", 5)
    assert entry.des_error == ("No link-" + "x" * 400)[:149]
    assert entry.fec_inicio <= entry.fec_proceso_fin <= entry.fec_fin
    assert entry.nom_usuario


def test_ids_increment_from_max_unless_assigned_by_store(spark, workspace):
    table = workspace.final_copy(
        make_dataframe(spark, [{"id": 3}, {"id": 41}], "audit_log"), "audit_log"
    )
    trail = workspace.audit_trail()
    trail.early_failure("own", "1.0", "an unlisted code")
    replace(trail, store_assigns_ids=True).early_failure("store's", "1.0", "x")
    assert collect_sorted_rows(
        spark.table(table).where("num_error = 1"), "id", "des_proceso", "des_error"
    ) == [
        (None, "store's", "-x"),
        (42, "own", "-an unlisted code"),
    ]


@pytest.mark.parametrize("target", ["la_x.table", "te_table"])
def test_rejects_invalid_target_layer_before_step_runs(workspace, target):
    with pytest.raises(
        ValueError, match="lt or te"
    ), workspace.audit_trail().table_step(target):
        pytest.fail("the step must not run")
