"""End-to-end tests for CLI commands, run in the order an operator would use them."""

import json

import pytest

from arrearflow.cli import main
from arrearflow.layout import FINAL_COLUMNS
from arrearflow.sources.tables import read_table
from tests.support import (
    make_control_lines,
    make_dataframe,
    make_movement,
    record,
    collect_sorted_rows,
    write_files,
)

FILES = {
    "EACEMEX_202301.txt": [record(), record(credito="2")],
    "C_202301.txt": make_control_lines(2),
}


def test_all_loads_share_one_final_table(spark, workspace, tmp_path):
    final_table = workspace.final_copy(
        make_dataframe(spark, [make_movement(mes_corte="12")], "movements"), "moves"
    )
    audit_table = workspace.final("audit")
    initial_dir = write_files(tmp_path / "in", FILES)

    def run_and_collect_credits(*command):
        main(command)
        assert spark.table(final_table).columns == list(FINAL_COLUMNS)
        return [
            credit[-1]
            for (credit,) in collect_sorted_rows(spark.table(final_table), "credito")
        ]

    def write_delivery(name, lines):
        files = {
            f"EACEMEX_{name}.txt": lines,
            f"C_{name}.txt": make_control_lines(len(lines)),
        }
        return write_files(tmp_path / name, files)

    land_args = [
        "land",
        initial_dir,
        workspace.staging("moves"),
        workspace.final("totals"),
    ]
    assert run_and_collect_credits("adopt", final_table) == list("1")
    assert run_and_collect_credits(
        *land_args, "--audit-table", audit_table, "--process-name", "night"
    ) == list("112")
    assert spark.table(audit_table).where("nom_proceso LIKE 'night-%'").count() == 3
    assert run_and_collect_credits("resume", initial_dir, final_table) == list("112")
    assert run_and_collect_credits(*land_args, "--time-limit", "0.5") == list("11122")
    assert run_and_collect_credits("deduplicate", final_table) == list("112")
    gated_dir = write_delivery("202302", [record(credito="3")])
    assert run_and_collect_credits(
        "gate", gated_dir, final_table, workspace.final("held")
    ) == list("1123")
    assert run_and_collect_credits(
        "replace", write_delivery("202301", [record(credito="4")]), final_table
    ) == list("134")
    assert run_and_collect_credits(
        "reload", write_delivery("202302b", [record(credito="5")]), final_table
    ) == list("145")
    corrections_dir = write_delivery(
        "202303", [record(credito="4", usuario="NEW"), record(credito="6")]
    )
    assert run_and_collect_credits("upsert", corrections_dir, final_table) == list(
        "1456"
    )
    assert collect_sorted_rows(
        spark.table(final_table).where("usuario = 'NEW'"), "mes_corte"
    ) == [("01",)]
    rollback_args = [
        "roll-back",
        final_table,
        workspace.final("withdrawn"),
        "2023",
        "2024",
    ]
    assert run_and_collect_credits(*rollback_args) == list("456")
    assert run_and_collect_credits(*rollback_args, "--restore") == list("1456")

    copy_table = workspace.staging("copy")
    main(["export", final_table, f"{tmp_path}/out"])
    main(["load-staged", f"{tmp_path}/out", *copy_table.split("."), "--final-columns"])
    assert collect_sorted_rows(spark.table(copy_table)) == collect_sorted_rows(
        spark.table(final_table)
    )


def test_land_rejects_record_cap_option():
    with pytest.raises(SystemExit):
        main(["land", "folder", "lt.moves", "te.totals", "--record-cap", "1"])


def test_error_labels_come_from_error_types_table(spark, workspace, tmp_path):
    error_types_table = workspace.final_copy(
        make_dataframe(spark, [("3.2", "No intake")], "error_types"), "errors"
    )
    audit_args = [
        "--audit-table",
        workspace.final("audit"),
        "--error-types",
        error_types_table,
    ]
    main(
        [
            "land",
            str(tmp_path),
            workspace.staging("moves"),
            workspace.final("totals"),
            *audit_args,
        ]
    )
    assert (
        spark.table(workspace.final("audit")).first().des_error.startswith("No intake-")
    )


@pytest.mark.parametrize(
    ("command", "rows"), [("reload", 1), ("resume", 3), ("replace", 1)]
)
def test_load_is_idempotent_and_picks_up_corrected_file(
    spark, workspace, tmp_path, command, rows
):
    folder = write_files(tmp_path, FILES)
    final_table = workspace.final("moves")
    for _ in range(2):
        main([command, folder, final_table])
    assert spark.table(final_table).count() == 2
    main(
        [
            command,
            write_files(tmp_path, {"EACEMEX_202301.txt": [record(credito="3")]}),
            final_table,
        ]
    )
    assert spark.table(final_table).count() == rows
    assert spark.table(final_table).where("credito = 3").count() == 1


def test_gate_and_quarantine(spark, workspace, tmp_path):
    folder = write_files(tmp_path, FILES | {"EACEMEX_202302.txt": ["short"]})
    offices_table = workspace.final_copy(
        make_dataframe(spark, [("3911", "Office")], "offices"), "offices"
    )
    tables = [workspace.final(name) for name in ("moves", "held", "accepted", "faulty")]
    main(["gate", folder, *tables[:2]])
    main(["quarantine", folder, offices_table, *tables[2:]])
    assert [spark.table(table).count() for table in tables] == [2, 1, 2, 1]
    main(["reconcile", folder, tables[0], workspace.final("differences")])
    assert collect_sorted_rows(
        spark.table(workspace.final("differences")), "status"
    ) == [("missing",)]


def test_stream_rerun_does_not_double_count(spark, workspace, sample_dir):
    target_args = [workspace.final("fees"), workspace.path("offsets")]
    for _ in range(2):
        main(["stream", "daily-fees", sample_dir, *target_args])
        main(["compact", *target_args])
    total_payments_df = spark.table(target_args[0]).groupBy().sum("payments")
    assert collect_sorted_rows(total_payments_df) == [
        (read_table(spark, sample_dir, "payment_rows").count(),)
    ]


def test_standardise_and_publish(spark, workspace, tmp_path):
    raw_table = workspace.final_copy(
        make_dataframe(spark, [("1,250",)], "amount string"), "raw"
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"amount": ["remove_commas", "implied_decimals_2"]})
    )
    main(["standardise", raw_table, str(rules_path), workspace.final("clean")])
    main(["publish", workspace.final("clean"), workspace.staging("amounts")])
    assert collect_sorted_rows(spark.table(workspace.final("amounts"))) == [("12.5",)]


def test_plan_runs_by_name_and_cleans_up_temporary_databases(
    spark, sample_dir, tmp_path
):
    database_count = spark.sql("SHOW DATABASES").count()
    main(["plan", "typed_movements_table", sample_dir, "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == read_table(spark, sample_dir, "movements").count()
    assert spark.sql("SHOW DATABASES").count() == database_count
    with pytest.raises(SystemExit):
        main(["plan", "no_such_plan", sample_dir])
