"""Tests for jobs that modify the final table: idempotency, failure recovery and delivery order."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from arrearflow.layout import FINAL_COLUMNS
from arrearflow.loads import maintenance, rollback
from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.gated import publish_verified_files
from arrearflow.loads.movements import build_landed_movements, with_cutoff_partition
from arrearflow.loads.quarantine import quarantine_records
from arrearflow.loads.redelivery import load_newest_deliveries
from arrearflow.loads.resume import load_new_files
from arrearflow.plans.workspace import LOAD_TIME
from arrearflow.sinks.tables import swap_contents
from arrearflow.sources.landing import Landing
from arrearflow.sources.tables import read_table
from tests.support import (
    make_control_lines,
    make_dataframe,
    make_landing,
    make_movement,
    record,
    collect_sorted_rows,
    shuffled_rows,
)

JANUARY = "EACEMEX_202301.txt"
FEBRUARY = "EACEMEX_202302.txt"
SECOND_JANUARY_FILE = "EACEMEX_202301_b.txt"


def credits(*numbers):
    return [record(credito=str(number)) for number in numbers]


def get_partition_files(table, cutoff=""):
    return {path for path in table.rows().inputFiles() if f"cutoff={cutoff}" in path}


@pytest.mark.parametrize("load", [load_new_files, load_newest_deliveries])
def test_interrupted_append_leaves_no_duplicates(spark, workspace, load):
    landing = make_landing(spark, {1: (JANUARY, credits(1, 2))})
    table = workspace.final_table()
    # Simulate orphaned output from a task that finished just before its application was killed.
    orphaned_df = with_cutoff_partition(
        build_landed_movements(landing, LOAD_TIME)
    ).where("line_no = 1")
    task_dir = workspace.path("te/movimientos_rows/_temporary/0/task_1_0001_m_000000")
    orphaned_df.write.parquet(task_dir, partitionBy="cutoff")

    load(landing, table, LOAD_TIME)
    assert collect_sorted_rows(table.rows(), "line_no") == [(1,), (2,)]


@pytest.mark.parametrize("stored_before_the_stop", ["false", "line_no = 2", "true"])
def test_resumed_load_stores_each_row_exactly_once(
    spark, workspace, stored_before_the_stop
):
    landing = make_landing(
        spark, {1: (JANUARY, credits(1, 2, 1)), 2: (JANUARY, credits(1))}
    )
    first_file_df = build_landed_movements(landing, LOAD_TIME).where("file_id = 1")
    table = workspace.final_table(first_file_df.where(stored_before_the_stop))

    load_new_files(landing, table, LOAD_TIME)
    assert collect_sorted_rows(table.rows(), "file_id", "line_no") == [
        (1, 2),
        (1, 3),
        (2, 1),
    ]


def test_already_loaded_files_are_skipped(spark, workspace):
    table = workspace.final_table()
    files = {1: (JANUARY, credits(1)), 2: (JANUARY, [])}
    load_new_files(make_landing(spark, files), table, LOAD_TIME)
    changed_files = {file_id: (JANUARY, credits(7, 8)) for file_id in (1, 2, 3)}
    load_new_files(make_landing(spark, changed_files), table, LOAD_TIME)
    assert collect_sorted_rows(table.rows(), "file_id", "credito") == [
        (1, "1"),
        (3, "7"),
        (3, "8"),
    ]


DELIVERIES = [
    {
        1: (JANUARY, credits(1, 2)),
        2: (FEBRUARY, credits(3)),
        3: (SECOND_JANUARY_FILE, credits(4)),
    },
    {4: (JANUARY, credits(5)), 5: (FEBRUARY, [])},
]


@pytest.mark.parametrize(
    "runs", [*permutations(DELIVERIES), [*DELIVERIES, DELIVERIES[1]]]
)
def test_latest_delivery_is_kept_regardless_of_load_order(spark, workspace, runs):
    table = workspace.final_table()
    for files in runs:
        load_newest_deliveries(make_landing(spark, files), table, LOAD_TIME)
    assert collect_sorted_rows(table.rows(), "file_id", "credito") == [
        (3, "4"),
        (4, "5"),
    ]
    assert table.deliveries().where("file_id = 4").count() == 1


def test_replace_removes_superseded_deliveries_after_append(spark, workspace):
    landing = make_landing(spark, DELIVERIES[0] | DELIVERIES[1])
    table = workspace.final_table()
    load_new_files(landing, table, LOAD_TIME)
    load_newest_deliveries(landing, table, LOAD_TIME)
    assert collect_sorted_rows(table.rows(), "file_id", "credito") == [
        (3, "4"),
        (4, "5"),
    ]


@pytest.mark.parametrize(
    "name", [JANUARY, FEBRUARY], ids=["shared month", "alone in its month"]
)
def test_unreadable_redelivery_preserves_existing_rows_and_files(
    spark, workspace, name
):
    table = workspace.final_table()
    load_newest_deliveries(make_landing(spark, DELIVERIES[0]), table, LOAD_TIME)
    snapshot = collect_sorted_rows(table.rows()), get_partition_files(table)
    failing_col = F.when(F.col("id") > 0, F.raise_error("unreadable")).otherwise(
        record()
    )
    lines_df = (
        spark.range(9, 10)
        .select("id", F.lit(1), failing_col)
        .toDF("file_id", "line_no", "line")
    )
    redelivery = Landing(make_landing(spark, {9: (name, [])}).files, lines_df)
    with pytest.raises(Exception, match="unreadable"):
        load_newest_deliveries(redelivery, table, LOAD_TIME)
    table = FinalTable.open(spark, table.name)
    assert (collect_sorted_rows(table.rows()), get_partition_files(table)) == snapshot


def test_interrupted_replace_recovers_without_rewriting_other_partitions(
    spark, workspace, monkeypatch
):
    table = workspace.final_table()

    def load_and_collect_credits(files):
        load_newest_deliveries(make_landing(spark, files), table, LOAD_TIME)
        return [
            credit
            for (credit,) in collect_sorted_rows(spark.table(table.name), "credito")
        ]

    load_and_collect_credits(DELIVERIES[0])
    february_files = get_partition_files(table, "2023-02")
    with monkeypatch.context() as patch:
        patch.setattr(FinalTable, "note", lambda *_, **__: None)
        load_and_collect_credits({9: (JANUARY, credits(9))})
    assert load_and_collect_credits({9: (JANUARY, credits(9))}) == ["3", "4", "9"]
    assert get_partition_files(table, "2023-02") == february_files

    assert load_and_collect_credits(
        {10: (JANUARY, []), 11: (SECOND_JANUARY_FILE, [])}
    ) == ["3"]
    assert load_and_collect_credits({12: (JANUARY, credits(12))}) == ["12", "3"]


def test_reload_overwrites_only_partitions_with_incoming_rows(spark, workspace):
    existing_rows = [
        make_movement(),
        make_movement(mes_corte="02"),
        make_movement(anio_corte=None, mes_corte=None),
    ]
    existing_rows.append(make_movement(anio_corte="", mes_corte=""))
    table = workspace.final_table(make_dataframe(spark, existing_rows, "movements"))
    february_files = get_partition_files(table, "2023-02")
    files = {
        1: (JANUARY, credits(1)),
        2: (FEBRUARY, []),
        3: ("EACEMEX__.txt", credits(3)),
    }
    for _ in range(2):
        maintenance.reload_cutoffs(make_landing(spark, files), table, LOAD_TIME)
        assert collect_sorted_rows(table.rows(), "mes_corte", "credito") == [
            (None, "3"),
            ("", "100000001"),
            ("01", "1"),
            ("02", "100000001"),
        ]
    assert get_partition_files(table, "2023-02") == february_files


def test_plain_table_is_rejected_until_adopted(spark, workspace):
    df = make_dataframe(
        spark,
        [make_movement(), make_movement(), make_movement(mes_corte=None)],
        "movements",
    )
    table_name = workspace.final_copy(df, "moves")
    with pytest.raises(ValueError, match="adopt"):
        FinalTable.open(spark, table_name)
    for _ in range(2):
        FinalTable.adopt(spark, table_name)
    assert spark.table(table_name).columns == list(FINAL_COLUMNS)
    assert collect_sorted_rows(spark.table(table_name)) == collect_sorted_rows(
        spark.table(f"{table_name}_before_adoption")
    )
    assert collect_sorted_rows(spark.table(table_name)) == collect_sorted_rows(df)


def test_upsert_is_idempotent_except_for_reported_action(spark, workspace):
    existing_rows = [make_movement(credito="1")] * 2 + [
        make_movement(credito="2"),
        make_movement(mes_corte="03"),
    ]
    table = workspace.final_table(make_dataframe(spark, existing_rows, "movements"))
    columns = table.rows().columns
    march_files = get_partition_files(table, "2023-03")
    landing = make_landing(
        spark, {1: (FEBRUARY, [record(credito="  1", usuario=""), *credits(3)])}
    )
    for expected_action in ("inserted", "updated"):
        merged_df = maintenance.upsert_records(landing, table, LOAD_TIME)
        assert merged_df.where("credito = '3'").first().action == expected_action
        assert collect_sorted_rows(table.rows(), "mes_corte", "credito", "usuario") == [
            ("01", "1", None),
            ("01", "1", None),
            ("01", "2", "USER1"),
            ("02", "3", "USER1"),
            ("03", "100000001", "USER1"),
        ]
    assert table.rows().columns == columns
    assert get_partition_files(table, "2023-03") == march_files


def test_single_record_upsert_does_not_shuffle_other_partitions(
    spark, workspace, monkeypatch
):
    march_rows = [
        make_movement(credito=str(number), mes_corte="03") for number in range(2, 500)
    ]
    table = workspace.final_table(
        make_dataframe(spark, [make_movement(credito="1"), *march_rows], "movements")
    )
    with shuffled_rows(monkeypatch) as shuffle_row_counts:
        maintenance.upsert_records(
            make_landing(spark, {1: (JANUARY, credits(1))}), table, LOAD_TIME
        )
    assert 0 < sum(shuffle_row_counts) < 20


def test_deduplicate_keeps_earliest_load_and_leaves_table_writable(spark, workspace):
    earliest_row = make_movement(fec_carga="2022", fecha_proceso="earliest")
    rows = [make_movement(), earliest_row, earliest_row, make_movement(mes_corte="02")]
    table = workspace.final_table(make_dataframe(spark, rows, "movements"))
    assert collect_sorted_rows(maintenance.deduplicate(table), "copies", "loads") == [
        (1, 1),
        (3, 2),
    ]
    assert table.rows().where("mes_corte = '01'").first().fecha_proceso == "earliest"
    table.append(
        make_dataframe(
            spark, [make_movement(), make_movement(mes_corte="03")], "movements"
        )
    )
    assert collect_sorted_rows(table.rows(), "mes_corte") == [
        ("01",),
        ("01",),
        ("02",),
        ("03",),
    ]
    maintenance.reload_cutoffs(
        make_landing(spark, {1: (JANUARY, credits(1))}), table, LOAD_TIME
    )
    assert collect_sorted_rows(table.rows(), "credito") == [
        ("1",),
        ("100000001",),
        ("100000001",),
    ]


def test_failed_rewrite_preserves_existing_rows(spark, workspace):
    df = make_dataframe(
        spark, [make_movement(credito="1"), make_movement(credito="2")], "movements"
    )
    failing_col = F.when(F.col("credito") == "2", F.raise_error("boom")).otherwise(
        "changed"
    )
    for table_name in (
        workspace.final_copy(df, "plain"),
        workspace.final_table(df).rows_table,
    ):
        with pytest.raises(Exception, match="boom"):
            swap_contents(
                spark.table(table_name).withColumn("credito", failing_col), table_name
            )
        assert collect_sorted_rows(spark.table(table_name), "credito") == [
            ("1",),
            ("2",),
        ]


def test_rollback_is_resumable_idempotent_and_reversible(spark, workspace, monkeypatch):
    loads = [("1", "01"), ("2", "01"), ("2", "01"), ("3", "02"), ("4", "01")]
    original_df = make_dataframe(
        spark,
        [make_movement(fec_carga=ts, mes_corte=month) for ts, month in loads],
        "movements",
    )
    table = workspace.final_table(original_df)
    withdrawn_table = workspace.final("withdrawn")
    rollback_args = table, withdrawn_table, "2", "4", workspace.audit_trail()

    def swap_withdrawn_only(df, table_name, *months):
        return swap_contents(df, table_name) if table_name == withdrawn_table else None

    with monkeypatch.context() as patch:
        patch.setattr(rollback, "swap_contents", swap_withdrawn_only)
        rollback.roll_back(*rollback_args)
    for _ in range(2):
        rollback.roll_back(*rollback_args)
        assert collect_sorted_rows(table.rows(), "fec_carga") == [("1",), ("4",)]
        assert collect_sorted_rows(spark.table(withdrawn_table), "fec_carga") == [
            ("2",),
            ("2",),
            ("3",),
        ]
    rollback.restore(*rollback_args)
    assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(
        original_df
    )
    assert spark.table(withdrawn_table).isEmpty()
    audit_rows = collect_sorted_rows(
        spark.table(workspace.final("audit_log")), "id", "num_registros"
    )
    assert audit_rows == [(1, 5), (2, 2), (3, 2), (4, 5)]


def test_files_failing_control_total_check_are_held_with_reason(spark, workspace):
    files = {
        file_id: (f"EACEMEX_{file_id}.txt", [*credits(1, 1), ""])
        for file_id in range(1, 5)
    }
    totals = {
        11: ("C_1.txt", 9),
        12: ("C_1.TXT", 2),
        13: ("C_2.txt", 1),
        14: ("C_3.txt", "N/D"),
    }
    control_files = {
        file_id: (name, make_control_lines(total))
        for file_id, (name, total) in totals.items()
    }
    final_table = workspace.final_table()
    held_table = workspace.final("held")
    publish_verified_files(
        make_landing(spark, files | control_files), final_table, held_table, LOAD_TIME
    )
    assert collect_sorted_rows(
        final_table.rows(), "file_id", "line_no", "control_file_id"
    ) == [(1, 2, 12)]
    assert collect_sorted_rows(spark.table(held_table), "file_id", "reason") == [
        (2, "mismatch"),
        (3, "unreadable"),
        (4, "no_control_file"),
    ]


def test_every_record_is_either_accepted_or_quarantined(spark, workspace, awkward_dir):
    landing = Landing.read(spark, awkward_dir)
    accepted_table = workspace.staging("accepted")
    quarantine_table = workspace.staging("faulty")
    quarantine_records(
        landing,
        read_table(spark, awkward_dir, "offices"),
        accepted_table,
        quarantine_table,
    )
    combined_df = spark.table(accepted_table).union(
        spark.table(quarantine_table).drop("reasons")
    )
    assert not spark.table(accepted_table).isEmpty()
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        landing.records(), "file_id", "line_no", "line"
    )
