"""Check that jobs on the final table shuffle few full rows. All records are synthetic."""

import pytest

from arrearflow.loads import maintenance
from arrearflow.loads.copies import export_movements
from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.redelivery import load_newest_deliveries
from arrearflow.loads.resume import load_new_files
from arrearflow.operators import key_filters
from arrearflow.plans.workspace import LOAD_TIME
from arrearflow.reports.reconciliation import compute_control_counts
from arrearflow.session import checkpoint
from tests.support import (
    make_dataframe,
    make_landing,
    make_movement,
    record,
    collect_sorted_rows,
    shuffled_rows,
)

JANUARY = "EACEMEX_202301.txt"
ALSO_JANUARY = "EACEMEX_202301_b.txt"
ROW_COUNT = 1000
DATA_SIZE_METRIC = "dataSize"


@pytest.fixture
def table(spark, workspace):
    """Return a table with distinct keys, two duplicates and two keys differing only in null position."""
    rows = [make_movement(credito=str(number)) for number in range(ROW_COUNT)]
    rows += [
        make_movement(credito="1", fec_carga="2022"),
        make_movement(credito="1", usuario=None),
    ]
    rows += [
        make_movement(periodo="x", credito=None),
        make_movement(periodo=None, credito="x"),
    ]
    return workspace.final_table(make_dataframe(spark, rows, "movements"))


def records(credit_numbers, **overrides):
    return [record(credito=str(number), **overrides) for number in credit_numbers]


def test_control_counts_shuffle_mostly_hashes(table, monkeypatch):
    with shuffled_rows(monkeypatch, DATA_SIZE_METRIC) as shuffle_bytes:
        counts_df = checkpoint(compute_control_counts(table.rows()))
    assert collect_sorted_rows(counts_df) == [
        ("2023", "01", ROW_COUNT + 4, ROW_COUNT + 2, ROW_COUNT + 3)
    ]
    assert sum(shuffle_bytes) < 40 * ROW_COUNT


def test_deduplicate_does_not_shuffle_unique_rows(table, monkeypatch):
    with shuffled_rows(monkeypatch, DATA_SIZE_METRIC) as shuffle_bytes:
        deduplicated_df = maintenance.deduplicate(table)
    assert collect_sorted_rows(deduplicated_df, "copies", "loads") == [(1, 1)] * (
        ROW_COUNT + 2
    ) + [(2, 2)]
    assert sum(shuffle_bytes) < 40 * ROW_COUNT


def test_key_filter_false_positives_do_not_affect_results(table, monkeypatch):
    monkeypatch.setattr(key_filters, "_WORD_BITS", 1)
    monkeypatch.setattr(key_filters, "_PLACE_BITS", 0)
    table.append(table.rows().where("length(credito) = 2"))
    assert (
        key_filters.KeyFilter.of_repeated(table.rows(), ["credito"]).words.count() == 2
    )
    assert collect_sorted_rows(compute_control_counts(table.rows())) == [
        ("2023", "01", ROW_COUNT + 94, ROW_COUNT + 2, ROW_COUNT + 3)
    ]
    assert maintenance.deduplicate(table).count() == ROW_COUNT + 3


def test_load_shuffles_once_and_redelivery_shuffles_only_affected_rows(
    spark, workspace, monkeypatch
):
    table = workspace.final_table()
    files = {
        1: (JANUARY, records([*range(ROW_COUNT), 1])),
        2: (ALSO_JANUARY, records([1, 2])),
    }
    with shuffled_rows(monkeypatch, DATA_SIZE_METRIC) as shuffle_sizes:
        load_new_files(make_landing(spark, files), table, LOAD_TIME)
    assert sum(shuffle_sizes) < 250 * ROW_COUNT
    with shuffled_rows(monkeypatch) as shuffle_sizes:
        redelivery = make_landing(spark, {3: (ALSO_JANUARY, records([1]))})
        load_newest_deliveries(redelivery, table, LOAD_TIME)
    assert sum(shuffle_sizes) < 30
    assert table.rows().count() == ROW_COUNT + 1
    duplicates_df = table.rows().where("credito = '1'")
    assert collect_sorted_rows(duplicates_df, "file_id", "line_no") == [
        (1, ROW_COUNT + 1),
        (3, 1),
    ]


def test_adopt_and_export_do_not_shuffle(spark, workspace, monkeypatch, tmp_path):
    df = make_dataframe(
        spark,
        [make_movement(), make_movement(mes_corte="02"), make_movement()],
        "movements",
    )
    table_name = workspace.final_copy(df, "moves")
    with shuffled_rows(monkeypatch) as shuffle_sizes:
        FinalTable.adopt(spark, table_name)
        export_movements(spark.table(table_name), str(tmp_path), grouped=True)
    assert shuffle_sizes == []
    exported_df = spark.read.csv(str(tmp_path), sep="|", header=True)
    assert collect_sorted_rows(exported_df, "mes_corte") == [("01",), ("01",), ("02",)]


def test_large_upsert_shuffles_only_matched_and_new_rows(
    spark, table, as_if_large, monkeypatch
):
    incoming_records = records([2, *range(ROW_COUNT, 2 * ROW_COUNT)], usuario="NEW")
    with shuffled_rows(monkeypatch, DATA_SIZE_METRIC) as shuffle_bytes:
        landing = make_landing(spark, {1: (JANUARY, incoming_records)})
        merged_df = maintenance.upsert_records(landing, table, LOAD_TIME)
    action_counts = collect_sorted_rows(merged_df.groupBy("action").count())
    assert action_counts == [
        ("inserted", ROW_COUNT),
        ("unchanged", ROW_COUNT + 3),
        ("updated", 1),
    ]
    assert sum(shuffle_bytes) < 700 * ROW_COUNT


def test_upsert_matches_stored_keys_exactly_and_preserves_source_record(
    spark, workspace
):
    stored_keys = ["1", "1 ", " 1", "", None, "123456789", "1234567890"]
    table = workspace.final_table(
        make_dataframe(
            spark, [make_movement(credito=c) for c in stored_keys], "movements"
        )
    )
    incoming_records = [
        *records(["\t1", "", "123456789"]),
        record(credito="5", periodo="\t20221"),
    ]
    landing = make_landing(spark, {1: (JANUARY, incoming_records)})
    merged_df = maintenance.upsert_records(landing, table, LOAD_TIME)
    updated_df, inserted_df = (
        merged_df.where(merged_df.action == action)
        for action in ("updated", "inserted")
    )
    assert collect_sorted_rows(updated_df, "credito") == [
        (None,),
        ("1",),
        ("123456789",),
    ]
    assert collect_sorted_rows(inserted_df, "periodo", "anio_periodo") == [
        ("20221", "202")
    ]
