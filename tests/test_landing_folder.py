"""Tests for reading a landing folder, using synthetic text files on disk."""

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from arrearflow import file_system
from arrearflow.layout import MOVEMENT_LAYOUT, FixedWidthLayout
from arrearflow.loads.movements import movement_rows
from arrearflow.loads.records import parse_records, dry_run_load
from arrearflow.sources.delimited import read_delimited, read_extracts
from arrearflow.sources.folder import LandingFolder
from tests.support import (
    get_physical_plan,
    record,
    collect_sorted_rows,
    shuffled_rows,
    write_files,
)

NAME = "EACEMEX_202301.txt"


def open_folder(spark, path, files):
    return LandingFolder.open(spark, write_files(path, files), tagged=True)


def test_record_is_first_csv_field_of_each_non_blank_line(spark, tmp_path):
    lines = ["  lead  ", "", " \t", ",after", "ab,cd", '"a,b"', '""', "x" * 80]
    folder = open_folder(spark, tmp_path, {NAME: lines})
    assert collect_sorted_rows(
        folder.numbered_records(), "record_no", "record"
    ) == list(enumerate(["  lead  ", "", "ab", "a,b", "", "x" * 80], 1))


def test_mixed_line_endings_and_invalid_utf8_preserve_field_offsets(spark, tmp_path):
    text = f"{record(cve_patron='Ñ1')}\r\n{record()}\r{record()}"
    (tmp_path / NAME).write_bytes(text.encode("latin-1"))
    parsed_df = parse_records(LandingFolder.open(spark, str(tmp_path)))
    assert collect_sorted_rows(parsed_df, "hora_captura") == [("10:00:00",)] * 3


def test_parse_records_accepts_custom_layout(spark, tmp_path):
    folder = open_folder(spark, tmp_path, {f"5@{NAME}": ["añ😀 bXYZ", "a"]})
    parsed_df = parse_records(folder, FixedWidthLayout({"code": 3}, {"rest": 2}))
    assert parsed_df.columns == ["file_id", "code", "rest", "num_reg_txt"]
    assert collect_sorted_rows(parsed_df) == [(5, "a", "", "2"), (5, "añ😀", " b", "1")]


def test_record_order_is_preserved_across_splits_and_part_files(
    spark, tmp_path, as_if_large
):
    lines = [
        record(credito=str(line_no % 700), usuario=str(line_no))
        for line_no in range(1, 6001)
    ]
    part_files = {
        f"9.{part}@{NAME}": lines[part * 500 :][:500] + [""] for part in range(12)
    }
    folder = open_folder(spark, tmp_path, part_files | {f"8@{NAME}": lines})
    assert folder.records().rdd.getNumPartitions() > 40
    parsed_df = parse_records(folder)
    assert parsed_df.count() == 12_000
    assert parsed_df.where("trim(usuario) <> num_reg_txt").isEmpty()
    deduplicated_df = folder.kept_records().select(
        "file_id", MOVEMENT_LAYOUT.value("usuario").cast("int")
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (file_id, line_no) for file_id in (8, 9) for line_no in range(5301, 6001)
    ]


def test_dry_run_ignores_corrections_beyond_record_cap(spark, tmp_path):
    lines = ["", record(usuario="FIRST"), record(credito="2"), record(usuario="LAST")]
    folder = open_folder(spark, tmp_path, {NAME: lines})
    assert collect_sorted_rows(dry_run_load(folder, 2), "usuario") == [
        ("FIRST",),
        ("USER1",),
    ]
    assert collect_sorted_rows(dry_run_load(folder, 2), "record_no") == [(1,), (2,)]
    assert collect_sorted_rows(dry_run_load(folder, None), "record_no") == [(2,), (3,)]


def test_dry_run_applies_record_cap_before_shuffle(spark, tmp_path, monkeypatch):
    folder = open_folder(
        spark, tmp_path, {NAME: [record(credito=str(n)) for n in range(500)]}
    )
    for source in (folder, folder.as_tables()):
        with shuffled_rows(monkeypatch) as shuffle_row_counts:
            assert dry_run_load(source, 10).checkpoint().count() == 10
        assert max(shuffle_row_counts) == 10


def test_same_tag_on_different_file_names_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="2024 is on both a.txt and b.txt"):
        open_folder(spark, tmp_path, {"2024@a.txt": [], "2024@b.txt": []})


def test_hidden_files_are_included_in_paginated_listing_and_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_system, "FILES_PER_PAGE", 2)
    names = ["._x.txt", "_y.dat", "z.txt"]
    (tmp_path / "sub-folder").mkdir()
    for name in names:
        (tmp_path / name).write_bytes(
            "\N{BYTE ORDER MARK}ñ\r\n\rb\n".encode() + b"\xd1"
        )
    landing = LandingFolder.open(spark, str(tmp_path)).as_tables()
    joined_df = landing.lines.join(landing.files, "file_id")
    assert collect_sorted_rows(joined_df, "file_name", "line_no", "line") == [
        (name, *line)
        for name in names
        for line in enumerate(["ñ", "", "b", "\ufffd"], 1)
    ]


def test_main_load_plan_has_one_scan_one_shuffle_and_no_python_udfs(spark, tmp_path):
    folder = open_folder(spark, tmp_path, {NAME: [record()]})
    plan = get_physical_plan(movement_rows(folder.kept_records(), datetime(2024, 1, 1)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Join" not in plan and "Python" not in plan


def test_listing_returns_original_file_names(spark, tmp_path):
    untagged_names = ["a b+c%20[1].txt", "100%.txt", "me@office.txt", "empty.txt"]
    tagged_names = {
        "1@%C3%91%3A%25+.txt": "Ñ:%+.txt",
        "-2.0@_x.txt": "_x.txt",
        "3@50%.txt": "50%.txt",
    }
    folder = open_folder(
        spark, tmp_path, dict.fromkeys([*untagged_names, *tagged_names], [])
    )
    names_by_id = dict(collect_sorted_rows(folder.files(), "file_id", "file_name"))
    assert sorted(names_by_id.values()) == sorted(
        [*untagged_names, *tagged_names.values()]
    )
    assert [names_by_id[1], names_by_id[-2], names_by_id[3]] == list(
        tagged_names.values()
    )


def test_part_files_are_grouped_when_tag_overflows_file_id(spark, tmp_path):
    folder = open_folder(
        spark, tmp_path, {f"{'9' * 19}.{part}@x.txt": ["a"] for part in (0, 1)}
    )
    assert collect_sorted_rows(folder.files(), "file_name") == [("x.txt",)]
    assert folder.lines().join(folder.files(), "file_id").count() == 2


def test_as_tables_converts_folder_to_landing_tables(spark, tmp_path):
    write_files(
        tmp_path, {"1.0@a.txt": ["x", ""], "1.1@a.txt": ["y"], "2@b%20c.dat": []}
    )
    for day, path in enumerate(sorted(tmp_path.iterdir()), 1):
        os.utime(path, (0, datetime(2023, 1, day).timestamp()))
    landing = LandingFolder.open(spark, str(tmp_path), tagged=True).as_tables()
    assert collect_sorted_rows(landing.lines) == [(1, 1, "x"), (1, 2, ""), (1, 3, "y")]
    assert collect_sorted_rows(landing.files) == [
        (1, "a.txt", datetime(2023, 1, 2)),
        (2, "b c.dat", datetime(2023, 1, 3)),
    ]


def test_delimiter_and_header_are_configurable(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": ["", "code;name", '007;"a;b"', ' ;""']})
    df = read_delimited(spark, path, ";", header=True)
    assert df.dtypes == [("code", "string"), ("name", "string")]
    assert collect_sorted_rows(df) == [(" ", None), ("007", "a;b")]
    assert read_delimited(spark, path, ";").count() == 3


def test_read_extracts_maps_columns_by_position(spark, tmp_path):
    path = write_files(
        tmp_path, {"1@a.csv": ["x", "x,y,z"], "2@b.CSV": ["no"], "3@c.txt": ["no"]}
    )
    extracts_df = read_extracts(spark, path, ["c0", "c1"], tagged=True)
    assert collect_sorted_rows(extracts_df) == [(1, "x", None), (1, "x", "y")]


def test_read_delimited_handles_control_characters_and_very_wide_lines(spark, tmp_path):
    lines = [" \t", "\f", "\x1a", '"a,\\"b",,c' + ",d" * 30_000, "e" * 30_000]
    path = write_files(tmp_path, {"a.csv": lines})
    expected = [("\f", None), ("\x1a", None), ('a,"b', None), (lines[-1], None)]
    assert (
        collect_sorted_rows(read_delimited(spark, path, columns=["x", "y"])) == expected
    )
    assert (
        collect_sorted_rows(
            read_delimited(spark, path, header=True, columns=["x", "y"])
        )
        == expected[1:]
    )


@pytest.mark.parametrize("columns", [None, ["c0"]])
def test_read_delimited_raises_on_missing_path(spark, tmp_path, columns):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_delimited(spark, str(tmp_path / "missing"), columns=columns)
