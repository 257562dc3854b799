"""Tests for final table reports, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime

from tests.support import make_movement, collect_sorted_rows


def moves(columns, *rows):
    return [make_movement(**dict(zip(columns.split(), row))) for row in rows]


def test_credit_current_state_uses_single_latest_row(worked):
    rows = moves(
        "credito fec_movto fec_carga tipo_registro cve_patron",
        ("1", "2023-01-01", "9", "09", "OLD"),
        ("1", "2023-01-05", "1", "08", "EARLIER"),
        *[("1", "2023-01-05", "2", "01", None)] * 2,
        ("1", "2023-01-05", "2", None, "Z"),
        ("1", "2023-02-30", "9", "07", "INVALID"),
        ("01", "2023-01-02", "1", "02", "ZERO"),
        ("1A", "2023-01-02", "1", "02", "LETTER"),
    )
    assert collect_sorted_rows(worked("credit_current_state", movements=rows)) == [
        ("01", "02", "ZERO", "39", "11", date(2023, 1, 2), date(2023, 1, 2), 1),
        ("1", "01", None, "39", "11", date(2023, 1, 1), date(2023, 1, 5), 2),
    ]


def test_credit_type_history_starts_new_interval_on_each_type_change(worked):
    type_events = [
        (1, "A"),
        (2, "A"),
        (3, "A"),
        (3, "B"),
        (3, "B"),
        (4, None),
        (5, "A"),
    ]
    rows = moves(
        "fec_movto tipo_registro",
        *[(f"2023-01-0{day}", record_type) for day, record_type in type_events],
    )
    assert collect_sorted_rows(
        worked("credit_type_history", movements=rows).drop("credito")
    ) == [
        (1, "A", date(2023, 1, 1), date(2023, 1, 3)),
        (2, "B", date(2023, 1, 3), date(2023, 1, 5)),
        (3, "A", date(2023, 1, 5), None),
    ]


def test_top_employers_breaks_ties_by_code_point_and_counts_shared_credits(worked):
    rows = moves(
        "cve_patron credito",
        "z1",
        "z2",
        "z2",
        "a1",
        "B3",
        "C3",
        "D4",
        "E4",
        (None, "5"),
    )
    result_df = worked("top_employers_per_office", movements=rows)
    assert collect_sorted_rows(
        result_df, "place", "cve_patron", "credits", "office_share"
    ) == [
        (1, "z", 2, 0.5),
        (2, "B", 1, 0.25),
        (3, "C", 1, 0.25),
        (4, "D", 1, 0.25),
        (5, "E", 1, 0.25),
    ]


def test_office_lookup_requires_exact_match_on_both_codes(worked):
    rows = moves(
        "cve_delegacion cve_subdelegacion cve_subdel_usuario cve_patron",
        ("39", "11", "11", "A"),
        *[("391", "1", None, "A")] * 2,
        ("391", "1", "12", None),
    )
    assert collect_sorted_rows(
        worked("office_code_check", movements=rows, offices=[("3911", "Office")])
    ) == [
        ("owner", "391", "1", 3, 1),
        ("user", "39", None, 2, 1),
        ("user", "39", "12", 1, 0),
    ]


def test_detects_mismatch_between_stored_and_derived_previous_office_codes(worked):
    rows = moves(
        "cve_delegacion_ant cve_subdelegacion_ant cve_deleg_usuario_ant cve_subdel_usuario_ant "
        "fec_carga",
        ("35", "11", "35", "11", "3"),
        ("39", "11", "35", "11", "2"),
        ("39", "11", "35", None, "1"),
    )
    assert collect_sorted_rows(worked("stale_previous_offices", movements=rows)) == [
        ("39", "11", "cve_delegacion_ant", "39", "35", 2, "2"),
        ("39", "11", "cve_subdel_usuario_ant", None, "11", 1, "1"),
    ]


def test_rollup_distinguishes_null_keys_from_subtotals(worked):
    rows = moves(
        "cve_delegacion_ant cve_subdelegacion_ant anio_periodo credito",
        *[("35", "11", "2022", "1")] * 2,
        ("35", None, None, "1"),
        ("35", None, None, None),
    )
    assert collect_sorted_rows(worked("previous_office_rollup", movements=rows)) == [
        (0, None, None, None, 4, 1, 1),
        (1, "35", None, None, 4, 1, 1),
        (2, "35", None, None, 2, 1, 1),
        (2, "35", "11", None, 2, 1, 1),
        (3, "35", None, None, 2, 1, 1),
        (3, "35", "11", "2022", 2, 1, 1),
    ]


def test_cross_office_captures_are_deduplicated_across_loads(worked):
    rows = moves(
        "cve_subdel_usuario usuario fec_carga",
        *[("11", "OWN", "1"), ("11", "OWN2", "1"), (None, "LOST", "1")],
        *[
            ("12", "GUEST", "1"),
            ("12", "GUEST", "2"),
            ("12", None, "1"),
            ("12", None, "2"),
        ],
    )
    result_df = worked("cross_office_captures", movements=rows)
    assert collect_sorted_rows(result_df) == [("39", "11", "39", "12", 2, 1, 0.5)]


def test_typed_movements_parses_invalid_strings_as_null(worked):
    rows = moves(
        "periodo mes_corte fec_movto fec_captura hora_captura",
        ("202402", "01", "2024-03-01", "29/02/2024", "23:59:59"),
        ("202413", "1", "2100-01-01", "01/03/2023", "24:00:00"),
    )
    assert [
        row[5:]
        for row in collect_sorted_rows(worked("typed_movements_table", movements=rows))
    ] == [
        (None, None, None, date(2023, 3, 1), None, None),
        (
            *[date(2024, 2, 1), date(2023, 1, 1), date(2024, 3, 1), date(2024, 2, 29)],
            *[datetime(2024, 2, 29, 23, 59, 59), -1],
        ),
    ]


def test_field_profile_does_not_normalize_values(worked):
    rows = [
        make_movement(usuario=user)
        for user in ("b", "b", "B ", "B ", "", "😀😀😀", None)
    ]
    profile = {
        row[0]: row[1:]
        for row in collect_sorted_rows(worked("movement_field_profile", movements=rows))
    }
    assert len(profile) == 24
    assert profile["usuario"] == (1, 4, "", "😀😀😀", 3, "B ", 2)
    assert profile["anio_periodo"] == (7, 0, None, None, None, None, 0)


def test_describe_tables_counts_duplicate_and_all_null_rows(worked):
    result_df = worked(
        "describe_tables", error_types=[("1", "a"), ("1", "a"), (None, None)]
    )
    stats_by_table = {row[0]: row[1:] for row in collect_sorted_rows(result_df)}
    assert len(stats_by_table) == 9
    assert stats_by_table["error_types"] == (3, 2, 2, "error_code,error_label")
    assert stats_by_table["landing_lines"] == (0, 3, 1, "file_id,line_no,line")
