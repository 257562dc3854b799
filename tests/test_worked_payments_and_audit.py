"""Tests for payment and audit table reports, using synthetic inputs and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import make_movement, collect_sorted_rows

DAY = datetime(2023, 1, 30)
NEXT_DAY = datetime(2023, 1, 31)


def table(columns, *rows, **defaults):
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def test_rule_impact_counts_replaced_values_per_rule(worked):
    columns = (
        "cve_nss folio_incapacidad fec_movto_incidencia cve_delegacion dias_cotizados"
    )
    values = [None, "", " " * 4, "00000000", "0"]
    rows = table(columns, *[[value] * 5 for value in values], received_at=DAY)
    assert collect_sorted_rows(worked("rule_impact_report", payment_rows=rows)) == [
        (date(2023, 1, 1), "cve_delegacion", 5, 1, 1, 0.2),
        (date(2023, 1, 1), "cve_nss", 5, 1, 2, 0.4),
        (date(2023, 1, 1), "dias_cotizados", 5, 1, 2, 0.4),
        (date(2023, 1, 1), "fec_movto_incidencia", 5, 1, 3, 0.6),
        (date(2023, 1, 1), "folio_incapacidad", 5, 1, 2, 0.4),
    ]


def test_payments_and_credits_are_joined_by_account(worked):
    payments = table(
        "cve_patron importe",
        *[(" A\t", " 1,000.5 "), ("A", "-0.25"), ("A", "1.234"), ("A", None)],
        *[("a", "7"), ("", "9")],
        periodo="202212",
    )
    credits = [("A", "1"), ("A ", "1"), ("A", "2"), ("B", None)]
    movements = [
        make_movement(cve_patron=employer, credito=credit)
        for employer, credit in credits
    ]
    result_df = worked(
        "payments_against_credits", payment_rows=payments, movements=movements
    )
    assert collect_sorted_rows(result_df.drop("periodo")) == [
        ("A", "both", 2, 4, 2, Decimal("1000.25")),
        ("B", "movements_only", 0, 0, 0, 0),
        ("a", "payments_only", 0, 1, 0, 7),
    ]


def test_resent_payments_require_all_payment_fields_to_match(worked):
    rows = table(
        "row_id source_name importe received_at",
        *[(3, "x", "1,0.5", DAY), (1, "y", "1,0.5", NEXT_DAY), (2, "x", "1,0.5", DAY)],
        *[(4, "x", "10.5", DAY), (5, "x", None, DAY), (6, "x", None, DAY)],
    )
    assert collect_sorted_rows(worked("resent_payments", payment_rows=rows)) == [
        (1, None, None, None, 3, DAY, NEXT_DAY, 21),
        (5, None, None, None, 2, DAY, DAY, None),
    ]


def test_table_growth_skips_duplicates_failures_and_null_counts(worked):
    rows = table(
        "id nom_grupo num_registros fec_fin des_capa des_estatus",
        *[
            (1, "a", 4, NEXT_DAY),
            (2, "b", 10),
            (3, "b", 99),
            (4, "c", None),
            (7, "f", 10),
        ],
        *[(5, "d", 99, DAY, "lt"), (6, "e", 99, DAY, "te", "ERROR")],
        **{"nom_tabla": "t", "fec_fin": DAY, "des_capa": "te", "des_estatus": "OK"},
    )
    result_df = worked("audit_table_growth", audit_log=rows)
    assert collect_sorted_rows(result_df, "id", "rows_added", "shrank") == [
        (1, -6, True),
        (2, None, None),
        (7, 0, False),
    ]


def test_staging_step_is_completed_only_by_next_audit_entry(worked):
    steps = [
        "lt OK",
        "lt OK",
        "la ERROR",
        "te OK",
        "lt OK",
        "te ERROR",
        "lt ERROR",
        "lt OK",
    ]
    rows = table(
        "id nom_grupo des_capa des_estatus fec_inicio",
        *[
            (entry_id, str(entry_id), *step.split())
            for entry_id, step in enumerate(steps, 1)
        ],
        *[(9, "4", "te", "OK"), (10, "10", "te", "OK", NEXT_DAY)],
        **{
            "nom_tabla": "t",
            "fec_inicio": DAY,
            "fec_fin": NEXT_DAY,
            "des_error": "why",
        },
    )
    result_df = worked("unfinished_publishes", audit_log=rows)
    assert collect_sorted_rows(
        result_df, "id", "staged_rows", "reason", "final_error"
    ) == [
        (1, None, "stopped", None),
        (5, None, "final_failed", "why"),
        (8, None, "stopped", None),
    ]


def test_monthly_failure_rate_per_error_type_uses_all_steps(worked):
    steps = table(
        "step_id run_id error_code error_text",
        *[
            (1, 1, "2.2", "x"),
            (1, 1, "2.2", "x"),
            (2, 1, "2.2", "y"),
            (3, 1, "2.2", ""),
        ],
        *[(4, 1, None, "x"), (5, 2, "9.9", "x")],
        process_name="p",
        step_started_at=DAY,
    )
    result_df = worked(
        "monthly_error_counts", step_results=steps, error_types=[("2.2", "Not loaded")]
    )
    assert collect_sorted_rows(result_df) == [
        (date(2023, 1, 1), "p", "2.2", "Not loaded", 2, 1, 0.4),
        (date(2023, 1, 1), "p", "unknown", None, 2, 2, 0.4),
    ]
