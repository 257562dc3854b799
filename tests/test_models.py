"""Tests for model accuracy on holdout rows and for leakage of those rows into training."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from arrearflow.functions.dates import capture_date
from arrearflow.models.error_codes import predict_error_codes
from arrearflow.models.late_capture import predict_late_capture_risk
from arrearflow.models.user_anomalies import compute_anomaly_scores
from arrearflow.models.volume_trend import fit_volume_trends
from arrearflow.plans import audit, audit_sql, movements, movements_sql
from arrearflow.sources.tables import read_table
from tests.support import (
    assert_same_table,
    run_duckdb_query,
    make_dataframe,
    make_movement,
    collect_sorted_rows,
)

GROUP_COLUMNS = ("cve_delegacion", "cve_subdelegacion", "tipo_registro")
HOLDOUT_START_DATE = date(2022, 10, 1)
NEW_YEAR = datetime(2024, 1, 1)


def load_holdout_captures(data_dir):
    rows = run_duckdb_query(data_dir, movements_sql.CAPTURE_DELAYS).to_pylist()
    return [
        (tuple(row[name] for name in GROUP_COLUMNS), row["delay"] > 30)
        for row in rows
        if row["captured_on"] >= HOLDOUT_START_DATE
    ]


def test_non_training_failures_get_codes_seen_in_training(spark, data_dir):
    failures = run_duckdb_query(data_dir, audit_sql.CLASSIFIED_FAILURES).to_pylist()
    predictions = audit.error_code_classifier(spark, data_dir)
    assert collect_sorted_rows(predictions, "step_id", "error_code") == sorted(
        (step["step_id"], step["error_code"])
        for step in failures
        if not step["trained_on"]
    )
    training_codes = {step["error_code"] for step in failures if step["trained_on"]}
    assert {row.predicted_code for row in predictions.collect()} <= training_codes


def test_error_code_classifier_meets_holdout_accuracy_threshold(spark, sample_dir):
    failures = run_duckdb_query(sample_dir, audit_sql.CLASSIFIED_FAILURES).to_pylist()
    labelled_ids = {step["step_id"] for step in failures if step["labelled"]}
    predictions = audit.error_code_classifier(spark, sample_dir).collect()
    is_correct = [
        row.predicted_code == row.error_code
        for row in predictions
        if row.step_id in labelled_ids
    ]
    assert len(is_correct) >= 50
    assert sum(is_correct) / len(is_correct) >= 0.8


def test_predictions_ignore_text_case_and_holdout_labels(spark, sample_dir):
    steps, catalog = (
        read_table(spark, sample_dir, n) for n in ("step_results", "error_types")
    )
    is_holdout = F.year("step_started_at") >= NEW_YEAR.year
    altered_steps = steps.withColumns(
        {
            "error_code": F.when(is_holdout, "5.0").otherwise(F.col("error_code")),
            "error_text": F.when(is_holdout, F.upper("error_text")).otherwise(
                F.col("error_text")
            ),
        }
    )
    before, after = (
        predict_error_codes(df, catalog, NEW_YEAR) for df in (steps, altered_steps)
    )
    assert collect_sorted_rows(before.drop("error_code")) == collect_sorted_rows(
        after.drop("error_code")
    )


@pytest.mark.parametrize(
    ("first_code", "predicted"), [("1.0", ["1.0"]), ("9.9", [None, None])]
)
def test_predictions_with_one_or_zero_training_examples(spark, first_code, predicted):
    common_fields = {"step_started_at": datetime(2023, 1, 1)}
    steps = [
        {"step_id": 1, "error_code": first_code, "error_text": "404", **common_fields},
        {"step_id": 2, "error_code": None, "error_text": "never seen", **common_fields},
    ]
    catalog = make_dataframe(spark, [("1.0", "Bad parameter")], "error_types")
    predictions = predict_error_codes(
        make_dataframe(spark, steps, "step_results"), catalog, NEW_YEAR
    )
    assert [row.predicted_code for row in predictions.collect()] == predicted


def test_every_holdout_office_and_record_type_has_a_risk_score(spark, data_dir):
    captures = load_holdout_captures(data_dir)
    group_counts = Counter(group for group, _ in captures)
    label_counts = Counter(captures)
    risks = movements.late_capture_risk(spark, data_dir).collect()
    assert Counter(row[:5] for row in risks) == Counter(
        (*group, count, label_counts[group, True])
        for group, count in group_counts.items()
    )
    assert all(0 < row.risk < 1 for row in risks)


def test_late_capture_risk_meets_holdout_auc_threshold(spark, sample_dir):
    risk_by_group = {
        row[:3]: row.risk
        for row in movements.late_capture_risk(spark, sample_dir).collect()
    }
    captures = load_holdout_captures(sample_dir)
    on_time_risks = sorted(
        risk_by_group[group] for group, is_late in captures if not is_late
    )
    late_risks = [risk_by_group[group] for group, is_late in captures if is_late]
    u_statistic = (
        sum(
            bisect_left(on_time_risks, risk) + bisect_right(on_time_risks, risk)
            for risk in late_risks
        )
        / 2
    )
    assert u_statistic / (len(late_risks) * len(on_time_risks)) >= 0.7


def test_holdout_labels_do_not_affect_risk_scores(spark, sample_dir):
    df = read_table(spark, sample_dir, "movements")
    is_holdout = capture_date(F.col("fec_captura")) >= F.lit(HOLDOUT_START_DATE)
    late_df = df.where(is_holdout).withColumn("fec_movto", F.lit("2000-01-01"))
    before = collect_sorted_rows(
        predict_late_capture_risk(df, HOLDOUT_START_DATE), *GROUP_COLUMNS, "risk"
    )
    after = collect_sorted_rows(
        predict_late_capture_risk(df.union(late_df), HOLDOUT_START_DATE),
        *GROUP_COLUMNS,
        "risk",
    )
    assert set(before) <= set(after)


def test_single_month_trend_has_zero_slope(spark):
    df = make_dataframe(
        spark,
        [make_movement(), make_movement(), make_movement(credito="2")],
        "movements",
    )
    assert collect_sorted_rows(fit_volume_trends(df)) == [
        ("39", "11", 1, 0.0, 2.0, 2.0)
    ]


def test_every_user_has_expected_features_and_a_finite_score(spark, data_dir):
    expected_features = run_duckdb_query(data_dir, movements_sql.USER_TRAITS)
    scores = movements.operator_anomaly_scores(spark, data_dir)
    assert_same_table(scores.select(*expected_features.column_names), expected_features)
    assert all(0 <= row.score < float("inf") for row in scores.collect())


def test_only_injected_anomalies_are_flagged(spark):
    rng = Random(0)

    def make_captures(user, count=100, days=20, **overrides):
        mondays = [date(2022, 1, 3) + timedelta(weeks=week) for week in range(days)]
        baseline_rows = [
            {
                "credito": str(number),
                "fec_captura": f"{rng.choice(mondays):%d/%m/%Y}",
                "tipo_registro": rng.choice(["01", "01", "02", "06"]),
                "cve_subdelegacion": "16" if rng.random() < 0.1 else "11",
            }
            for number in range(count)
        ]
        return [
            make_movement(usuario=user, **fields | overrides)
            for fields in baseline_rows
        ]

    rows = [row for number in range(30) for row in make_captures(f"PLAIN{number}")]
    rows += make_captures("NIGHT", hora_captura="03:00:00") + make_captures(
        "ROAM", cve_subdelegacion="54"
    )
    rows += make_captures("ONETYPE", tipo_registro="55") + make_captures("RUSH", days=1)
    rows += make_captures("NEWCOMER", count=1, cve_subdelegacion="54") * 200
    flagged_df = compute_anomaly_scores(make_dataframe(spark, rows, "movements")).where(
        "is_lead"
    )
    assert collect_sorted_rows(flagged_df, "usuario", "reason") == [
        ("NIGHT", "off_hours"),
        ("ONETYPE", "type_mix"),
        ("ROAM", "other_offices"),
        ("RUSH", "volume"),
    ]
