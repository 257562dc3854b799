"""Check that every deterministic plan returns the same result as its reference SQL query."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from arrearflow.plans.catalog import all_plans
from arrearflow.plans.workspace import discarding_workspaces
from arrearflow.session import settings
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_table,
    run_duckdb_query,
    get_physical_plan,
    watching_writes,
)

PLANS = all_plans()

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoop|BatchEvalPython|Sort \[.*\n.*SinglePartition"
)

# These use randomness, approximation or model training, so other modules test their properties.
NONDETERMINISTIC_PLANS = {
    "approx_capture_delay",
    "approx_distinct_credits",
    "audit_early_failures",
    "audit_table_steps",
    "error_code_classifier",
    "landing_run_ledger",
    "late_capture_risk",
    "lenient_date_default",
    "office_review_sample",
    "operator_anomaly_scores",
}


def assert_scalable(rows):
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(rows))


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently in separate Spark sessions and yield their futures."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, tables):
        sql_module = importlib.import_module(f"{PLANS[name].__module__}_sql")
        expected = run_duckdb_query(
            data_dirs[tables], getattr(sql_module, name.upper())
        )
        assert expected.num_rows or tables == "empty"
        session = spark.newSession()
        with settings(
            session, LARGE_DATA_CONF if tables == "awkward" else {}
        ), discarding_workspaces():
            result = PLANS[name](session, data_dirs[tables])
            assert_scalable(result)
            assert_same_table(result, expected)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with watching_writes(pytest.MonkeyPatch(), assert_scalable), ThreadPoolExecutor(
        4
    ) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - NONDETERMINISTIC_PLANS))
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
