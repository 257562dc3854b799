"""Tests that estimates stay within error bounds and sampling is unbiased and reproducible."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from arrearflow.plans import landing, landing_sql, movements, movements_sql
from arrearflow.reports.records import review_sample
from arrearflow.sources.landing import Landing
from tests.support import run_duckdb_query, collect_sorted_rows


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = {
        (row["level"], row["anio_corte"], row["mes_corte"]): row
        for row in run_duckdb_query(
            data_dir, landing_sql.EXACT_DISTINCT_CREDITS
        ).to_pylist()
    }
    estimates = landing.approx_distinct_credits(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        expected = exact_counts[row[:3]]
        assert row.records == expected["records"]
        for column in ("credits", "employers"):
            assert abs(row[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def test_delay_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    delays_by_district = defaultdict(list)
    for row in run_duckdb_query(data_dir, movements_sql.CAPTURE_DELAYS).to_pylist():
        delays_by_district[row["cve_delegacion"]].append(row["delay"])
    estimates = movements.approx_capture_delay(spark, data_dir).collect()
    assert Counter(row.cve_delegacion for row in estimates) == Counter(
        delays_by_district.keys()
    )
    for row in estimates:
        delays = delays_by_district[row.cve_delegacion]
        assert row.movement_rows == len(delays)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in delays
            assert sum(delay <= value for delay in delays) >= (quantile - 0.01) * len(
                delays
            )
            assert sum(delay < value for delay in delays) <= (quantile + 0.01) * len(
                delays
            )


def test_sample_has_up_to_twenty_deduplicated_records_per_district(spark, data_dir):
    population = set(
        zip(
            *run_duckdb_query(data_dir, landing_sql.REVIEW_POPULATION)
            .to_pydict()
            .values()
        )
    )
    sample = collect_sorted_rows(landing.office_review_sample(spark, data_dir))
    assert len(set(sample) & population) == len(sample)
    assert Counter(row[2] for row in sample) == {
        row[2]: min(row[4], 20) for row in population
    }


def test_sample_has_no_positional_bias_within_district(spark, sample_dir):
    district_counts, in_first_half = Counter(), {}
    for row in run_duckdb_query(sample_dir, landing_sql.REVIEW_POPULATION).to_pylist():
        district_counts[row["cve_delegacion"]] += 1
        position = district_counts[row["cve_delegacion"]]
        in_first_half[row["file_id"], row["line_no"]] = (
            position <= row["stratum_size"] / 2
        )
    sample = (
        landing.office_review_sample(spark, sample_dir)
        .where("stratum_size > 100")
        .collect()
    )
    assert len(sample) >= 200
    assert 0.42 < sum(in_first_half[row[:2]] for row in sample) / len(sample) < 0.58


def test_sample_depends_on_seed_not_row_order(spark, sample_dir):
    tables = Landing.read(spark, sample_dir)
    reordered = Landing(
        tables.files, tables.lines.repartition(5).sortWithinPartitions(F.rand(1))
    )
    baseline_sample = collect_sorted_rows(review_sample(tables, seed=1))
    assert collect_sorted_rows(review_sample(reordered, seed=1)) == baseline_sample
    assert collect_sorted_rows(review_sample(tables, seed=2)) != baseline_sample
