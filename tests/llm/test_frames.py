"""Tests for the DataFrame utilities shared by the operators."""

import pytest
from pyspark.sql import functions as F

from arrearflow.llm import frames
from arrearflow.llm.frames import join_results, bounded_sample, split_by_key_bitmap
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "bitmap_words", [1, 4, 2**20], ids=["none", "crowded", "roomy"]
)
def test_join_results_is_independent_of_bitmap_size(spark, monkeypatch, bitmap_words):
    monkeypatch.setattr(frames, "_BITMAP_WORDS", bitmap_words)
    results = spark.range(0, 500, 5).selectExpr("id AS key", "-id AS value")
    joined_df, result_column = join_results(spark.range(500), results, F.col("id"))
    expected = [(key, None if key % 5 else -key) for key in range(500)]
    assert collect_sorted_rows(joined_df, "id", f"{result_column}.value") == expected


def test_bitmap_filter_has_low_false_positive_rate(spark):
    candidate_df, unmatched_df = split_by_key_bitmap(
        spark.range(10_000), spark.range(100).toDF("key"), F.col("id")
    )
    assert (candidate_df.count(), unmatched_df.count()) == (100, 9900)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(bounded_sample(spark.range(0, 9000, 1, n), 300, "id"))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 300
