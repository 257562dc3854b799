"""Tests for the generic operators: parity with built-in windows and joins, and key skew handling."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arrearflow.layout import FixedWidthLayout
from arrearflow.operators import ordered, tables
from arrearflow.operators.joins import fits_broadcast, join_lookup
from arrearflow.operators.ranking import (
    keep_first,
    keep_last,
    get_latest_rows,
    top_per_group,
)
from arrearflow.session import settings
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def grouped(spark):
    """Return a skewed DataFrame with a hot key, a null key, many small groups and some null values."""
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{position % 40}"]),
            position,
            rng.choice([None, *range(9)]),
        )
        for position in rng.sample(range(10_000), 600)
    ]
    return make_dataframe(spark, rows, "key string, at int, value bigint")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("own_blocks", [False, True])
def test_running_total_matches_window_sum(grouped, as_if_large, own_blocks):
    block = F.floor(F.col("at") / 300) if own_blocks else None
    result = ordered.with_running_total(
        grouped, ["key"], ["at"], F.col("value"), "total", block
    )
    window_expr = F.sum("value").over(Window.partitionBy("key").orderBy("at"))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        grouped.withColumn("total", window_expr)
    )


@pytest.mark.parametrize(
    ("operator", "function"),
    [(ordered.with_previous, F.lag), (ordered.with_next, F.lead)],
)
def test_previous_and_next_match_lag_and_lead(grouped, as_if_large, operator, function):
    result = operator(grouped, ["key"], ["at"], F.col("value"), "other")
    window_expr = function("value").over(Window.partitionBy("key").orderBy("at"))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        grouped.withColumn("other", window_expr)
    )


def test_global_row_number_has_no_gaps(grouped, as_if_large):
    numbered_rows = collect_sorted_rows(
        ordered.with_global_row_number(grouped, ["key", "at"], "number")
    )
    assert [row[-1] for row in numbered_rows] == list(range(1, 601))


def test_group_row_number_spreads_one_group_across_partitions(spark, as_if_large):
    df = spark.range(100_000).withColumn("key", F.lit("only"))
    numbered_df = ordered.with_group_row_number(
        df, ["key"], ["id"], "n", F.floor(F.col("id") / 500)
    )
    assert (
        largest_partition_share(numbered_df.where(F.col("n") == F.col("id") + 1)) < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    key = F.when(F.col("id") % 3 == 0, 2).when(F.col("id") % 3 == 1, F.col("id") % 100)
    df = spark.range(30_000).withColumn("key", key)
    lookup = spark.range(0, 100, 2).select(
        F.col("id").cast("int").alias("key"), F.lit("found")
    )
    assert collect_sorted_rows(
        join_lookup(df, lookup, "key", how)
    ) == collect_sorted_rows(df.join(lookup, "key", how))


@pytest.mark.parametrize("copies", [False, True])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, copies):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(400_000, numPartitions=64).withColumn("key", key)
    df = df.drop("id") if copies else df
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_lookup(df, df.groupBy("key").count(), "key")
        assert largest_partition_share(joined_df) < 0.15


def test_fits_broadcast_respects_threshold(spark):
    lookup = spark.range(100).withColumn("text", F.repeat(F.lit("x"), 1000))
    for threshold, expected in {
        "1MB": True,
        "50k": False,
        "200000b": True,
        "-1": False,
    }.items():
        with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
            assert fits_broadcast(lookup) == expected


def test_join_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), "id", "full")


def test_keep_last_matches_join_on_max_per_key(grouped):
    max_per_key_df = grouped.groupBy("key").agg(F.max("at").alias("at")).drop("key")
    expected_df = grouped.join(max_per_key_df, "at").select(*grouped.columns)
    assert collect_sorted_rows(
        keep_last(grouped, ["key"], ["at"])
    ) == collect_sorted_rows(expected_df)


def test_ties_are_broken_by_remaining_columns(spark):
    df = make_dataframe(
        spark, [(1, 5, "b"), (1, 5, None), (1, 5, "a")], "key int, at int, text string"
    )
    assert collect_sorted_rows(
        keep_last(df, ["key"], ["at"], F.count("*").alias("n"))
    ) == [(1, 5, "b", 3)]
    assert collect_sorted_rows(keep_first(df, ["key"], ["at"])) == [(1, 5, None)]


@pytest.mark.parametrize("n", [3, 1500])
def test_top_per_group(spark, n):
    df = spark.range(20_000).withColumn("key", F.col("id") % 2)
    top_df = top_per_group(df, ["key"], [F.desc("id")], n, "place")
    assert collect_sorted_rows(top_df, "id") == [
        (row_id,) for row_id in range(20_000 - 2 * n, 20_000)
    ]
    assert "Partial" in get_physical_plan(
        top_df
    ) or "SPARK_PARTITION_ID" in get_physical_plan(top_df)


@pytest.mark.parametrize(("n", "oldest"), [(2, 3), (9, 0), (0, 0), (None, 0)])
def test_get_latest_rows(spark, n, oldest):
    assert collect_sorted_rows(get_latest_rows(spark.range(5), n)) == [
        (row_id,) for row_id in range(oldest, 5)
    ]


def test_created_table_is_empty_and_union_casts_to_its_schema(spark):
    table = tables.create_empty_table(
        spark, {"a.b": "VARCHAR2", "n": "Int", "x": "dob", "ok": "bool"}
    )
    assert table.dtypes == [
        ("a.b", "string"),
        ("n", "int"),
        ("x", "double"),
        ("ok", "boolean"),
    ]
    assert table.isEmpty()
    df = make_dataframe(
        spark, [(7, 1, 2, None)], "ok int, x bigint, n int, other boolean"
    )
    assert (
        collect_sorted_rows(tables.union_by_position(table, df, df))
        == [("7", 1, 2.0, None)] * 2
    )


def test_create_empty_table_rejects_unknown_type(spark):
    with pytest.raises(ValueError, match="column 'day' has the unknown type 'date'"):
        tables.create_empty_table(spark, {"day": "date"})


def test_rename_columns_allows_swaps_and_rejects_count_mismatch(spark):
    df = make_dataframe(spark, [(1, 2)], "a int, b int")
    assert tables.rename_columns(df, ["b", "a"]).first().asDict() == {"b": 1, "a": 2}
    with pytest.raises(ValueError, match="1 names given for 2 columns"):
        tables.rename_columns(df, ["a"])


@pytest.mark.parametrize(
    ("key", "detail"), [({}, {"a": 1}), ({"a": 1}, {"a": 2}), ({"a": 0}, {})]
)
def test_invalid_layout_is_rejected(key, detail):
    with pytest.raises(ValueError, match="field"):
        FixedWidthLayout(key, detail)
