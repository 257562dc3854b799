"""Tests for table write semantics, regardless of the session overwrite mode or prior writes."""

import pytest

from arrearflow.session import settings
from arrearflow.sinks import tables
from tests.support import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(spark, workspace, session_mode):
    table = workspace.final("t")

    def make_df(value, partitions):
        return make_dataframe(
            spark, [(value, part) for part in partitions], "n int, part string"
        )

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}):
        tables.overwrite_table(make_df(1, "abc"), table, "part")
        assert spark.table(table).count() == 3
        tables.swap_contents(make_df(2, "b"), table)
        assert collect_sorted_rows(spark.table(table)) == [(1, "a"), (1, "c"), (2, "b")]
        tables.swap_contents(make_df(2, ""), table, partitions=["a"])
        assert collect_sorted_rows(spark.table(table)) == [(1, "c"), (2, "b")]
        tables.overwrite_table(make_df(3, "d"), table, "part")
        assert collect_sorted_rows(spark.table(table)) == [(3, "d")]


@pytest.mark.parametrize("new_type", ["bigint", "string"])
def test_overwrite_table_rejects_self_overwrite(spark, workspace, new_type):
    table = workspace.final_copy(spark.range(3), "t")
    with pytest.raises(Exception, match="UNSUPPORTED_OVERWRITE"):
        tables.overwrite_table(
            spark.table(table).selectExpr(f"CAST(id AS {new_type})"), table
        )
    assert spark.table(table).count() == 3


@pytest.mark.parametrize("new_type", ["bigint", "string"])
def test_replace_table_preserves_data_until_write_succeeds(spark, workspace, new_type):
    table = workspace.final_copy(spark.range(3), "t")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        tables.replace_table(
            spark.range(2).selectExpr(f"CAST(1 / id AS {new_type}) AS id"), table
        )
    spark.catalog.refreshTable(table)
    tables.replace_table(
        spark.table(table).selectExpr(f"CAST(id + 5 AS {new_type}) AS id"), table
    )
    assert spark.table(table).dtypes == [("id", new_type)]
    assert [int(value) for (value,) in collect_sorted_rows(spark.table(table))] == [
        5,
        6,
        7,
    ]
