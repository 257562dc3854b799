"""Utilities for creating, renaming, summarising and profiling DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.functions.text import trim_to_null

# Maps the type names allowed in a table declaration (case-insensitive) to Spark types.
DECLARED_TYPES = {
    "varchar": "string",
    "varchar2": "string",
    "int": "int",
    "double": "double",
    "dob": "double",
    "bool": "boolean",
}


def create_empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame from a column-to-type mapping. All columns are nullable."""
    for name, type_name in columns.items():
        if type_name.lower() not in DECLARED_TYPES:
            raise ValueError(
                f"column {name!r} has the unknown type {type_name!r}; "
                f"known types are {', '.join(DECLARED_TYPES)}"
            )
    return spark.range(0).select(
        *[
            F.lit(None).cast(DECLARED_TYPES[type_name.lower()]).alias(name)
            for name, type_name in columns.items()
        ]
    )


def union_by_position(base_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union `other_dfs` onto `base_df` by position, using its column names and types."""
    cast_columns = [
        _quoted_column(field.name).cast(field.dataType) for field in base_df.schema
    ]
    aligned_dfs = [
        rename_columns(df, base_df.columns).select(*cast_columns) for df in other_dfs
    ]
    return reduce(DataFrame.union, aligned_dfs, base_df)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position in one step, so names can be swapped safely."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def as_published_text(df: DataFrame) -> DataFrame:
    """Convert all columns to the published format: trimmed strings, with empty values as null."""
    return df.select(
        *[
            trim_to_null(_quoted_column(name).cast("string")).alias(name)
            for name in df.columns
        ]
    )


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count and column metadata, using a single query."""
    summary_dfs = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(sum(dtype == "string" for _, dtype in df.dtypes)).alias(
                "text_columns"
            ),
            F.lit(",".join(df.columns).lower()).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, range, max length and mode.

    Values are compared as strings. All columns are profiled in a single scan, and only each
    task's distinct values are shuffled.
    """
    string_values = F.array(
        *[_quoted_column(name).cast("string") for name in df.columns]
    )
    value_counts_df = (
        df.select(F.posexplode(string_values).alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("occurrences"))
    )
    # Add a zero-count placeholder row per column so that empty input still produces a profile.
    placeholders_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    value = F.col("value")
    occurrences = F.col("occurrences")
    frequency_sort_key = F.struct((-occurrences).alias("negated_rows"), value)
    return (
        value_counts_df.union(placeholders_df)
        .groupBy("position")
        .agg(
            F.sum(F.when(value.isNull(), occurrences)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.when(value.isNotNull(), frequency_sort_key)).alias("top"),
        )
        .select(
            F.lit(df.columns)[F.col("position")].alias("column_name"),
            "null_rows",
            "distinct_values",
            "min_value",
            "max_value",
            "max_length",
            F.col("top.value").alias("top_value"),
            F.coalesce(-F.col("top.negated_rows"), F.lit(0)).alias("top_rows"),
        )
    )


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, safe for names containing dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")
