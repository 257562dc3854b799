"""Read delimited text without type inference, preserving every value as its original string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.functions.lines import is_blank, parse_delimited_line
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.session import checkpoint
from arrearflow.sources.stored_names import StoredName

PIPE = "|"


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    header: bool = False,
    columns: Sequence[str] | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read delimited files as string columns, skipping blank lines. Fails if `path` is missing.

    If `columns` is given, fields are mapped by position regardless of the header: missing fields
    become null and extra ones are dropped. Otherwise, columns are inferred from the first line.
    Each line is one row. `options` are Spark file source options, such as `pathGlobFilter`.
    """
    if columns is None:
        columns = (
            spark.read.options(sep=delimiter, header=header, **options)
            .csv(path)
            .columns
        )
    lines = _filter_data_lines(spark.read.options(**options).text(path), header)
    return _parse_lines(lines, columns, delimiter)


def read_extracts(
    spark: SparkSession,
    landing_folder: str,
    columns: Sequence[str],
    delimiter: str = ",",
    header: bool = False,
    tagged: bool = False,
) -> DataFrame:
    """Read the `.csv` extracts in a landing folder, adding the source `file_id` to each row."""
    scan = spark.read.text(landing_folder, pathGlobFilter="*.csv")
    lines = _filter_data_lines(
        scan, header, StoredName.of_scan(tagged).file_id().alias("file_id")
    )
    return _parse_lines(lines, columns, delimiter, "file_id")


def staged_rows(staged_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the data rows of staging files stored as a table (stage_id, line_no, line).

    The first non-blank line of each file is its header. Fields map to `columns` by position.
    """
    lines = staged_lines.where(~is_blank(F.col("line")))
    return _parse_lines(_skip_headers(lines, "stage_id", "line_no"), columns, PIPE)


def _filter_data_lines(
    scan: DataFrame, header: bool, *source_cols: Column
) -> DataFrame:
    """Drop blank and header lines. The CSV reader would also drop control-character-only lines."""
    non_blank = scan.where(~is_blank(F.col("value")))
    line = F.col("value").alias("line")
    if not header:
        return non_blank.select(*source_cols, line)
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    file_key = F.xxhash64("_metadata.file_path").alias("file")
    # Checkpoint because splits depend on cluster size, so a rescan could change the positions.
    lines = checkpoint(
        non_blank.select(*source_cols, line, file_key, position.alias("position"))
    )
    return _skip_headers(lines, "file", "position")


def _skip_headers(lines: DataFrame, file_key: str, position: str) -> DataFrame:
    stats = checkpoint(
        lines.groupBy(file_key).agg(
            F.min(position).alias("header_at"), F.count("*").alias("lines")
        )
    )
    joined = join_lookup(
        lines, stats, file_key, counts=KeyCounts(stats, [file_key], "lines")
    )
    return joined.where(F.col(position) > F.col("header_at"))


def _parse_lines(
    df: DataFrame, columns: Sequence[str], delimiter: str, *id_cols: str
) -> DataFrame:
    row = parse_delimited_line(F.col("line"), columns, delimiter).alias("row")
    return df.select(*id_cols, row).select(*id_cols, "row.*")
