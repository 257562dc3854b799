"""Read deliveries stored in two landing tables: one with a row per file, one with a row per line."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.functions.evaluation import with_pushdown_barrier
from arrearflow.functions.file_names import (
    cutoff_columns,
    cutoff_piece,
    is_control_file,
    is_record_file,
)
from arrearflow.functions.lines import is_blank, extract_record
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.operators.ordered import with_group_row_number
from arrearflow.operators.ranking import top_per_group
from arrearflow.operators.records import keep_last_per_key, build_duplicate_key_filter
from arrearflow.sources.tables import read_table, stream_table

# Sort key that orders deliveries from oldest to newest.
ARRIVAL_ORDER = ("arrived_at", "file_id")

LINES_PER_BLOCK = 250_000


@dataclass(frozen=True)
class Landing:
    """`files` (file_id, file_name, arrived_at) and their `lines` (file_id, line_no, line).

    Lines of a file that `files` does not list are left out of every result. Methods that take
    `file_columns` copy those columns of `record_files()` onto each row.
    """

    files: DataFrame
    lines: DataFrame
    lines_per_file: KeyCounts | None = None
    list_files: Callable[[], DataFrame] | None = None

    def __post_init__(self) -> None:
        # Estimate skew at most once, reading only `file_id`, and reuse it for all file subsets.
        if self.lines_per_file is None and not self.lines.isStreaming:
            object.__setattr__(
                self, "lines_per_file", KeyCounts.estimate(self.lines, ["file_id"])
            )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Landing:
        """Read the landing tables from `data_dir`."""
        files = read_table(spark, data_dir, "landing_files")
        return cls(files, read_table(spark, data_dir, "landing_lines"))

    @classmethod
    def stream(cls, spark: SparkSession, data_dir: str) -> Landing:
        """Read the landing tables from `data_dir`, with `lines` as a streaming DataFrame.

        `files` is a snapshot. Files added later are visible only through `of_batch`.
        """
        list_files = partial(read_table, spark, data_dir, "landing_files")
        lines = stream_table(spark, data_dir, "landing_lines")
        return cls(list_files(), lines, list_files=list_files)

    def of_batch(self, lines: DataFrame) -> Landing:
        """Return a `Landing` for one micro-batch of lines, using the current file listing."""
        return Landing(self.list_files() if self.list_files else self.files, lines)

    def restricted_to(self, files: DataFrame) -> Landing:
        """Return a copy restricted to the given subset of files."""
        return replace(self, files=files, list_files=None)

    def record_files(self) -> DataFrame:
        """Return the record files, with cut-off columns parsed from their names."""
        name = F.col("file_name")
        cutoff = cutoff_columns(cutoff_piece(name))
        return self.files.where(is_record_file(name)).withColumns(cutoff)

    def control_files(self) -> DataFrame:
        """Return the control files, which declare expected record counts."""
        return self.files.where(is_control_file(F.col("file_name")))

    def record_file_lines(self, *file_columns: str) -> DataFrame:
        """Return all lines of the record files, including blank lines."""
        files = self.record_files().select("file_id", *file_columns)
        return join_lookup(self.lines, files, "file_id", counts=self.lines_per_file)

    def records(self, *file_columns: str) -> DataFrame:
        """Return the non-blank lines of the record files, with the extracted `record` column."""
        lines = self.record_file_lines(*file_columns).where(~is_blank(F.col("line")))
        return lines.withColumn(
            "record", with_pushdown_barrier(extract_record(F.col("line")))
        )

    def kept_records(self, *file_columns: str, sifted: bool = False) -> DataFrame:
        """Deduplicate records, keeping the last `record` and its `line_no` per file and key.

        If `sifted`, only candidate duplicate keys are shuffled, at the cost of three scans.
        """
        duplicate_filter = (
            build_duplicate_key_filter(self.records()) if sifted else None
        )
        return keep_last_per_key(
            self.records(*file_columns).drop("line"), repeated=duplicate_filter
        )

    def numbered_records(self) -> DataFrame:
        """Return each `record` with `record_no`, its sequence number within the file."""
        records = self.records().drop("line")
        return with_group_row_number(
            records, ["file_id"], ["line_no"], "record_no", line_block()
        )

    def first_records(self, n: int) -> DataFrame:
        """Return the first `n` numbered records of each file without shuffling the rest."""
        non_blank = self.lines.where(~is_blank(F.col("line")))
        first_lines = top_per_group(
            non_blank, ["file_id"], [F.col("line_no")], n, "record_no"
        )
        record_lines = first_lines.join(self.record_files(), "file_id", "left_semi")
        return record_lines.withColumn("record", extract_record(F.col("line"))).drop(
            "line"
        )


def line_block() -> Column:
    """Bucket `line_no` into blocks small enough for one task to sort, regardless of file size."""
    return F.floor(F.col("line_no") / LINES_PER_BLOCK)
