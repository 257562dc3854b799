"""Read deliveries stored as text files in a landing folder, named as defined in `stored_names`.

All files are included, even hidden ones. Subdirectories are not traversed.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearflow.file_system import list_file_pages, qualify_path
from arrearflow.functions.file_names import (
    ANY_FILE_PATTERN,
    RECORD_FILE_PATTERN,
    cutoff_columns,
)
from arrearflow.functions.lines import is_blank, extract_record
from arrearflow.layout import CUTOFF_COLUMNS
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.operators.ranking import top_per_group
from arrearflow.operators.records import keep_last_per_key
from arrearflow.session import checkpoint
from arrearflow.sources.direct_reads import HIDDEN_NAME_PATTERN, read_lines
from arrearflow.sources.landing import Landing
from arrearflow.sources.stored_names import StoredName

# Sort key for the lines of a delivery: file part, split within the part, row within the split.
POSITION_COLUMNS = ("part", "split", "row")

_SELECTED_ID = "_selected_id"


@dataclass(frozen=True)
class LandingFolder:
    """A snapshot of a landing folder; files that arrive after it is opened are not included.

    All files are read in one scan, large ones in parallel splits. Each line gets its file ID and
    name from the scan metadata, so no join is needed to identify its source. `listing` has one
    row per stored file: `stored_name`, `length`, `written_at`, `file_id` and `file_name`.
    """

    path: str
    tagged: bool
    listing: DataFrame
    scan: DataFrame
    has_hidden_files: bool

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, tagged: bool = False
    ) -> LandingFolder:
        """List a folder. Raise if it is missing or one tag prefixes two different file names."""
        page_dfs, has_hidden_files = [], False
        for page in list_file_pages(spark, path):
            page_dfs.append(spark.createDataFrame(page))
            is_hidden = pc.match_substring_regex(
                page["stored_name"], HIDDEN_NAME_PATTERN
            )
            has_hidden_files |= bool(pc.any(is_hidden).as_py())
        scan_df = spark.read.text(path)
        stored_name = StoredName.of_listing(tagged)
        listing_df = reduce(DataFrame.union, page_dfs).withColumns(
            {"file_id": stored_name.file_id(), "file_name": stored_name.file_name()}
        )
        folder = cls(
            qualify_path(spark, path),
            tagged,
            checkpoint(listing_df),
            scan_df,
            has_hidden_files,
        )
        if tagged:
            folder._require_one_name_per_id()
        return folder

    def skipping(self, file_ids: Collection[int]) -> LandingFolder:
        """Return a view that excludes the given deliveries, so their files are never opened."""
        return self._selecting(file_ids, False) if file_ids else self

    def only(self, file_ids: Collection[int]) -> LandingFolder:
        """Return a view that includes only the given deliveries."""
        return self._selecting(file_ids, True)

    def files(self) -> DataFrame:
        """Return one row per delivery, even if empty. `arrived_at` is its latest part's write time."""
        arrived_at = F.max("written_at").cast("timestamp_ntz").alias("arrived_at")
        return self.listing.groupBy("file_id", "file_name").agg(arrived_at)

    def lines(self, name_pattern: str = ANY_FILE_PATTERN) -> DataFrame:
        """Return the lines of files matching `name_pattern`, with `file_id` and `POSITION_COLUMNS`.

        Other files are not opened. Lines may contain invalid UTF-8.
        """
        lines_df = self.scan_of(name_pattern).select(
            *self._origin(), F.col("value").alias("line")
        )
        if not self.has_hidden_files:
            return lines_df
        hidden_df = self.listing_of(name_pattern).where(
            F.col("stored_name").rlike(HIDDEN_NAME_PATTERN)
        )
        position_defaults = dict.fromkeys(["part", "split"], F.lit(0))
        return lines_df.unionByName(
            read_lines(hidden_df, self.path).withColumns(position_defaults)
        )

    def records(self) -> DataFrame:
        """Return each `record` in the record files, with file ID, cut-off and `POSITION_COLUMNS`."""
        # An invalid UTF-8 byte must count as one character, or it would shift all later fields.
        line = F.make_valid_utf8("value").alias("line")
        stored_name = StoredName.of_scan(self.tagged)
        return (
            self.scan_of(RECORD_FILE_PATTERN)
            .where(~is_blank(F.col("value")))
            .select(*self._origin(), stored_name.cutoff_piece().alias("piece"), line)
            .withColumns(
                {
                    **cutoff_columns(F.col("piece")),
                    "record": extract_record(F.col("line")),
                }
            )
            .select("file_id", *CUTOFF_COLUMNS, *POSITION_COLUMNS, "record")
        )

    def numbered_records(self) -> DataFrame:
        """Return `records()` with a per-file `record_no` in place of the position columns."""
        return _with_line_numbers(self.records(), "record_no")

    def first_records(self, n: int) -> DataFrame:
        """Return the first `n` rows of `numbered_records()` per file, without shuffling the rest."""
        order_by = [F.col(col_name) for col_name in POSITION_COLUMNS]
        return top_per_group(
            self.records(), ["file_id"], order_by, n, "record_no"
        ).drop(*POSITION_COLUMNS)

    def kept_records(self) -> DataFrame:
        """Deduplicate records by file and key, keeping the last occurrence."""
        return keep_last_per_key(self.records(), POSITION_COLUMNS).drop(
            *POSITION_COLUMNS
        )

    def as_tables(self) -> Landing:
        """Convert the folder to landing tables."""
        lines_df = self.lines().withColumn("line", F.make_valid_utf8("line"))
        numbered_df = _with_line_numbers(lines_df, "line_no").select(
            "file_id", "line_no", "line"
        )
        return Landing(self.files(), numbered_df)

    def listing_of(self, name_pattern: str) -> DataFrame:
        """Filter the listing to files matching `name_pattern`."""
        return self.listing.where(
            StoredName.of_listing(self.tagged).matches(name_pattern)
        )

    def scan_of(self, name_pattern: str) -> DataFrame:
        """Filter the scan to files matching `name_pattern`. Spark prunes the rest before reading."""
        return self.scan.where(StoredName.of_scan(self.tagged).matches(name_pattern))

    def _selecting(self, file_ids: Collection[int], include: bool) -> LandingFolder:
        # Pass the IDs to the JVM as one SQL string; `isin` would make several Py4J calls per ID.
        id_literals = ", ".join(f"{file_id:d}L" for file_id in file_ids)
        is_listed = F.expr(
            f"{_SELECTED_ID} IN ({id_literals})" if id_literals else "false"
        )

        def filter_by_id(df: DataFrame, file_id: Column) -> DataFrame:
            with_id_df = df.withColumn(_SELECTED_ID, file_id)
            return with_id_df.where(is_listed if include else ~is_listed).select(
                *df.columns
            )

        scan_df = filter_by_id(self.scan, StoredName.of_scan(self.tagged).file_id())
        return replace(
            self, listing=filter_by_id(self.listing, F.col("file_id")), scan=scan_df
        )

    def _origin(self) -> list[Column]:
        """Build the `file_id` and `POSITION_COLUMNS` expressions for a scanned line."""
        stored_name = StoredName.of_scan(self.tagged)
        return [
            stored_name.file_id().alias("file_id"),
            stored_name.part().alias("part"),
            F.col("_metadata.file_block_start").alias("split"),
            # These IDs are consecutive within a split and stable across task retries.
            F.monotonically_increasing_id().alias("row"),
        ]

    def _require_one_name_per_id(self) -> None:
        name_aggs = F.min("file_name").alias("one"), F.max("file_name").alias("other")
        conflict = (
            self.listing.groupBy("file_id")
            .agg(*name_aggs)
            .where("one <> other")
            .first()
        )
        if conflict:
            raise ValueError(
                f"the tag {conflict.file_id} is on both {conflict.one} and {conflict.other}"
            )


def _with_line_numbers(lines_df: DataFrame, name: str) -> DataFrame:
    """Replace positions with 1-based line numbers per file, shuffling only one row per split."""
    # Checkpoint because splits depend on cluster size, so a rescan could give different positions.
    checkpointed_df = checkpoint(lines_df)
    split_keys = ["file_id", "part", "split"]
    cumulative_window = Window.partitionBy("file_id").orderBy("part", "split")
    offsets_df = checkpoint(
        checkpointed_df.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
        .withColumn("shift", F.sum("size").over(cumulative_window) - F.col("last_row"))
    )
    split_counts = KeyCounts(offsets_df, split_keys, "size")
    joined_df = join_lookup(
        checkpointed_df,
        offsets_df.select(*split_keys, "shift"),
        split_keys,
        counts=split_counts,
    )
    return joined_df.withColumn(name, F.col("row") + F.col("shift")).drop(
        *POSITION_COLUMNS, "shift"
    )
