"""Reports on file deliveries: routing, timeliness, duplicate files and redelivery diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import cutoff_start
from arrearflow.functions.file_names import (
    cutoff_columns,
    cutoff_piece,
    is_record_file,
    route,
)
from arrearflow.functions.text import slug
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.operators.ordered import with_group_row_number, with_previous
from arrearflow.operators.ranking import keep_first
from arrearflow.operators.records import split_key
from arrearflow.session import checkpoint
from arrearflow.sources.landing import ARRIVAL_ORDER, Landing, line_block


def plan_routes(files: DataFrame) -> DataFrame:
    """Return each file's route, delivery number per file name and, for record files, cut-off."""
    file_name = F.col("file_name")
    cutoff = cutoff_columns(cutoff_piece(file_name))
    cutoff_fields = {**cutoff, "cutoff_ok": cutoff_start(*cutoff.values()).isNotNull()}
    return with_group_row_number(
        files, ["file_name"], ARRIVAL_ORDER, "delivery_no"
    ).select(
        "file_id",
        "file_name",
        route(file_name).alias("route"),
        *[
            F.when(is_record_file(file_name), value).alias(name)
            for name, value in cutoff_fields.items()
        ],
        F.col("delivery_no").cast("int"),
    )


def slugify_file_names(files: DataFrame) -> DataFrame:
    """Return each file name with its slug (lowercase ASCII, no spaces)."""
    return files.select("file_id", "file_name", slug(F.col("file_name")).alias("slug"))


def summarise_timeliness(landing: Landing, due_days: int = 15) -> DataFrame:
    """Summarise record file delays, in days after month end, and late files per cut-off.

    Lateness is based on the first delivery of a file name; redeliveries count as corrections.
    File names with a malformed cut-off form one group with null delay metrics.
    """
    cutoff = cutoff_start(F.col("anio_corte"), F.col("mes_corte")).alias("cutoff")
    delay = F.datediff("arrived_at", F.last_day("cutoff"))
    return (
        landing.record_files()
        .select("file_name", "arrived_at", cutoff)
        .groupBy("cutoff", "file_name")
        .agg(
            F.count("*").alias("times"),
            F.min(delay).alias("first"),
            F.max(delay).alias("last"),
        )
        .groupBy("cutoff")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("first") > due_days).alias("late_files"),
            F.sum(F.col("times") - 1).alias("corrections"),
            F.avg("first").alias("mean_days"),
            F.max("last").alias("settled_after_days"),
        )
    )


def find_duplicate_files(landing: Landing) -> DataFrame:
    """Return record files that duplicate an earlier file line for line, with the original's ID.

    No file is collected into a single task. Checksums identify candidates without shuffling lines,
    and only files that share a checksum are compared, line by line, with the oldest of them. Files
    that differ from it may still duplicate each other, so they are rechecked in the next iteration.
    """
    checksums = landing.lines.groupBy("file_id").agg(
        F.count("*").alias("lines"), _checksum("line")
    )
    candidates = checkpoint(landing.record_files().join(checksums, "file_id"))
    duplicate_dfs = []
    while not duplicate_dfs or not candidates.isEmpty():
        compared = checkpoint(_compare_with_oldest(landing, candidates))
        duplicate_dfs.append(compared.where("is_copy"))
        candidates = compared.where(~F.col("is_copy"))
    same_name = F.col("file_name") == F.col("original_name")
    return reduce(DataFrame.union, duplicate_dfs).select(
        "file_id",
        "file_name",
        "original_file_id",
        "lines",
        same_name.alias("same_name"),
    )


def diff_redeliveries(landing: Landing) -> DataFrame:
    """Return the keys added, removed or changed between consecutive deliveries of a file name.

    A delivery is the new side of one comparison and the old side of the next. Its records are
    tagged with both, so one aggregation can keep the last record per key and compare the sides.
    """
    files = landing.record_files().select("file_name", *ARRIVAL_ORDER)
    delivery_pairs = with_previous(
        files, ["file_name"], ARRIVAL_ORDER, F.col("file_id"), "old_id"
    )
    paired_files = (
        delivery_pairs.where(F.col("old_id").isNotNull())
        .withColumnRenamed("file_id", "new_id")
        .withColumn("file_id", F.explode(F.array("old_id", "new_id")))
    )
    records = split_key(
        landing.restricted_to(checkpoint(paired_files)).records("old_id", "new_id")
    )

    def get_last_detail(id_column: str) -> Column:
        return F.max_by(
            "detail", F.when(F.col("file_id") == F.col(id_column), F.col("line_no"))
        )

    old = F.col("old_detail")
    new = F.col("new_detail")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        records.groupBy("new_id", "old_id", "record_key")
        .agg(
            get_last_detail("old_id").alias("old_detail"),
            get_last_detail("new_id").alias("new_detail"),
        )
        .where(~old.eqNullSafe(new))
        .select(
            F.col("new_id").alias("file_id"),
            F.col("old_id").alias("previous_file_id"),
            "record_key",
            change_type.alias("change"),
            old,
            new,
        )
    )


def _checksum(*columns: str) -> Column:
    return F.bit_xor(F.xxhash64(*columns)).alias("checksum")


def _compare_with_oldest(landing: Landing, files: DataFrame) -> DataFrame:
    """Compare each file with the oldest one that has the same `lines` and `checksum`.

    Return the newer files with an `is_copy` flag and a new, order-sensitive `checksum`.
    """
    group_keys = ["lines", "checksum"]
    line_keys = ["original_file_id", "place"]
    files = files.select(*group_keys, *ARRIVAL_ORDER, "file_name")
    oldest = checkpoint(
        keep_first(files, group_keys, ARRIVAL_ORDER, F.count("*").alias("files"))
    )
    originals = oldest.where(F.col("files") > 1).select(
        *group_keys,
        F.col("file_id").alias("original_file_id"),
        F.col("file_name").alias("original_name"),
    )
    group_sizes = KeyCounts(oldest, group_keys, "files")
    candidates = checkpoint(
        join_lookup(files, originals, group_keys, counts=group_sizes)
    )

    lines = landing.restricted_to(candidates).record_file_lines("original_file_id")
    numbered = checkpoint(
        with_group_row_number(lines, ["file_id"], ["line_no"], "place", line_block())
    )
    is_original = F.col("file_id") == F.col("original_file_id")
    expected = numbered.where(is_original).select(
        *line_keys, F.col("line").alias("expected")
    )
    line_matches = F.col("line") == F.col("expected")
    # Both sides read directly from a checkpoint, so Spark handles skewed join keys automatically.
    comparison_results = (
        numbered.where(~is_original)
        .join(expected, line_keys)
        .groupBy("file_id")
        .agg(_checksum("place", "line"), F.every(line_matches).alias("is_copy"))
    )
    return candidates.drop("checksum").join(comparison_results, "file_id")
