"""Reports for auditing keep-last deduplication of the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.lines import is_blank, extract_record
from arrearflow.layout import MOVEMENT_LAYOUT
from arrearflow.operators.joins import KeyCounts, fits_broadcast, join_lookup
from arrearflow.operators.ranking import keep_last, top_per_group
from arrearflow.session import checkpoint
from arrearflow.sources.landing import Landing

_FILE_AND_KEY = ["file_id", "record_key"]


def reconcile_line_counts(landing: Landing) -> DataFrame:
    """Count the lines in each record file that are blank, superseded, kept, too short or too long."""
    line, width = F.col("line"), F.length("record")
    has_key = F.col("record_key").isNotNull()
    # Blank lines have a null record, so they form one null-key group per file.
    per_key = (
        landing.lines.select(
            "file_id", F.when(~is_blank(line), extract_record(line)).alias("record")
        )
        .groupBy("file_id", MOVEMENT_LAYOUT.key().alias("record_key"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(width < MOVEMENT_LAYOUT.width).alias("short_records"),
            F.count_if(width > MOVEMENT_LAYOUT.width).alias("long_records"),
        )
    )
    version_count = F.when(has_key, F.col("lines"))
    per_file = per_key.groupBy("file_id").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(~has_key, F.col("lines"))).alias("blank_lines"),
        F.sum(version_count).alias("records"),
        F.sum("short_records").alias("short_records"),
        F.sum("long_records").alias("long_records"),
        F.count(version_count).alias("kept"),
        F.sum(version_count - 1).alias("superseded"),
        F.max(version_count).alias("max_versions"),
    )
    files = landing.record_files().select("file_id", "file_name")
    return files.join(per_file, "file_id", "left").fillna(0)


def superseded(landing: Landing) -> DataFrame:
    """Return each record dropped by deduplication, with the record kept for its file and key."""
    records = landing.records().select(
        "file_id",
        "line_no",
        MOVEMENT_LAYOUT.key().alias("record_key"),
        MOVEMENT_LAYOUT.content().alias("record"),
    )
    latest = keep_last(
        records, _FILE_AND_KEY, ["line_no"], F.count("*").alias("versions")
    )
    renames = {"line_no": "kept_line_no", "record": "kept_record"}
    replacements = checkpoint(
        latest.where(F.col("versions") > 1).withColumnsRenamed(renames)
    )
    version_counts = KeyCounts(replacements, _FILE_AND_KEY, "versions")
    output_fields = ("usuario", "hora_captura")
    return (
        join_lookup(records, replacements, _FILE_AND_KEY, counts=version_counts)
        .where(F.col("line_no") < F.col("kept_line_no"))
        .select(
            "file_id",
            "line_no",
            "kept_line_no",
            *[MOVEMENT_LAYOUT.value(name).alias(name) for name in output_fields],
            *[
                MOVEMENT_LAYOUT.value(name, "kept_record").alias(f"kept_{name}")
                for name in output_fields
            ],
            (F.col("record") == F.col("kept_record")).alias("identical"),
        )
    )


def find_padding_collisions(landing: Landing) -> DataFrame:
    """Find keys in a file that differ only in padding: they survive deduplication, then collide."""
    per_raw_key = (
        landing.records()
        .groupBy("file_id", MOVEMENT_LAYOUT.key().alias("record_key"))
        .agg(F.count("*").alias("records"), F.max("line_no").alias("last_line_no"))
    )
    parsed_key = [
        MOVEMENT_LAYOUT.value(name, "record_key").alias(name)
        for name in MOVEMENT_LAYOUT.key_names
    ]
    return (
        per_raw_key.select("file_id", *parsed_key, "records", "last_line_no")
        .groupBy("file_id", *MOVEMENT_LAYOUT.key_names)
        .agg(
            F.count("*").alias("raw_keys"),
            F.sum("records").alias("records"),
            F.max("last_line_no").alias("last_line_no"),
        )
        .where(F.col("raw_keys") > 1)
    )


def review_sample(
    landing: Landing, rows_per_district: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of deduplicated records, stratified by district, for manual review.

    Records are ranked by a hash of the seed, file ID and record key, so the sample does not depend
    on row order. Only keys are shuffled; the sampled lines are joined back afterwards.
    """
    deduplicated = (
        landing.records()
        .groupBy("file_id", MOVEMENT_LAYOUT.key().alias("record_key"))
        .agg(F.max("line_no").alias("line_no"))
        .select(
            "file_id",
            "line_no",
            MOVEMENT_LAYOUT.value("cve_delegacion", "record_key").alias(
                "cve_delegacion"
            ),
            F.xxhash64(F.lit(seed), *_FILE_AND_KEY).alias("lot"),
        )
    )
    deduplicated = checkpoint(deduplicated)
    line_keys = ["file_id", "line_no"]
    stratum_sizes = (
        deduplicated.groupBy("cve_delegacion").count().toDF("stratum", "stratum_size")
    )
    order_by = [F.col(name) for name in ("lot", *line_keys)]
    sample = checkpoint(
        top_per_group(
            deduplicated, ["cve_delegacion"], order_by, rows_per_district, "draw"
        )
        .join(stratum_sizes, F.col("cve_delegacion").eqNullSafe(F.col("stratum")))
        .select(*line_keys, "cve_delegacion", "stratum_size")
    )
    sampled_lines = landing.lines.join(
        F.broadcast(sample) if fits_broadcast(sample) else sample, line_keys
    )
    return sampled_lines.select(*line_keys, "cve_delegacion", "line", "stratum_size")
