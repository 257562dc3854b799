"""Validate landed records and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import (
    capture_date,
    is_clock_time,
    movement_date,
    period_start,
)
from arrearflow.functions.text import is_digits
from arrearflow.layout import MOVEMENT_LAYOUT, OWNER_OFFICE
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.session import checkpoint
from arrearflow.sinks.tables import overwrite_table
from arrearflow.sources.landing import Landing


def validate_records(landing: Landing, offices: DataFrame) -> DataFrame:
    """Return each record's line with `reasons`: comma-separated failed checks, empty if valid."""
    field = MOVEMENT_LAYOUT.field
    office_code = F.concat(*map(field, OWNER_OFFICE)).alias("office_code")
    records = landing.records().select("*", office_code)
    # Raw lines are enough to estimate skew by office, and avoid a join to the file metadata.
    raw_office_codes = landing.lines.withColumnRenamed("line", "record").select(
        office_code
    )
    key_counts = KeyCounts.estimate(raw_office_codes, ["office_code"])
    office_lookup = offices.select("office_code", F.lit(True).alias("is_listed"))
    checks = {
        "length": F.length("record") == MOVEMENT_LAYOUT.width,
        "employer": MOVEMENT_LAYOUT.value("cve_patron").isNotNull(),
        "credit": is_digits(MOVEMENT_LAYOUT.value("credito")),
        "period": period_start(field("periodo")).isNotNull(),
        "movement_date": movement_date(field("fec_movto")).isNotNull(),
        "capture_date": capture_date(field("fec_captura")).isNotNull(),
        "capture_time": is_clock_time(field("hora_captura")),
        "office": F.col("is_listed"),
    }
    failures = [
        F.when(passed, None).otherwise(reason) for reason, passed in checks.items()
    ]
    return join_lookup(
        records, office_lookup, "office_code", "left", key_counts
    ).select("file_id", "line_no", "line", F.concat_ws(",", *failures).alias("reasons"))


def quarantine_records(
    landing: Landing, offices: DataFrame, accepted_table: str, quarantine_table: str
) -> None:
    """Overwrite `accepted_table` with the valid records and `quarantine_table` with the rest.

    Each record is validated once. The accepted table has the same schema as landing lines, so any
    load can use it as input.
    """
    validated = checkpoint(validate_records(landing, offices))
    is_valid = F.col("reasons") == ""
    overwrite_table(validated.where(~is_valid), quarantine_table)
    overwrite_table(validated.where(is_valid).drop("reasons"), accepted_table)
