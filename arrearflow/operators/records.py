"""Deduplicate record files, keeping the last record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearflow.layout import MOVEMENT_LAYOUT, FixedWidthLayout
from arrearflow.operators.key_filters import KeyFilter
from arrearflow.operators.ranking import keep_last


def split_key(
    records: DataFrame, layout: FixedWidthLayout = MOVEMENT_LAYOUT
) -> DataFrame:
    """Replace `record` with untrimmed `record_key` and `detail` columns."""
    split_columns = {"record_key": layout.key(), "detail": layout.detail()}
    return records.withColumns(split_columns).drop("record")


def build_duplicate_key_filter(
    records: DataFrame, layout: FixedWidthLayout = MOVEMENT_LAYOUT
) -> KeyFilter:
    """Eagerly build a Bloom filter of the keys that are duplicated within a file."""
    return KeyFilter.of_repeated(records, ["file_id", layout.key()]).computed()


def keep_last_per_key(
    records: DataFrame,
    order_by: Sequence[str] = ("line_no",),
    layout: FixedWidthLayout = MOVEMENT_LAYOUT,
    repeated: KeyFilter | None = None,
) -> DataFrame:
    """Keep the last record per file and key, since senders correct a record by repeating its key.

    Keys are compared with their padding. Fields are parsed only afterwards, so the single shuffle
    moves two strings per record and no data past the last field. If `repeated` is given (see
    `build_duplicate_key_filter`), only possible duplicates are shuffled, at the cost of a second scan.
    """
    if repeated:
        possible_duplicates, unique_records = repeated.split(records)
        truncated_records = unique_records.withColumn("record", layout.content())
        return keep_last_per_key(possible_duplicates, order_by, layout).unionByName(
            truncated_records
        )
    deduplicated = keep_last(
        split_key(records, layout), ["file_id", "record_key"], order_by
    )
    return deduplicated.withColumn("record", F.concat("record_key", "detail")).select(
        *records.columns
    )
