"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within and across micro-batches.

    Spark's streaming deduplication shuffles all copies of a row to the same task. To limit skew,
    each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
