"""Streaming sink that upserts micro-batches into a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrearflow.session import settings
from arrearflow.sinks.tables import (
    append_by_name,
    ensure_table,
    get_partition_column,
    swap_contents,
)

BATCH_ID = "batch_id"
_SENTINEL_BATCH_ID = -1

# State never expires, so keep it on disk, not on the executor heap. Session config overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that exposes the latest row for each key.

    Each micro-batch appends its changed rows to `<name>_changes`, and `name` is a view that selects
    the latest version per key. Upsert cost therefore scales with batch size, not table size.
    Replaying a batch after a restart is idempotent, because it appends the same versions again.

    `checkpoint_folder` stores the stream's offsets and state, and must stay paired with the table.
    Without an `interval`, the query processes available data and stops; with one, such as
    `5 minutes`, it keeps running. Compaction runs every `compact_every` batches; 0 disables it.
    """

    name: str
    checkpoint_folder: str
    interval: str | None = None
    compact_every: int = 100

    @property
    def changes_table(self) -> str:
        return f"{self.name}_changes"

    def start(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        version_col: str = BATCH_ID,
        transform_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        partition_by: str | None = None,
    ) -> StreamingQuery:
        """Start or resume a query that upserts the result of `transform_batch` for each batch.

        The row with the highest `version_col` is current for each key. `partition_by`, if set,
        must be one of `keys` and lets each partition be read and compacted independently.
        """
        spark = stream.sparkSession
        template_df = transform_batch(spark.createDataFrame([], stream.schema))
        ensure_table(
            _with_batch_id(template_df, _SENTINEL_BATCH_ID),
            self.changes_table,
            partition_by,
        )
        self._create_view(template_df, keys, version_col)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch, batch_id: self.upsert(transform_batch(batch), batch_id)
            )
            .trigger(**trigger)
        )
        conf = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        with settings(spark, conf):
            return writer.start(checkpointLocation=self.checkpoint_folder)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert rows for new keys and supersede the rows of existing keys."""
        if partition_col := get_partition_column(
            changes.sparkSession, self.changes_table
        ):
            changes = changes.hint("rebalance", partition_col)
        append_by_name(_with_batch_id(changes, batch_id), self.changes_table)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(changes.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row per key, refreshing the table to include all writes so far."""
        spark.catalog.refreshTable(self.changes_table)
        return spark.table(self.name)

    def compact(self, spark: SparkSession) -> None:
        """Drop superseded versions to speed up reads. Must not run concurrently with a write.

        Partitions that have not changed since their last compaction are skipped.
        """
        current = self.read(spark)
        if partition_col := get_partition_column(spark, self.changes_table):
            changes = spark.table(self.changes_table).where(
                F.col(BATCH_ID) > _SENTINEL_BATCH_ID
            )
            partitions = [
                value for (value,) in changes.select(partition_col).distinct().collect()
            ]
            current = current.where(F.col(partition_col).isin(partitions))
        swap_contents(_with_batch_id(current, _SENTINEL_BATCH_ID), self.changes_table)

    def _create_view(
        self, template_df: DataFrame, keys: Sequence[str], version_col: str
    ) -> None:
        columns = ", ".join(f"`{name}`" for name in template_df.columns)
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {version_col} DESC"
        template_df.sparkSession.sql(f"""CREATE VIEW IF NOT EXISTS {self.name} AS
                SELECT {columns}
                FROM (SELECT *, row_number() OVER ({window_spec}) AS _age FROM {self.changes_table})
                WHERE _age = 1""")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
