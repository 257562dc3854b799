"""Stratified sharding that preserves the corpus's source distribution in every shard.

The rows of each source are put in seeded random order and given evenly spaced ranks from 0 to 1.
Sorting by this fractional rank interleaves the sources proportionally, so any contiguous range
has the same source distribution, whether it is a whole shard or a range of slots within one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.llm.frames import KEY_TYPE, scratch_tables, deterministic_uniform
from arrearflow.operators.joins import KeyCounts, join_lookup
from arrearflow.operators.ordered import with_group_row_number, with_global_row_number
from arrearflow.session import checkpoint


def assign_shards(
    docs: DataFrame, n_shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, numbered consecutively from 0.

    Shard row counts differ by at most one. Only keys are sorted, using range partitioning, so a
    source of any size is spread over many tasks; the full rows are shuffled only once.

    Null is treated as a separate stratum. Null ids, null texts and duplicate rows each get a slot
    like any other row, and rank ties are broken by the seed. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.struct("doc_id", _row_hash(docs)).cast(KEY_TYPE).alias("key")
    with scratch_tables(docs.sparkSession, "shards") as materialize:
        keys = materialize(
            docs.select(
                key,
                F.xxhash64(F.lit(seed), stratum).alias("stratum"),
                F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
            )
        )
        assignments = checkpoint(
            _split_into_shards(_interleave_keys(keys), keys.count(), n_shards)
        )
    # Deduplicate before the shuffle; the join restores duplicates as one row per assigned slot.
    deduplicated = docs.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    assigned = deduplicated.join(assignments, "key")
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _interleave_keys(keys: DataFrame) -> DataFrame:
    """Assign each `key` a 1-based row `number`, ordered by fractional rank."""
    sizes = checkpoint(keys.groupBy("stratum").agg(F.count("*").alias("size")))
    ranked = with_group_row_number(keys, ["stratum"], ["draw", "key"], "rank")
    with_sizes = join_lookup(
        ranked, sizes, "stratum", counts=KeyCounts(sizes, ["stratum"], "size")
    )
    # Give each source its own offset; otherwise very small sources would cluster in the middle.
    fraction = (F.col("rank") - 1 + deterministic_uniform("stratum")) / F.col("size")
    fractional_ranks = checkpoint(
        with_sizes.select(fraction.alias("fraction"), "draw", "key")
    )
    return with_global_row_number(fractional_ranks, fractional_ranks.columns, "number")


def _split_into_shards(interleaved: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    def int_div(dividend: Column, divisor: int) -> Column:
        return F.call_function("div", dividend, F.lit(max(divisor, 1)).cast("bigint"))

    position = F.col("number") - 1
    shard = int_div(position * n_shards, n_rows)
    slot = position - int_div(shard * n_rows + n_shards - 1, n_shards)
    return interleaved.select(
        "key", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns, casting them to strings first because not every type is hashable."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    return F.xxhash64(*(F.xxhash64(column.cast("string")) for column in columns))
