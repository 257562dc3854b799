"""Lookup joins that handle both large lookup tables and skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from arrearflow.session import checkpoint, settings

_KEY_HASH = "_key_hash"
_ROWS = "_rows"
_SALT = "_salt"
_SALTS = "_salts"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Fraction of rows sampled to detect hot keys. The estimate only affects how work is
# distributed, never the join result.
_SAMPLE_FRACTION = 0.01

# Per-row overhead in a broadcast hash table, excluding the values.
_BYTES_PER_ROW = 32

# A stream cannot be sampled before it runs, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 32


@dataclass(frozen=True)
class KeyCounts:
    """Row distribution over `keys`: `table` has one row per key, with its row count in `column`.

    Evaluated lazily when a join needs a shuffle, then reused across joins.
    """

    table: DataFrame
    keys: Sequence[str]
    column: str

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> KeyCounts:
        """Count the keys in a sample. This still requires a scan of the key columns of `df`."""
        sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        return cls(sample.groupBy(*keys).agg(F.count("*").alias(_ROWS)), keys, _ROWS)

    @cached_property
    def hot_keys(self) -> DataFrame:
        """Hashes and salt counts of the keys that would fill over half a shuffle partition.

        The result is bounded, since fewer than two keys per shuffle partition can be that frequent.
        It is checkpointed because both sides of a join must see identical salt counts.
        """
        num_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_rows = self.table.agg(F.sum(self.column)).scalar()
        num_salts = F.ceil(
            2 * num_partitions * F.try_divide(self.column, total_rows)
        ).cast("int")
        salt_counts = _with_key_hash(self.table, self.keys).select(
            _KEY_HASH, num_salts.alias(_SALTS)
        )
        return checkpoint(salt_counts.where(F.col(_SALTS) > 1))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table that has one or a few rows per key.

    The lookup is broadcast if its measured size is within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its share of
    the rows. AQE skew join handling is not enough here: it does not apply when a side comes
    directly from an aggregation, or when the next step reuses the partitioning.

    `counts` identifies the hot keys of `df`. Without it, `df` is evaluated an extra time to detect
    them, so omit it only if `df` is a stored table or a checkpoint. Measuring the lookup reads
    it, so checkpoint a lookup that is expensive to compute. Join keys must have the same type on
    both sides, except that integer types may differ in width.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup join is one of {_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if counts and list(counts.keys) != keys:
        raise ValueError(f"the join is on {keys}, but the counts are of {counts.keys}")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    # Salt by row content, plus partition ID to spread duplicates. Both are stable on task retry.
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    df, lookup = (_with_key_hash(side, keys) for side in (df, lookup))
    if df.isStreaming or lookup.isStreaming:
        df, lookup = (
            side.withColumn(_SALTS, F.lit(STREAM_SALT_BUCKETS)) for side in (df, lookup)
        )
    else:
        hot_keys = F.broadcast((counts or KeyCounts.estimate(df, keys)).hot_keys)
        df, lookup = (side.join(hot_keys, _KEY_HASH, "left") for side in (df, lookup))
    num_salts = F.coalesce(_SALTS, F.lit(1))
    salted = df.withColumn(_SALT, F.pmod(row_hash, num_salts).cast("int"))
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.drop(_SALTS).join(
        replicated.drop(_SALTS), [_KEY_HASH, _SALT, *keys], how
    )
    return joined.drop(_KEY_HASH, _SALT)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the measured size of `lookup` is within the session's broadcast threshold.

    Partitions are read incrementally, stopping early once there are more rows than could fit.
    """
    threshold = _parse_byte_size(
        lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if lookup.isStreaming or threshold <= 0:
        return False
    fixed_bytes = _BYTES_PER_ROW + 8 * len(lookup.columns)
    string_columns = [
        F.col(field.name).cast("string")
        for field in lookup.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = lookup.select(
        F.octet_length(F.concat_ws("", *string_columns)) + fixed_bytes
    )
    with settings(lookup.sparkSession, {"spark.sql.limit.initialNumPartitions": "16"}):
        return (
            sum(size for (size,) in row_bytes.take(threshold // fixed_bytes + 1))
            <= threshold
        )


def _parse_byte_size(size: str) -> int:
    """Parse a size setting such as `10485760b` or `64MB` into a number of bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of `keys`, widening integers so that equal int and bigint values hash the same."""
    is_integral = {
        key: isinstance(df.schema[key].dataType, IntegralType) for key in keys
    }
    widened_keys = [
        F.col(key).cast("bigint") if is_integral[key] else F.col(key) for key in keys
    ]
    return df.withColumn(_KEY_HASH, F.xxhash64(*widened_keys))
