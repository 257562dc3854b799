"""Select the first, last or top N rows per group, dropping most rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_PICKED = "_picked"
_PARTITION = "_partition"


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by` and adding per-key `aggregates`.

    Nulls sort first and null keys form their own group. The remaining columns break ties, so the
    result does not depend on input order. This uses an aggregation rather than a window, so partial
    aggregation reduces each key to one row per task before the shuffle, even for hot keys.
    """
    return _keep_one_per_key(F.max, df, keys, order_by, aggregates)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate like `keep_last`, but keep the first row by `order_by`."""
    return _keep_one_per_key(F.min, df, keys, order_by, aggregates)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based rank in the column `name`.

    Each task shuffles at most `n` rows per group for the final ranking. Spark's window group limit
    ensures this for a small `n`; for a larger one, each input partition is ranked separately first.
    """

    def select_top_n(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).where(F.col(name) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn(_PARTITION, F.spark_partition_id())
        df = select_top_n(with_partition_id, [*group_by, _PARTITION]).drop(
            _PARTITION, name
        )
    return select_top_n(df, group_by)


def get_latest_rows(
    df: DataFrame, n: int | None = None, id_column: str = "id"
) -> DataFrame:
    """Return the `n` rows with the highest IDs, newest first, or all rows if `n` is None or 0."""
    return df.orderBy(F.desc(id_column)).limit(n) if n else df


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    # Spark uses sort-based aggregation for structs. With a key hash as the leading column, the sort
    # mostly compares one number instead of strings, which nearly halves its cost.
    grouped = df.groupBy(F.xxhash64(*keys).alias(_KEY_HASH), *keys)
    aggregated = grouped.agg(
        agg_func(F.struct(*order_by, *other_columns)).alias(_PICKED), *aggregates
    )
    aggregate_names = aggregated.columns[aggregated.columns.index(_PICKED) + 1 :]
    return aggregated.select(*keys, f"{_PICKED}.*", *aggregate_names)
