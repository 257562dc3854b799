"""Row numbers, running totals and lag/lead for groups that are too large for one task.

A standard window sends each group to a single task. These operators split a group into consecutive
blocks and aggregate each block into one summary row. The summaries of preceding blocks are then
carried into each block as a seed row, so a window partition only ever spans one block.

`order_by` must define a strict ordering within each group. `block`, where accepted, is a column
that is non-decreasing in that ordering and has a bounded number of rows per value. Without it, the
blocks come from range partitioning, which works for any data but costs an extra shuffle and a
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from arrearflow.session import checkpoint

_BLOCK = "_block"
_VALUE = "_value"
_IS_SEED = "_is_seed"
_POSITION, _SHIFT = "_position", "_shift"


def with_running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row."""

    def cumulative_sum(window: WindowSpec, frame_end: int) -> Column:
        return F.sum(_VALUE).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return _apply_blockwise_window(
        _assign_blocks(rows, [*group_by, *order_by], block).withColumn(_VALUE, amount),
        group_by,
        order_by,
        direction=F.asc,
        summary=F.sum(_VALUE),
        seed=lambda window: cumulative_sum(window, -1),
        result=lambda window: cumulative_sum(window, Window.currentRow).alias(name),
    )


def with_group_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_running_total(rows, group_by, order_by, F.lit(1), name, block)


def with_previous(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the previous row's `value` (lag); null for the first row of a group."""
    return _with_adjacent_value(rows, group_by, order_by, value, name, F.asc, F.max_by)


def with_next(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the next row's `value` (lead); null for the last row of a group."""
    return _with_adjacent_value(rows, group_by, order_by, value, name, F.desc, F.min_by)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number across all rows, using a single shuffle.

    The rows are range-partitioned, sorted and checkpointed, which fixes each row's position in its
    partition. One row per partition is collected to compute the partition offsets.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {_BLOCK: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy(_BLOCK).agg(F.min(_POSITION), F.count("*")).collect()
    )
    first_row_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = pa.Table.from_pylist(
        [
            {_BLOCK: block, _SHIFT: first_row_number - first_position}
            for (block, first_position, _), first_row_number in zip(
                partition_stats, first_row_numbers
            )
        ],
        pa.schema({_BLOCK: pa.int32(), _SHIFT: pa.int64()}),
    )
    with_offsets = indexed_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), _BLOCK
    )
    return with_offsets.select(
        *rows.columns, (F.col(_POSITION) + F.col(_SHIFT)).alias(name)
    )


def _with_adjacent_value(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    direction: Callable[[str], Column],
    boundary_agg: Callable[[str, Column], Column],
) -> DataFrame:
    return _apply_blockwise_window(
        _assign_blocks(rows, [*group_by, *order_by], None).withColumn(_VALUE, value),
        group_by,
        order_by,
        direction=direction,
        summary=boundary_agg(_VALUE, F.struct(*order_by)),
        seed=lambda window: F.lag(_VALUE).over(window),
        result=lambda window: F.lag(_VALUE).over(window).alias(name),
    )


def _assign_blocks(
    rows: DataFrame, columns: Sequence[str], block: Column | None
) -> DataFrame:
    if block is not None:
        return rows.withColumn(_BLOCK, block)
    # Range boundaries are resampled on every evaluation, so checkpoint to keep them stable.
    return checkpoint(
        rows.repartitionByRange(*columns).withColumn(_BLOCK, F.spark_partition_id())
    )


def _apply_blockwise_window(
    blocks_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
    summary: Column,
    seed: Callable[[WindowSpec], Column],
    result: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Evaluate `result` over each block, prepending a seed row derived from the preceding blocks."""
    across_blocks = Window.partitionBy(*group_by).orderBy(direction(_BLOCK))
    seeds = (
        blocks_df.groupBy(*group_by, _BLOCK)
        .agg(summary.alias(_VALUE))
        .withColumns({_VALUE: seed(across_blocks), _IS_SEED: F.lit(True)})
        .where(F.col(_VALUE).isNotNull())
    )
    within_block = Window.partitionBy(*group_by, _BLOCK).orderBy(
        F.desc(_IS_SEED), *map(direction, order_by)
    )
    return (
        blocks_df.withColumn(_IS_SEED, F.lit(False))
        .unionByName(seeds, allowMissingColumns=True)
        .select("*", result(within_block))
        .where(~F.col(_IS_SEED))
        .drop(_BLOCK, _VALUE, _IS_SEED)
    )
