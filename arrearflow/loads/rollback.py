"""Roll back bad loads from the final table, and restore them.

A load is the set of rows sharing a `fec_carga`. Rows are written to the target before they are
deleted from the source, overwriting any copy from a previous attempt. Both jobs are therefore
idempotent and can be rerun after an interruption without losing or duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from arrearflow.audit.trail import AuditTrail
from arrearflow.loads.final_table import FinalTable, collect_cutoff_partitions
from arrearflow.loads.movements import CUTOFF_PARTITION
from arrearflow.operators.joins import join_lookup
from arrearflow.session import checkpoint
from arrearflow.sinks.tables import ensure_table, swap_contents

_MONTH_OF_LOAD = [CUTOFF_PARTITION, "fec_carga"]


def roll_back(
    table: FinalTable, withdrawn_table: str, since: str, before: str, audit: AuditTrail
) -> None:
    """Move loads in the range [`since`, `before`), compared as strings, to `withdrawn_table`."""
    ensure_table(table.rows(), withdrawn_table, CUTOFF_PARTITION)
    with audit.table_step(table.name):
        _move_rows(
            table.spark,
            table.rows_table,
            withdrawn_table,
            _is_loaded_between(since, before),
        )


def restore(
    table: FinalTable, withdrawn_table: str, since: str, before: str, audit: AuditTrail
) -> None:
    """Move rolled-back loads in the range [`since`, `before`) back to the final table."""
    with audit.table_step(table.name):
        _move_rows(
            table.spark,
            withdrawn_table,
            table.rows_table,
            _is_loaded_between(since, before),
        )


def _is_loaded_between(since: str, before: str) -> Column:
    load_time = F.col("fec_carga")
    return load_time.isNotNull() & (load_time >= since) & (load_time < before)


def _move_rows(
    spark: SparkSession, source: str, target: str, condition: Column
) -> None:
    load_keys = checkpoint(
        spark.table(source).where(condition).select(*_MONTH_OF_LOAD).distinct()
    )
    if partitions := collect_cutoff_partitions(load_keys):
        partition_filter = F.col(CUTOFF_PARTITION).isin(partitions)
        source_df, target_df = (
            spark.table(name).where(partition_filter) for name in (source, target)
        )
        retained_df = join_lookup(target_df, load_keys, _MONTH_OF_LOAD, "left_anti")
        swap_contents(retained_df.unionByName(source_df.where(condition)), target)
        swap_contents(source_df.where(~condition), source, partitions)
