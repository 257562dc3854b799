"""Maintenance jobs that modify existing rows in the final table: reload, deduplicate and upsert."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearflow.functions.dates import format_load_time
from arrearflow.functions.evaluation import with_pushdown_barrier
from arrearflow.functions.text import trim_to_null
from arrearflow.layout import (
    CUTOFF_COLUMNS,
    LOAD_TIME_COLUMNS,
    MOVEMENT_LAYOUT,
    FixedWidthLayout,
)
from arrearflow.loads.final_table import FinalTable, collect_cutoff_partitions
from arrearflow.loads.movements import (
    CUTOFF_PARTITION,
    build_landed_movements,
    movement_rows,
    with_cutoff_partition,
)
from arrearflow.operators.joins import join_lookup
from arrearflow.operators.key_filters import KeyFilter
from arrearflow.operators.ranking import keep_first, keep_last
from arrearflow.session import checkpoint
from arrearflow.sources.landing import ARRIVAL_ORDER, Landing

# Rows that match on these columns are duplicate loads of the same record.
DEDUP_KEY = (*MOVEMENT_LAYOUT.names, *CUTOFF_COLUMNS)

_KEY = "_key"
_DETAIL_LAYOUT = FixedWidthLayout(MOVEMENT_LAYOUT.detail_widths, {})
_ORIGIN_COLUMNS = ["file_name", "file_id", "line_no"]


def reload_cutoffs(landing: Landing, table: FinalTable, load_time: datetime) -> None:
    """Overwrite each partition that has landed records, without reading or writing the others."""
    table.rewrite(build_landed_movements(landing, load_time), grouped=True)
    table.note(landing.record_files())


def deduplicate(table: FinalTable) -> DataFrame:
    """Deduplicate the final table, keeping the earliest loaded row for each `DEDUP_KEY`.

    Returns the retained rows with their occurrence count (`copies`) and number of distinct `loads`.
    """
    aggregations = F.count("*").alias("copies"), F.count_distinct("fec_carga").alias(
        "loads"
    )
    df = table.rows()
    candidates, unique = KeyFilter.of_repeated(df, DEDUP_KEY).computed().split(df)
    earliest = keep_first(candidates, DEDUP_KEY, ["fec_carga"], *aggregations)
    defaults = {
        "copies": F.lit(1),
        "loads": F.col("fec_carga").isNotNull().cast("bigint"),
    }
    deduped = earliest.hint("rebalance", CUTOFF_PARTITION).unionByName(
        unique.withColumns(defaults)
    )
    return table.rewrite(deduped, grouped=True)


def upsert_records(
    landing: Landing, table: FinalTable, load_time: datetime
) -> DataFrame:
    """Upsert the latest landed record for each published key into the final table.

    Matched rows get the new capture details and load time; new keys are inserted. Target keys are
    checked against the source batch, and only affected partitions are rewritten. Each partition
    is swapped in only once fully written, so an interrupted upsert is safe to rerun.

    Returns every row of the table, each with its `action`: updated, inserted or unchanged.
    """
    source = checkpoint(_get_latest_per_key(landing))
    target = _with_padded_key(table.rows())
    key_filter = KeyFilter.of_shared(target, source, [_KEY]).computed()
    candidates, unmatched = key_filter.split(source)
    target_keys = key_filter.split(target)[0].select(_KEY, CUTOFF_PARTITION).distinct()
    matched_keys = checkpoint(target_keys.join(candidates, _KEY, "left_semi"))
    inserts = unmatched.unionByName(
        checkpoint(candidates.join(matched_keys, _KEY, "left_anti"))
    )
    insert_partitions = with_cutoff_partition(inserts).select(CUTOFF_PARTITION)
    partitions = collect_cutoff_partitions(
        matched_keys.select(CUTOFF_PARTITION).union(insert_partitions)
    )

    target_candidates, unchanged = key_filter.split(
        _with_padded_key(table.rows(partitions))
    )
    merged = (
        _apply_updates(target_candidates, candidates, load_time)
        .unionByName(unchanged.drop(_KEY).withColumn("action", F.lit("unchanged")))
        .unionByName(_build_inserts(inserts, load_time), allowMissingColumns=True)
    )
    rewritten = table.rewrite(merged, grouped=True)
    table.note(landing.record_files())
    unaffected = table.rows().where(~F.col(CUTOFF_PARTITION).isin(partitions))
    return rewritten.unionByName(unaffected.withColumn("action", F.lit("unchanged")))


def _apply_updates(
    target: DataFrame, source: DataFrame, load_time: datetime
) -> DataFrame:
    """Update capture details and load time on matched target rows, then rebalance by cut-off."""
    details = checkpoint(source.select(_KEY, "detail"))
    is_updated = F.col("detail").isNotNull()
    updates = {
        **{name: _DETAIL_LAYOUT.value(name, "detail") for name in _DETAIL_LAYOUT.names},
        **dict.fromkeys(LOAD_TIME_COLUMNS, format_load_time(load_time)),
    }
    merged = join_lookup(target, details, _KEY, "left").withColumns(
        {
            **{
                name: F.when(is_updated, expr).otherwise(F.col(name))
                for name, expr in updates.items()
            },
            "action": F.when(is_updated, "updated").otherwise("unchanged"),
        }
    )
    return merged.drop(_KEY, "detail").hint("rebalance", CUTOFF_PARTITION)


def _build_inserts(source: DataFrame, load_time: datetime) -> DataFrame:
    """Build rows for new keys, rebalancing by cut-off before parsing to reduce shuffle size."""
    record = F.concat(F.coalesce("key_as_sent", _KEY), "detail")
    records = source.select(*_ORIGIN_COLUMNS, *CUTOFF_COLUMNS, record.alias("record"))
    df = movement_rows(
        records.hint("rebalance", *CUTOFF_COLUMNS), load_time, _ORIGIN_COLUMNS
    )
    return with_cutoff_partition(df).withColumn("action", F.lit("inserted"))


def _build_padded_key(values: Sequence[Column]) -> Column:
    """Concatenate published key values, each padded to its field width. Nulls become spaces."""
    widths = MOVEMENT_LAYOUT.key_widths.values()
    filled = (F.coalesce(value, F.lit("")) for value in values)
    return F.concat(
        *(F.rpad(value, width, " ") for value, width in zip(filled, widths))
    )


def _with_padded_key(movements: DataFrame) -> DataFrame:
    """Add the padded join key, left empty if any key value could not come from a parsed record."""
    checks = [
        F.col(name).eqNullSafe(trim_to_null(F.substring(name, 1, width)))
        for name, width in MOVEMENT_LAYOUT.key_widths.items()
    ]
    key = _build_padded_key([F.col(name) for name in MOVEMENT_LAYOUT.key_names])
    join_key = F.when(reduce(and_, checks), key).otherwise("")
    return movements.withColumn(_KEY, with_pushdown_barrier(join_key))


def _get_latest_per_key(landing: Landing) -> DataFrame:
    """Return the latest record for each published key across all files.

    Records are split into a padded key and `detail`; `key_as_sent` holds the raw key if it differs.
    """
    key = _build_padded_key(
        [MOVEMENT_LAYOUT.value(name) for name in MOVEMENT_LAYOUT.key_names]
    )
    records = landing.records("file_name", "arrived_at", *CUTOFF_COLUMNS)
    keyed_records = records.withColumn(_KEY, with_pushdown_barrier(key)).select(
        _KEY,
        *_ORIGIN_COLUMNS,
        "arrived_at",
        *CUTOFF_COLUMNS,
        F.nullif(MOVEMENT_LAYOUT.key(), F.col(_KEY)).alias("key_as_sent"),
        MOVEMENT_LAYOUT.detail().alias("detail"),
    )
    return keep_last(keyed_records, [_KEY], [*ARRIVAL_ORDER, "line_no"]).drop(
        "arrived_at"
    )
