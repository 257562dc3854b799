"""Plans that load landed records into a final table, or repair or copy that table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearflow.functions.dates import timestamp_ntz_literal
from arrearflow.layout import CUTOFF_COLUMNS, MOVEMENT_LAYOUT
from arrearflow.loads import maintenance
from arrearflow.loads.copies import export_movements, write_typed_movements
from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.gated import publish_verified_files
from arrearflow.loads.movements import build_landed_movements
from arrearflow.loads.quarantine import quarantine_records
from arrearflow.loads.records import dry_run_load
from arrearflow.loads.redelivery import load_newest_deliveries
from arrearflow.loads.resume import load_new_files
from arrearflow.loads.rollback import roll_back
from arrearflow.operators.ranking import keep_first
from arrearflow.plans.workspace import LOAD_TIME, Workspace
from arrearflow.reports.reconciliation import compute_control_counts
from arrearflow.session import checkpoint
from arrearflow.sources.landing import ARRIVAL_ORDER, Landing
from arrearflow.sources.tables import read_table


def capped_record_load(
    spark: SparkSession, data_dir: str, record_cap: int | None = 1000
) -> DataFrame:
    """Dry-run a load on the first `record_cap` records of each file."""
    return dry_run_load(Landing.read(spark, data_dir), record_cap)


def record_load_resume(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2023, 9, 1)
) -> DataFrame:
    """Simulate resuming an interrupted load and return the final table.

    Files that arrived before `stopped_at` are appended but not marked as complete, which is the
    worst-case failure point. The full load then runs twice. The result must match that of an
    uninterrupted load.
    """
    table = Workspace.create(spark).final_table()
    landing = Landing.read(spark, data_dir)
    partial_landing = landing.restricted_to(
        landing.files.where(F.col("arrived_at") < timestamp_ntz_literal(stopped_at))
    )
    table.append(build_landed_movements(partial_landing, LOAD_TIME), grouped=True)
    load_new_files(landing, table, LOAD_TIME)
    load_new_files(landing, table, LOAD_TIME)
    return table.rows().select(
        "file_id", "line_no", *CUTOFF_COLUMNS, *MOVEMENT_LAYOUT.names
    )


def redelivered_file_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file name's first delivery, then the redeliveries, and return the final table."""
    table = Workspace.create(spark).final_table()
    for deliveries in _split_first_and_redeliveries(Landing.read(spark, data_dir)):
        load_newest_deliveries(deliveries, table, LOAD_TIME)
    return table.rows().select(
        "file_name", "file_id", "line_no", *MOVEMENT_LAYOUT.names
    )


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly cycle on a final table and return its control counts after each stage.

    Converts a plain copy of the movements to a `FinalTable`, loads the first deliveries, reruns
    that load, applies redeliveries, deduplicates the table and exports the result.
    """
    workspace = Workspace.create(spark)
    table_name = workspace.final_copy(
        read_table(spark, data_dir, "movements"), "movimientos"
    )
    table = FinalTable(spark, table_name)
    audit = workspace.audit_trail()
    first_deliveries, redeliveries = _split_first_and_redeliveries(
        Landing.read(spark, data_dir)
    )
    stages = {
        "adopted": lambda: FinalTable.adopt(spark, table_name),
        "landed": lambda: load_new_files(first_deliveries, table, LOAD_TIME),
        "resumed": lambda: load_new_files(first_deliveries, table, LOAD_TIME),
        "replaced": lambda: load_newest_deliveries(redeliveries, table, LOAD_TIME),
        "deduplicated": lambda: maintenance.deduplicate(table),
    }
    stage_counts = []
    for stage, run_stage in stages.items():
        with audit.table_step(table_name):
            run_stage()
        counts_df = compute_control_counts(spark.table(table_name))
        stage_counts.append(
            checkpoint(counts_df.select(F.lit(stage).alias("stage"), "*"))
        )
    export_movements(spark.table(table_name), workspace.path("export"), grouped=True)
    return reduce(DataFrame.union, stage_counts)


def control_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the record files that match their control totals and return the final table."""
    workspace = Workspace.create(spark)
    table = workspace.final_table()
    held_files_table = workspace.final("held_files")
    publish_verified_files(
        Landing.read(spark, data_dir), table, held_files_table, LOAD_TIME
    )
    return table.rows().select(
        "file_id", "line_no", "control_file_id", *MOVEMENT_LAYOUT.names
    )


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed records into accepted and quarantine tables and return the quarantined rows."""
    workspace = Workspace.create(spark)
    offices_df = read_table(spark, data_dir, "offices")
    accepted_table = workspace.staging("accepted")
    quarantine_table = workspace.staging("quarantine")
    quarantine_records(
        Landing.read(spark, data_dir), offices_df, accepted_table, quarantine_table
    )
    return spark.table(quarantine_table)


def cutoff_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the landed cut-off months into a copy of the final table and return the copy."""
    table = Workspace.create(spark).final_table(
        read_table(spark, data_dir, "movements")
    )
    maintenance.reload_cutoffs(Landing.read(spark, data_dir), table, LOAD_TIME)
    return table.rows().select(*CUTOFF_COLUMNS, *MOVEMENT_LAYOUT.names, "fec_carga")


def movements_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records into a copy of the final table and return rows with their `action`."""
    table = Workspace.create(spark).final_table(
        read_table(spark, data_dir, "movements")
    )
    merged_df = maintenance.upsert_records(
        Landing.read(spark, data_dir), table, LOAD_TIME
    )
    return merged_df.select(*MOVEMENT_LAYOUT.names, "fec_carga", "action")


def movements_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the final table and return the remaining rows."""
    table = Workspace.create(spark).final_table(
        read_table(spark, data_dir, "movements")
    )
    deduplicated_df = maintenance.deduplicate(table)
    return deduplicated_df.select(
        *maintenance.DEDUP_KEY, "fec_carga", "copies", "loads"
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    since: str = "2022-07-06",
    before: str = "2022-09-06",
) -> DataFrame:
    """Roll back the loads in `[since, before)` on a copy of the final table.

    Returns all rows, with `place` set to "final" or "withdrawn".
    """
    workspace = Workspace.create(spark)
    table = workspace.final_table(read_table(spark, data_dir, "movements"))
    rollback_table = workspace.final("withdrawn")
    roll_back(table, rollback_table, since, before, workspace.audit_trail())
    columns = ["fec_carga", *CUTOFF_COLUMNS, *MOVEMENT_LAYOUT.names]
    remaining_df = table.rows().select(F.lit("final").alias("place"), *columns)
    return remaining_df.union(
        spark.table(rollback_table).select(F.lit("withdrawn"), *columns)
    )


def export_pipe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final table as pipe-delimited files by cut-off and return the exported lines."""
    export_dir = Workspace.create(spark).path("export")
    return export_movements(read_table(spark, data_dir, "movements"), export_dir)


def typed_movements_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a typed copy of the final table."""
    typed_table = Workspace.create(spark).final("typed_movements")
    write_typed_movements(read_table(spark, data_dir, "movements"), typed_table)
    return spark.table(typed_table)


def _split_first_and_redeliveries(landing: Landing) -> tuple[Landing, Landing]:
    """Split the landing files into the first delivery of each file name and all redeliveries."""
    first_deliveries_df = checkpoint(
        keep_first(landing.files, ["file_name"], ARRIVAL_ORDER)
    )
    redeliveries_df = landing.files.join(
        first_deliveries_df.select("file_id"), "file_id", "left_anti"
    )
    return landing.restricted_to(first_deliveries_df), landing.restricted_to(
        redeliveries_df
    )
