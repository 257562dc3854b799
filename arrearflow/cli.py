"""Command-line interface. Master, memory and catalog are configured through `spark-submit`."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from arrearflow.audit.trail import AuditTrail
from arrearflow.deadline import RUN_DEADLINE
from arrearflow.layout import FINAL_COLUMNS
from arrearflow.loads import maintenance, rollback
from arrearflow.loads.copies import export_movements
from arrearflow.loads.final_table import FinalTable
from arrearflow.loads.gated import publish_verified_files
from arrearflow.loads.landing_run import LandingRun
from arrearflow.loads.publish import load_staged_files, publish
from arrearflow.loads.quarantine import quarantine_records
from arrearflow.loads.redelivery import load_newest_deliveries
from arrearflow.loads.resume import load_new_files
from arrearflow.operators.standardise import standardise
from arrearflow.plans.catalog import all_plans
from arrearflow.plans.workspace import discarding_workspaces
from arrearflow.reports.reconciliation import reconcile
from arrearflow.session import STARTUP_SETTINGS
from arrearflow.sinks.tables import replace_table
from arrearflow.sources.folder import LandingFolder
from arrearflow.sources.landing import Landing
from arrearflow.streaming.jobs import JOBS, start_job
from arrearflow.streaming.live_table import LiveTable

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exceptions propagate, so the process exits non-zero on failure."""
    options = _build_parser().parse_args(argv)
    options.command(
        SparkSession.builder.config(map=STARTUP_SETTINGS).getOrCreate(), options
    )


def _load_landing(spark: SparkSession, options: Namespace) -> None:
    """Load the record files and control files of a landing folder."""
    run = LandingRun(
        options.staging_table,
        options.totals_table,
        _create_audit_trail(spark, options),
        options.time_limit,
        options.cancel_at_limit,
        options.tagged,
        options.attempts_table,
    )
    outcomes = run.retry(options.folder) if options.retry else run.run(options.folder)
    outcomes.groupBy("route").agg(
        F.count("*").alias("files"),
        F.count("cause").alias("unreadable"),
        F.sum("rows_appended").alias("rows_appended"),
    ).show()


def _load_staged(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a table from pipe-delimited files that have a header."""
    columns = FINAL_COLUMNS if options.final_columns else None
    load_staged_files(spark, options.path, options.database, options.table, columns)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a table as text via a staging table."""
    source_df = spark.table(options.source_table)
    audit = _create_audit_trail(spark, options)
    publish(
        source_df, options.staging_table, audit, options.pipe_folder, options.statement
    )


def _standardise(spark: SparkSession, options: Namespace) -> None:
    """Apply per-column rules from a JSON file and write the result to a table."""
    rules = json.loads(Path(options.rules_file).read_text(encoding="utf-8"))
    replace_table(
        standardise(spark.table(options.source_table), rules), options.target_table
    )


def _migrate_table(spark: SparkSession, options: Namespace) -> None:
    """Migrate a plain final table to the layout shared by all loads."""
    FinalTable.adopt(spark, options.final_table)


def _resume(spark: SparkSession, options: Namespace) -> None:
    """Load the record files in a folder that have not been fully loaded yet."""
    load_new_files(
        _read_landing(spark, options), _open_final_table(spark, options), datetime.now()
    )


def _replace(spark: SparkSession, options: Namespace) -> None:
    """Load the record files in a folder, replacing earlier deliveries with the same name."""
    load_newest_deliveries(
        _read_landing(spark, options), _open_final_table(spark, options), datetime.now()
    )


def _load_validated(spark: SparkSession, options: Namespace) -> None:
    """Load only the record files in a folder that match their control file."""
    table = _open_final_table(spark, options)
    publish_verified_files(
        _read_landing(spark, options), table, options.held_table, datetime.now()
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split the records in a folder into an accepted table and a quarantine table."""
    landing = _read_landing(spark, options)
    offices = spark.table(options.offices_table)
    quarantine_records(
        landing, offices, options.accepted_table, options.quarantine_table
    )


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Merge the records of a landing folder into a final table by key."""
    landing = _read_landing(spark, options)
    merged = maintenance.upsert_records(
        landing, _open_final_table(spark, options), datetime.now()
    )
    merged.groupBy("action").count().show()


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the cut-off months that have records in a landing folder."""
    maintenance.reload_cutoffs(
        _read_landing(spark, options), _open_final_table(spark, options), datetime.now()
    )


def _deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate rows that were loaded into a final table more than once."""
    deduplicated = maintenance.deduplicate(_open_final_table(spark, options))
    deduplicated.agg(
        F.count("*").alias("kept"), F.sum(F.col("copies") - 1).alias("removed")
    ).show()


def _roll_back(spark: SparkSession, options: Namespace) -> None:
    """Roll back the loads in a time range by moving them to a withdrawn table, or restore them."""
    operation = rollback.restore if options.restore else rollback.roll_back
    table = _open_final_table(spark, options)
    audit = _create_audit_trail(spark, options)
    operation(table, options.withdrawn_table, options.since, options.before, audit)


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile a final table against the record files in a folder, and store mismatched keys."""
    movements = spark.table(options.final_table)
    reconcile(
        _read_landing(spark, options), movements, options.differences_table
    ).show()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a final table as pipe-delimited files, one folder per cut-off."""
    export_movements(spark.table(options.final_table), options.folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream updates from a data folder into a table, resuming from the last checkpoint."""
    table = LiveTable(
        options.table,
        options.checkpoint_folder,
        options.interval,
        options.compact_every,
    )
    start_job(spark, options.job, options.data_dir, table).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Drop the outdated row versions of a table whose stream is stopped."""
    LiveTable(options.table, options.checkpoint_folder).compact(spark)


def _plan(spark: SparkSession, options: Namespace) -> None:
    """Run a plan on a data folder, and preview the result or write it in full."""
    with discarding_workspaces():
        result = all_plans()[options.name](spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()


def _read_landing(spark: SparkSession, options: Namespace) -> Landing:
    return LandingFolder.open(spark, options.folder, options.tagged).as_tables()


def _open_final_table(spark: SparkSession, options: Namespace) -> FinalTable:
    return FinalTable.open(spark, options.final_table)


def _create_audit_trail(spark: SparkSession, options: Namespace) -> AuditTrail:
    error_types = spark.table(options.error_types) if options.error_types else None
    return AuditTrail(
        spark,
        options.audit_table,
        options.process_name,
        error_types=error_types,
        store_assigns_ids=options.store_assigns_ids,
    )


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="arrearflow")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    def add_load_command(name: str, command: Command, *tables: str) -> ArgumentParser:
        subparser = add_command(name, command, "folder", *tables)
        subparser.add_argument(
            "--tagged", action="store_true", help="names start with <file_id>@"
        )
        return subparser

    land_parser = add_load_command(
        "land", _load_landing, "staging_table", "totals_table"
    )
    land_parser.add_argument(
        "--time-limit",
        type=_parse_hours,
        default=RUN_DEADLINE,
        help="hours until a run is overdue",
    )
    land_parser.add_argument(
        "--cancel-at-limit", action="store_true", help="also stop the run then"
    )
    land_parser.add_argument(
        "--attempts-table", help="where to keep the fate of every file"
    )
    land_parser.add_argument(
        "--retry", action="store_true", help="load only the files that failed before"
    )

    rollback_parser = add_command(
        "roll-back", _roll_back, "final_table", "withdrawn_table", "since", "before"
    )
    rollback_parser.add_argument(
        "--restore", action="store_true", help="put the withdrawn loads back"
    )

    staged_parser = add_command(
        "load-staged", _load_staged, "path", "database", "table"
    )
    staged_parser.add_argument(
        "--final-columns",
        action="store_true",
        help="use the final table's columns, by position",
    )

    publish_parser = add_command("publish", _publish, "source_table", "staging_table")
    publish_parser.add_argument(
        "--pipe-folder", help="stage through pipe-delimited files here"
    )
    publish_parser.add_argument(
        "--statement", help="SQL to run in place of the plain append"
    )

    for audited_parser in (land_parser, publish_parser, rollback_parser):
        audited_parser.add_argument(
            "--audit-table", help="where to audit; without it nothing is audited"
        )
        audited_parser.add_argument("--process-name", default=AuditTrail.process_name)
        audited_parser.add_argument(
            "--error-types", help="the table of error codes and their labels"
        )
        audited_parser.add_argument(
            "--store-assigns-ids",
            action="store_true",
            help="the audit table fills its own id",
        )

    add_command(
        "standardise", _standardise, "source_table", "rules_file", "target_table"
    )
    add_command("adopt", _migrate_table, "final_table")
    add_load_command("resume", _resume, "final_table")
    add_load_command("replace", _replace, "final_table")
    add_load_command("gate", _load_validated, "final_table", "held_table")
    add_load_command(
        "quarantine", _quarantine, "offices_table", "accepted_table", "quarantine_table"
    )
    add_load_command("upsert", _upsert, "final_table")
    add_load_command("reload", _reload, "final_table")
    add_load_command("reconcile", _reconcile, "final_table", "differences_table")
    add_command("deduplicate", _deduplicate, "final_table")
    add_command("export", _export, "final_table", "folder")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=JOBS)
    for arg_name in ("data_dir", "table", "checkpoint_folder"):
        stream_parser.add_argument(arg_name)
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream_parser.add_argument(
        "--compact-every",
        type=int,
        default=LiveTable.compact_every,
        help="batches; 0 for never",
    )
    add_command("compact", _compact, "table", "checkpoint_folder")

    plan_parser = add_command("plan", _plan)
    plan_parser.add_argument(
        "name", choices=all_plans(), metavar="name", help="one of: %(choices)s"
    )
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
