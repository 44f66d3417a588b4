"""CLI for running the full pipeline or individual jobs. Jobs that share a run id process the same files."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from schemewatch.functions.periods import Period
from schemewatch.mart.star import LoadLabel
from schemewatch.plans import (
    calculate,
    compact,
    end_to_end,
    intake,
    publish,
    replay,
    setup,
    stage,
    trace,
    validate,
)
from schemewatch.register import Register
from schemewatch.session import get_session
from schemewatch.sources import register_tables
from schemewatch.sources.extract import Extract
from schemewatch.sources.inbox import FolderInbox
from schemewatch.sources.inventory import InventoryColumns
from schemewatch.sources.spreadsheets import read_rules
from schemewatch.staging.declarations import Declarations
from schemewatch.storage.compaction import TARGET_FILE_BYTES
from schemewatch.streaming.drop_folder import FILES_PER_BATCH, DropFolder
from schemewatch.validation.reports import read_report_sheet
from schemewatch.warehouse import Run, Warehouse

Options = argparse.Namespace


def _add_inbox_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--inbox", required=True, help="the drop folder")
    parser.add_argument(
        "--csv",
        action="store_true",
        help="also take CSV files, named like Dataset_0404-June.csv",
    )


def _add_inventory_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inventory",
        help="a storage inventory in Parquet, to read instead of listing the folder",
    )
    parser.add_argument(
        "--inventory-prefix",
        help="what its keys start with (default: the folder's path in its store)",
    )
    parser.add_argument(
        "--inventory-columns",
        nargs=3,
        default=[],
        metavar=("KEY", "SIZE", "TIME"),
        help="default: as in Amazon S3",
    )


def _add_watch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep watching (default: catch up and stop)",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="cut a backlog into such runs",
    )


def _add_rules_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        required=True,
        help="the rules sheet: an .xlsx or .csv file, or a Parquet table",
    )
    parser.add_argument(
        "--rules-sheet", help="the tab that holds the rules (default: the first)"
    )
    parser.add_argument(
        "--rules-header-row",
        type=int,
        default=1,
        help="the row that holds the headers (default: 1)",
    )


def _add_register_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--register", help="a folder with the register's schemes_* tables as Parquet"
    )
    source_group.add_argument(
        "--register-namespace",
        help="a Spark namespace with those tables, as in a JDBC catalog",
    )
    parser.add_argument(
        "--register-connections",
        type=int,
        default=register_tables.CONNECTIONS,
        help="database connections per table",
    )


def _add_rule_toggle_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--envelope-only",
        action="store_true",
        help="switch the mandatory-field rules off",
    )


def _add_validation_options(parser: argparse.ArgumentParser) -> None:
    _add_rule_toggle_options(parser)
    parser.add_argument(
        "--report-pattern",
        help="write error reports only for file names matching this expression",
    )


def _add_staging_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--regulator",
        default="regulator",
        help="the supervisor's short name in the fee headers",
    )


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--period",
        nargs=2,
        metavar=("YEAR", "MONTH"),
        help="the period that never-sanctioned schemes are scored for (default: the month before the clock)",
    )


def _add_catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mart-database",
        help="keep the mart's tables by name in this database of Spark's catalog",
    )


def _add_publish_options(parser: argparse.ArgumentParser) -> None:
    _add_catalog_options(parser)
    parser.add_argument(
        "--label",
        choices=get_args(LoadLabel),
        default="Valid",
        help="the label of the new facts",
    )


def _add_trace_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trace", action="store_true", help="run the trace job too")


def _add_migration_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--extract",
        required=True,
        help="a folder with the five tables of staged returns as Parquet",
    )


def _add_replay_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--calculation", type=int, required=True, help="the calculation_id to reproduce"
    )


def _add_compaction_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the size of the new files",
    )


def _add_return_rejects_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--file-pattern",
        help="send back only the files whose name matches this expression",
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--submission",
        type=int,
        required=True,
        help="the submission_id from the validation log",
    )
    parser.add_argument(
        "--sheet", type=int, required=True, help="the tab's position, from 1"
    )
    parser.add_argument(
        "--reworked",
        action="store_true",
        help="export the sheet as the rework job prepared it",
    )


def _inbox(spark: SparkSession, options: Options) -> FolderInbox:
    if not options.inventory:
        return FolderInbox.scan(spark, options.inbox)
    inventory_df = spark.read.parquet(options.inventory)
    columns = InventoryColumns(*options.inventory_columns)
    return FolderInbox.from_inventory(
        inventory_df, options.inbox, options.inventory_prefix, columns
    )


def _read_rules(spark: SparkSession, options: Options) -> DataFrame:
    return read_rules(
        spark, options.rules, options.rules_sheet, options.rules_header_row
    )


def _read_register_tables(
    spark: SparkSession, options: Options
) -> dict[str, DataFrame]:
    if options.register:
        return register_tables.tables_in_folder(spark, options.register)
    return register_tables.tables_in_catalog(
        spark, options.register_namespace, options.register_connections
    )


def _build_validation_options(
    options: Options, csv_files: bool
) -> validate.ValidationOptions:
    return validate.ValidationOptions(
        not options.envelope_only, options.report_pattern, csv_files=csv_files
    )


def _build_declarations(options: Options) -> Declarations:
    return Declarations.of_official_forms(options.regulator)


def _parse_period(options: Options) -> Period | None:
    return Period(int(options.period[0]), options.period[1]) if options.period else None


def _run_all(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Run all jobs, from the drop folder to the mart."""
    spark = warehouse.spark
    sources = (
        _inbox(spark, options),
        _read_rules(spark, options),
        _read_register_tables(spark, options),
    )
    settings = (
        _build_validation_options(options, options.csv),
        _build_declarations(options),
        _parse_period(options),
        options.label,
    )
    end_to_end.run_all(warehouse, run, *sources, *settings, traced=options.trace)


def _load_rules(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Replace the mandatory-field rules."""
    intake.load_rules(warehouse, _read_rules(warehouse.spark, options))


def _copy_register(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Snapshot the register into the staging layer. The run's other jobs read this snapshot."""
    intake.copy_register(
        warehouse, run, _read_register_tables(warehouse.spark, options)
    )


def _ingest(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Ingest new workbooks from the drop folder."""
    intake.take_in(warehouse, run, _inbox(warehouse.spark, options), options.csv)


def _migrate_staged_returns(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Append returns staged by another system, preserving their load timestamps and row ids."""
    intake.take_over(
        warehouse, run, Extract(warehouse.spark, options.extract).records_by_table()
    )


def _watch(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Validate and stage files as they arrive in the drop folder, deduplicating by content across restarts."""

    def load_register() -> Register:
        return register_tables.stacked(
            warehouse.spark, _read_register_tables(warehouse.spark, options)
        )

    settings = (
        options.csv,
        not options.envelope_only,
        _build_declarations(options),
        options.files_per_batch,
    )
    folder = DropFolder(warehouse, options.inbox, load_register, *settings)
    if options.every is None:
        folder.catch_up()
    else:
        folder.watch(options.every)


def _compact(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Compact small staged loads into fewer files and print the folders that are no longer needed."""
    compact.compact_stage(warehouse, options.target_mb * 2**20)
    for folder in compact.list_retired_folders(warehouse):
        print(folder)


def _validate(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Validate each file ingested by the run, recording its status and any rejection reasons."""
    register = intake.copied_register(warehouse, run)
    validate.validate(
        warehouse,
        run,
        warehouse.filings(run),
        register,
        _build_validation_options(options, csv_files=True),
    )


def _report(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Export one rejected sheet and its validation errors as CSV, to send back to the filer."""
    name, table = (
        ("reworked", warehouse.upload)
        if options.reworked
        else ("error_reports", warehouse.error_reports)
    )
    sheet = read_report_sheet(table.read([run.id]), options.submission, options.sheet)
    warehouse.export(name).write(sheet, f"{options.submission}-{options.sheet}")


def _return_rejects(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Write a CSV file for every failing sheet, and list all rejected workbooks with their reasons."""
    validate.export_rejects(warehouse, run, options.file_pattern)


def _rework(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Prepare the run's invalid workbooks for correction."""
    validate.export_for_rework(warehouse, run, warehouse.filings(run).sheet_rows)


def _stage(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Append the run's valid workbooks to the staging layer."""
    stage.stage(
        warehouse, run, warehouse.filings(run).sheet_rows, _build_declarations(options)
    )


def _create_tables(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Create the business and mart tables and seed the risk model."""
    setup.create_tables(warehouse, run)


def _load_dimensions(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Load new schemes and trustees into the business layer."""
    setup.load_business_dimensions(
        warehouse, run, intake.copied_register(warehouse, run)
    )


def _calculate(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Record which loads are currently staged, score them and store the results."""
    calculate.calculate_stage(warehouse, run, _parse_period(options))


def _replay(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Rerun an earlier calculation from its recorded inputs. Fail if any result differs from the stored one."""
    replay.replay(warehouse, run, options.calculation)
    if mismatch_count := replay.differences(
        warehouse, run, options.calculation
    ).count():
        raise SystemExit(
            f"{mismatch_count} results differ; see {warehouse.business.replay_differences.path}"
        )


def _trace(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Capture lineage: copy the staged source rows for the run's results and record which determined its scores."""
    trace.trace(warehouse, run)


def _publish(warehouse: Warehouse, run: Run, options: Options) -> None:
    """Publish new calculations and register entries to the mart."""
    publish.publish_calculations(
        warehouse, run, intake.copied_register(warehouse, run), options.label
    )


_SOURCE_OPTIONS = (
    _add_inbox_options,
    _add_inventory_options,
    _add_rules_options,
    _add_register_options,
)
_PROCESSING_OPTIONS = (
    _add_validation_options,
    _add_staging_options,
    _add_scoring_options,
    _add_publish_options,
    _add_trace_options,
)

JOBS: dict[
    str, tuple[Callable[[Warehouse, Run, Options], None], Sequence[Callable]]
] = {
    "run-all": (_run_all, (*_SOURCE_OPTIONS, *_PROCESSING_OPTIONS)),
    "load-rules": (_load_rules, [_add_rules_options]),
    "copy-register": (_copy_register, [_add_register_options]),
    "take-in": (_ingest, [_add_inbox_options, _add_inventory_options]),
    "take-over": (_migrate_staged_returns, [_add_migration_options]),
    "watch": (
        _watch,
        [
            _add_inbox_options,
            _add_register_options,
            _add_rule_toggle_options,
            _add_staging_options,
            _add_watch_options,
        ],
    ),
    "validate": (_validate, [_add_validation_options]),
    "return-rejects": (_return_rejects, [_add_return_rejects_options]),
    "report": (_report, [_add_report_options]),
    "rework": (_rework, []),
    "stage": (_stage, [_add_staging_options]),
    "compact": (_compact, [_add_compaction_options]),
    "create-tables": (_create_tables, [_add_catalog_options]),
    "load-dimensions": (_load_dimensions, []),
    "calculate": (_calculate, [_add_scoring_options]),
    "trace": (_trace, []),
    "replay": (_replay, [_add_replay_options]),
    "publish": (_publish, [_add_publish_options]),
}
# These jobs track their own progress, so they can resume without a run id.
_JOBS_WITHOUT_RUN_ID = ("watch", "compact")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="schemewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, option_groups) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--root", required=True, help="the warehouse's root folder"
        )
        subparser.set_defaults(job=job, run_id=name, clock=None, mart_database=None)
        if name not in _JOBS_WITHOUT_RUN_ID:
            subparser.add_argument(
                "--run-id",
                required=True,
                help="names the run; pass it again to restart the run",
            )
            subparser.add_argument(
                "--clock",
                type=datetime.fromisoformat,
                help="the run's time (default: now, in UTC)",
            )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for add_options in option_groups:
            add_options(subparser)
    options = parser.parse_args(argv)
    run = Run(options.run_id, options.clock) if options.clock else Run(options.run_id)
    spark = get_session(dict(setting.split("=", 1) for setting in options.conf))
    options.job(Warehouse(spark, options.root, options.mart_database), run, options)
