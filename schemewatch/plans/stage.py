"""The staging job."""

from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.filings import Filings, get_dataset_sheets
from schemewatch.operators.frames import run_concurrently
from schemewatch.plans.audit import build_log_entries, logging_steps, merge_logs
from schemewatch.plans.validate import (
    DEFAULT_OPTIONS,
    ValidationOptions,
    report_outcomes,
    route_workbooks,
)
from schemewatch.register import Register
from schemewatch.staging.declarations import Declarations
from schemewatch.staging.stage import assign_load_times
from schemewatch.validation import outcomes
from schemewatch.validation.fingerprint import to_ledger_entries
from schemewatch.validation.gate import with_ledger_match
from schemewatch.warehouse import Run, Warehouse


def _write_staging_outcomes(
    warehouse: Warehouse, run: Run, checked_loads: Collection[str]
) -> DataFrame:
    """Write each valid workbook's staging outcome. The ledger is rechecked, as it may have grown since validation."""
    if (
        incomplete_runs := set(warehouse.staged.loads())
        - set(warehouse.ledger.loads())
        - {run.id}
    ):
        raise RuntimeError(
            f"run {min(incomplete_runs)} stopped while staging; restart it before staging another"
        )
    valid = warehouse.validated_in(run).where(outcomes.VALID.applies())
    routed = outcomes.route(
        with_ledger_match(
            valid, warehouse.ledger.look_up(valid, ignoring=checked_loads)
        ),
        (F.col("in_ledger"), outcomes.ALREADY_STAGED),
        (F.col("columns_collide"), outcomes.DUPLICATE_COLUMN),
        otherwise=outcomes.STAGED,
    )
    warehouse.staged.append(routed, run.id)
    return warehouse.staged.read([run.id])


def _assign_load_times(
    warehouse: Warehouse, run: Run, accepted: DataFrame
) -> DataFrame:
    """Write each sheet's load time. Load times increase even if the clock does not, so corrections take precedence."""
    if not warehouse.staged_sheets.has(run.id):
        last_load_time = warehouse.stage.last_load_time(since=run.clock)
        start = (
            run.clock
            if last_load_time is None
            else last_load_time + timedelta(microseconds=1)
        )
        warehouse.staged_sheets.append(
            assign_load_times(get_dataset_sheets(accepted, "received_at"), start),
            run.id,
        )
    return warehouse.staged_sheets.read([run.id])


def stage(
    warehouse: Warehouse,
    run: Run,
    sheet_rows: DataFrame,
    declarations: Declarations | None = None,
    export_logs: bool = True,
    checked_loads: Collection[str] = (),
) -> None:
    """Append the sheets of the run's valid workbooks to the staging layer, update the ledger and log the outcome.

    Each workbook is staged atomically. Outcomes and load times are written before the rows, and the ledger after
    them, so a restart resumes where the run stopped and produces the same tables. The ledger lookup skips
    `checked_loads`, the ledger loads that validation has just checked the workbooks against.
    """
    routed = _write_staging_outcomes(warehouse, run, checked_loads)
    accepted = routed.where(outcomes.STAGED.applies())
    if not warehouse.ledger.has(run.id):
        sheets = _assign_load_times(warehouse, run, accepted)
        warehouse.stage.append(
            sheets, sheet_rows, run.id, declarations or Declarations.of_datasets()
        )
    log_entries = build_log_entries(routed, run)
    merged_entries = merge_logs(
        build_log_entries(warehouse.validated_in(run), run), log_entries
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.ledger.append, to_ledger_entries(accepted), run.id),
            *logging_steps(
                warehouse, run, warehouse.staging_log, log_entries, export_as=None
            ),
            *logging_steps(
                warehouse,
                run,
                warehouse.master_log,
                merged_entries,
                "master_log" if export_logs else None,
            ),
        ],
    )


def validate_and_stage(
    warehouse: Warehouse,
    run: Run,
    filings: Filings,
    register: Register,
    options: ValidationOptions = DEFAULT_OPTIONS,
    declarations: Declarations | None = None,
) -> None:
    """Validate the workbooks, then concurrently stage the valid ones and write error reports for the rejected ones."""
    checked_loads = route_workbooks(warehouse, run, filings, register, options)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                stage,
                warehouse,
                run,
                filings.sheet_rows,
                declarations,
                options.export_logs,
                checked_loads,
            ),
            partial(
                report_outcomes, warehouse, run, filings.sheet_rows, register, options
            ),
        ],
    )
