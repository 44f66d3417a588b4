"""The validation job, and the jobs that export rejected workbooks and prepare them for correction."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.filings import Filings, get_dataset_sheets, materialize_sheet_rows
from schemewatch.operators.frames import run_concurrently, union_all
from schemewatch.plans.audit import build_log_entries, logging_steps
from schemewatch.plans.intake import copied_register
from schemewatch.register import Register
from schemewatch.storage.scratch import checkpoint
from schemewatch.validation import reports, returning
from schemewatch.validation.gate import validate_workbooks
from schemewatch.validation.mandatory import add_required_fields
from schemewatch.validation.outcomes import MISSING_FIELDS, INVALID_ENTITY, Outcome
from schemewatch.warehouse import Run, Warehouse


@dataclass(frozen=True)
class ValidationOptions:
    """Options for the validation job.

    If `use_rules` is false, only the envelope fields are required. `report_pattern` limits error reports to matching
    file names. With `csv_files`, a CSV file is treated as a single-sheet workbook. With `staged_only`, duplicates of a
    workbook that staging will reject are not flagged as resubmissions in the same run, consistent with later runs.
    """

    use_rules: bool = True
    report_pattern: str | None = None
    export_logs: bool = True
    csv_files: bool = False
    staged_only: bool = False


DEFAULT_OPTIONS = ValidationOptions()


def route_workbooks(
    warehouse: Warehouse,
    run: Run,
    filings: Filings,
    register: Register,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> set[str]:
    """Write each workbook's record to the run's VALID, INVALID or RESUBMISSION area. Staging reads the VALID area.

    Returns the ids of the ledger loads that this call checked the workbooks against.
    """
    if options.use_rules and not warehouse.rules.loads():
        raise LookupError("no mandatory-field rules have been loaded")
    if warehouse.validated.has(run.id):
        return set()
    checked_loads = set(warehouse.ledger.loads())
    flags = (options.use_rules, options.csv_files, options.staged_only)
    routed = validate_workbooks(
        filings, warehouse.rules.current(), register, warehouse.ledger.look_up, *flags
    )
    audit_cols = {
        "rules_version": F.lit(warehouse.rules.version()),
        "rules_used": F.lit(options.use_rules),
        "reported": reports.file_name_matches(options.report_pattern),
    }
    warehouse.validated.append(routed.withColumns(audit_cols), run.id)
    return checked_loads


def _failing_sheets(routed: DataFrame, outcome: Outcome, *extra_cols: str) -> DataFrame:
    """Return the sheets that caused workbooks to be rejected with the given outcome."""
    sheet_numbers_col = {
        MISSING_FIELDS: "sheets_missing_fields",
        INVALID_ENTITY: "sheets_with_wrong_entity",
    }[outcome]
    sheets = get_dataset_sheets(
        routed.where(outcome.applies()), sheet_numbers_col, *extra_cols
    )
    return sheets.where(F.array_contains(sheet_numbers_col, F.col("sheet_no"))).drop(
        sheet_numbers_col
    )


def _build_error_report_rows(
    warehouse: Warehouse, routed: DataFrame, sheet_rows: DataFrame, register: Register
) -> DataFrame:
    """Return the rows of the workbooks' failing sheets with error details, using the rules that rejected them."""
    rules_version, use_rules = routed.select("rules_version", "rules_used").first() or (
        0,
        False,
    )
    rules = warehouse.rules.read([rules_version])
    incomplete = _failing_sheets(routed, MISSING_FIELDS)
    invalid_entity = _failing_sheets(routed, INVALID_ENTITY)
    rows = materialize_sheet_rows(sheet_rows, incomplete.union(invalid_entity))
    field_errors = reports.build_missing_field_rows(
        add_required_fields(incomplete, rules, use_rules), rows, rules
    )
    return field_errors.union(
        reports.build_entity_error_rows(invalid_entity, rows, register)
    )


def write_rejection_details(
    warehouse: Warehouse, run: Run, sheet_rows: DataFrame, register: Register
) -> None:
    """Write the rows of the run's failing sheets with their error details."""
    if not warehouse.error_reports.has(run.id):
        rows = _build_error_report_rows(
            warehouse,
            warehouse.validated_in(run).where("reported"),
            sheet_rows,
            register,
        )
        reports.write_partitioned(warehouse.error_reports, rows, "report_sheet", run.id)


def report_outcomes(
    warehouse: Warehouse,
    run: Run,
    sheet_rows: DataFrame,
    register: Register,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> None:
    """Write row-level error reports for the run's rejections, and log the outcome of every workbook."""
    log_entries = build_log_entries(warehouse.validated_in(run), run)
    export_as = "validation_log" if options.export_logs else None
    report_step = partial(write_rejection_details, warehouse, run, sheet_rows, register)
    log_steps = logging_steps(
        warehouse, run, warehouse.validation_log, log_entries, export_as
    )
    run_concurrently(warehouse.spark, [report_step, *log_steps])


def validate(
    warehouse: Warehouse,
    run: Run,
    filings: Filings,
    register: Register,
    options: ValidationOptions = DEFAULT_OPTIONS,
) -> None:
    """Validate the workbooks, write error reports for the rejected ones and log the run."""
    route_workbooks(warehouse, run, filings, register, options)
    report_outcomes(warehouse, run, filings.sheet_rows, register, options)


def export_rejects(
    warehouse: Warehouse, run: Run, file_pattern: str | None = None
) -> None:
    """Record the run's rejected workbooks with their reasons, and write a CSV file for each sheet that failed.

    Reports that validation skipped because of its `report_pattern` are built now from the files and register that
    the run ingested. If those are not in the warehouse, nothing is exported and LookupError is raised.
    """
    if not warehouse.error_reports.has(run.id):
        raise LookupError(f"run {run.id} has not been validated")
    if warehouse.returned.has(run.id):
        return
    routing_cols = ["area", "routed_name", "reason"]
    rejected = warehouse.validated_in(run).where(
        reports.file_name_matches(file_pattern) & F.isnotnull("reason")
    )
    report_dfs = [warehouse.error_reports.read([run.id])]
    unreported = rejected.where("status = 'INVALID' AND NOT reported")
    if not unreported.isEmpty():
        sources = warehouse.filings(run).sheet_rows, copied_register(warehouse, run)
        report_dfs.append(
            checkpoint(_build_error_report_rows(warehouse, unreported, *sources))
        )
    failing = union_all(
        _failing_sheets(rejected, outcome, *routing_cols)
        for outcome in (MISSING_FIELDS, INVALID_ENTITY)
    )
    failing = checkpoint(
        failing.withColumn("report_sheet", F.concat("sheet_name", F.lit("_ERROR")))
    )
    exported_sheets = returning.write_error_sheets(
        failing, union_all(report_dfs), warehouse.outbox(run)
    )
    file_rejects = rejected.where("status != 'INVALID'").select(
        "submission_id", F.lit(0).alias("sheet_no"), *routing_cols
    )
    warehouse.returned.append(union_all([exported_sheets, file_rejects]), run.id)


def export_for_rework(warehouse: Warehouse, run: Run, sheet_rows: DataFrame) -> None:
    """Write the run's INVALID workbooks to the upload folder for correction, partitioned by dataset."""
    rejected = warehouse.validated_in(run).where(
        MISSING_FIELDS.applies() | INVALID_ENTITY.applies()
    )
    rows = reports.build_resubmission_rows(
        Filings(rejected, sheet_rows), warehouse.rules.current()
    )
    reports.write_partitioned(warehouse.upload, rows, "dataset_code", run.id)
