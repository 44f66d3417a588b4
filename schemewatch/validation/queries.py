"""Standalone validation checks and reports over every readable workbook in an extract, whether valid or not."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.filings import (
    ROW_KEY,
    SHEET_KEY,
    arrival_order,
    get_dataset_sheets,
    materialize_sheet_rows,
)
from schemewatch.operators.skew import bucket_by_hash, with_group_aggregate
from schemewatch.sources.extract import Extract
from schemewatch.storage.scratch import checkpoint
from schemewatch.validation import reports
from schemewatch.validation.entities import check_entities
from schemewatch.validation.fingerprint import fingerprint_workbooks, to_ledger_entries
from schemewatch.validation.follow_up import track_resubmissions
from schemewatch.validation.gate import validate_workbooks
from schemewatch.validation.mandatory import (
    check_required_fields,
    get_mandatory_rules,
    add_required_fields,
)
from schemewatch.warehouse import Warehouse


def _store_and_read_report(rows: DataFrame, *extra_columns: str) -> DataFrame:
    table = Warehouse.scratch(rows.sparkSession).error_reports
    reports.write_partitioned(table, rows, "report_sheet", load="1")
    return table.read().select(
        *ROW_KEY, "report_sheet", *extra_columns, "error_code", "error_description"
    )


def build_workbook_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable workbook's metadata and fingerprint, with the earliest submission of the same content."""
    entries = checkpoint(
        to_ledger_entries(fingerprint_workbooks(Extract(spark, data_dir).filings))
    )
    compared = with_group_aggregate(
        entries,
        ["fingerprint"],
        bucket_by_hash("submission_id"),
        "first",
        F.min,
        arrival_order(),
    )
    first_id = F.col("first.submission_id").alias("first_submission_id")
    return compared.select(*entries.drop("received_at").columns, first_id)


def check_mandatory_fields(
    spark: SparkSession, data_dir: str, use_rules: bool = True
) -> DataFrame:
    """Return each dataset sheet's required fields, missing columns and count of rows with missing values."""
    extract = Extract(spark, data_dir)
    rules = get_mandatory_rules(extract.table("field_rules"))
    sheets = add_required_fields(
        get_dataset_sheets(extract.filings.submissions), rules, use_rules
    )
    return check_required_fields(sheets, extract.filings.sheet_rows).select(
        *SHEET_KEY,
        "sheet_name",
        "required_fields",
        "missing_columns",
        "data_rows",
        "failing_rows",
        "passed"
    )


def build_missing_field_report(
    spark: SparkSession, data_dir: str, file_pattern: str | None = None
) -> DataFrame:
    """Row by row, the mandatory fields that the failing sheets lack."""
    extract = Extract(spark, data_dir)
    rules = get_mandatory_rules(extract.table("field_rules"))
    sheet_rows = extract.filings.sheet_rows
    submissions = extract.filings.submissions.where(
        reports.file_name_matches(file_pattern)
    )
    sheets = add_required_fields(get_dataset_sheets(submissions), rules)
    failing = checkpoint(check_required_fields(sheets, sheet_rows).where("NOT passed"))
    return _store_and_read_report(
        reports.build_missing_field_rows(
            failing, materialize_sheet_rows(sheet_rows, failing), rules
        )
    )


def check_sheet_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dataset sheet references exactly one entity and that the entity is authorised to file."""
    extract = Extract(spark, data_dir)
    checked = check_entities(
        get_dataset_sheets(extract.filings.submissions),
        extract.filings.sheet_rows,
        extract.register,
    )
    return checked.select(
        *SHEET_KEY, "distinct_ids", "entity_id", "entity_kind", "passed"
    )


def build_entity_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For sheets that fail the entity check, report whether each row's entity ID differs from the most frequent one."""
    extract = Extract(spark, data_dir)
    sheet_rows = extract.filings.sheet_rows
    checked = check_entities(
        get_dataset_sheets(extract.filings.submissions), sheet_rows, extract.register
    )
    failing = checkpoint(checked.where("NOT passed"))
    rows = reports.build_entity_error_rows(
        failing, materialize_sheet_rows(sheet_rows, failing), extract.register
    )
    return _store_and_read_report(rows, "entity_id", "common_id")


def track_rejected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each return in an invalid workbook with its accepted replacement, if any, and its days open."""
    extract = Extract(spark, data_dir)
    routed = validate_workbooks(
        extract.filings,
        get_mandatory_rules(extract.table("field_rules")),
        extract.register,
    )
    return track_resubmissions(routed, extract.filings)
