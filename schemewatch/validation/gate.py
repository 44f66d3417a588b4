"""Validation gate that assigns one outcome to each submitted workbook in a single pass over the cells."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.filings import (
    SHEET_KEY,
    Filings,
    arrival_order,
    get_dataset_sheets,
    is_readable,
)
from schemewatch.functions.cells import cell_at, has_duplicates, to_staged_names
from schemewatch.functions.filenames import is_submission_file, has_reject_suffix
from schemewatch.operators.skew import bucket_by_hash, skew_join, with_group_aggregate
from schemewatch.register import Register
from schemewatch.storage.scratch import checkpoint
from schemewatch.validation import fingerprint, outcomes
from schemewatch.validation.entities import entity_position, with_entity_kind
from schemewatch.validation.mandatory import (
    passes_field_check,
    has_missing_fields,
    add_required_fields,
)


def _inspect_sheets(
    filings: Filings, rules: DataFrame, register: Register, use_rules: bool
) -> DataFrame:
    """Run the mandatory-field and entity checks on each dataset sheet and compute its digest."""
    sheets = add_required_fields(
        get_dataset_sheets(filings.submissions), rules, use_rules
    )
    layouts = sheets.select(
        *SHEET_KEY,
        "headers",
        "width",
        "required_positions",
        "missing_columns",
        entity_position(),
        has_duplicates("headers").alias("repeats_header"),
        has_duplicates(to_staged_names("headers")).alias("columns_collide"),
    )
    # Wrap the ID in an array so that min and max treat null as a distinct value.
    wrapped_id = F.array(cell_at("entity_position"))
    measures = {
        "failing_rows": (F.sum, has_missing_fields().cast("int")),
        "least": (F.min, wrapped_id),
        "greatest": (F.max, wrapped_id),
    }
    sheet_stats = fingerprint.compute_sheet_digests(
        layouts, filings.sheet_rows, measures
    )
    has_mixed_ids = F.col("least") != F.col("greatest")
    inspected = sheet_stats.withColumns(
        {
            "fields_pass": passes_field_check(),
            "entity_id": F.when(~has_mixed_ids, F.col("least")[0]),
        }
    )
    entity_fault = (
        F.when(has_mixed_ids, "MIXED_ENTITY")
        .when(F.isnull("entity_id"), "NO_ENTITY")
        .when(F.isnull("entity_kind"), "UNKNOWN_ENTITY")
        .when(~F.col("may_file"), "INACTIVE_PROVIDER")
    )
    return with_entity_kind(inspected, register).withColumn(
        "entity_fault", entity_fault
    )


def inspect_workbooks(
    filings: Filings,
    rules: DataFrame,
    register: Register,
    use_rules: bool = True,
    csv_files: bool = False,
) -> DataFrame:
    """Run the per-workbook checks, which do not depend on other submissions.

    Adds the fingerprint (null if unreadable), data_rows, the sheet numbers that fail each check, the first
    entity_fault, whether any staged column names collide, and `sound`: whether the workbook is valid before
    duplicate detection.
    """
    workbooks = filings.submissions.where(is_submission_file(csv_files))
    sheets = _inspect_sheets(
        Filings(workbooks.where(~has_reject_suffix()), filings.sheet_rows),
        rules,
        register,
        use_rules,
    )

    def collect_failing_sheets(check_column: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(~F.col(check_column), F.col("sheet_no")))
        )

    per_workbook = sheets.groupBy("submission_id").agg(
        F.sum("data_rows").alias("data_rows"),
        F.bool_or("repeats_header").alias("repeats_header"),
        F.bool_or("columns_collide").alias("columns_collide"),
        F.bool_and(F.col("fields_pass") & F.col("may_file")).alias("sound"),
        collect_failing_sheets("fields_pass").alias("sheets_missing_fields"),
        collect_failing_sheets("may_file").alias("sheets_with_wrong_entity"),
        F.min_by("entity_fault", F.when(~F.col("may_file"), F.col("sheet_no"))).alias(
            "entity_fault"
        ),
        fingerprint.collect_sheet_digests(),
    )
    inspected = workbooks.join(per_workbook, "submission_id", "left").fillna(
        {
            "data_rows": 0,
            "repeats_header": False,
            "columns_collide": False,
            "sound": True,
        }
    )
    readable = ~has_reject_suffix() & is_readable() & ~F.col("repeats_header")
    return inspected.withColumns(
        {
            "fingerprint": F.when(readable, fingerprint.workbook_fingerprint()),
            "sound": readable & F.col("sound"),
        }
    ).drop("repeats_header", "sheet_digests")


def with_ledger_match(workbooks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add in_ledger: whether a workbook with the same fingerprint was staged in an earlier run."""
    staged_fingerprints = ledger.select("fingerprint", F.lit(True).alias("in_ledger"))
    matched = skew_join(
        workbooks,
        staged_fingerprints,
        ["fingerprint"],
        bucket_by_hash("submission_id"),
        "left",
    )
    return matched.fillna(False, ["in_ledger"])


def validate_workbooks(
    filings: Filings,
    rules: DataFrame,
    register: Register,
    ledger_lookup: Callable[[DataFrame], DataFrame] | None = None,
    use_rules: bool = True,
    csv_files: bool = False,
    staged_only: bool = False,
) -> DataFrame:
    """Validate and route every workbook. `ledger_lookup` returns the ledger entries for given workbooks' fingerprints.

    A duplicate counts as a resubmission only if an earlier copy was valid and, with `staged_only`, eligible for staging.
    """
    workbooks = checkpoint(
        inspect_workbooks(filings, rules, register, use_rules, csv_files)
    )
    valid_arrival = F.when(
        F.col("sound") & ~(F.col("columns_collide") & staged_only), arrival_order()
    )
    compared = with_group_aggregate(
        workbooks,
        ["fingerprint"],
        bucket_by_hash("submission_id"),
        "first_valid",
        F.min,
        valid_arrival,
    )
    is_duplicate = F.col("first_valid") < arrival_order()
    if ledger_lookup is not None:
        compared = with_ledger_match(compared, ledger_lookup(workbooks))
        is_duplicate = is_duplicate | F.col("in_ledger")
    routed = outcomes.route(
        compared,
        (has_reject_suffix(), outcomes.INVALID_RESUBMISSION),
        (F.col("fingerprint").isNull(), outcomes.CORRUPT),
        (is_duplicate, outcomes.RESUBMISSION),
        (F.size("sheets_missing_fields") > 0, outcomes.MISSING_FIELDS),
        (F.size("sheets_with_wrong_entity") > 0, outcomes.INVALID_ENTITY),
        otherwise=outcomes.VALID,
    )
    reason = F.when(outcomes.INVALID_ENTITY.applies(), F.col("entity_fault")).otherwise(
        F.col("reason")
    )
    return routed.withColumn("reason", reason).drop(
        "first_valid", "in_ledger", "entity_fault"
    )
