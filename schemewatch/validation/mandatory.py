"""Mandatory-field validation: resolve each sheet's required fields and check that they are populated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.datasets import ENVELOPE
from schemewatch.filings import SHEET_KEY, get_data_rows
from schemewatch.functions.cells import cell_at, header_position
from schemewatch.functions.text import trim_and_lower, trim_whitespace


def get_mandatory_rules(field_rules: DataFrame) -> DataFrame:
    """Return the normalised mandatory-field rules with each field's error_code.

    A field's code is its zero-based rank among all mandatory field names, so it is the same in every dataset. The
    rules are one manually maintained sheet that does not grow with the filings, so a single window is safe.
    """
    rules = field_rules.where(trim_and_lower("rule_text") == "mandatory field").select(
        "line_no",
        trim_whitespace("dataset_code").alias("dataset_code"),
        trim_and_lower("field_name").alias("field_name"),
    )
    has_field_name = F.col("field_name").isNotNull()
    rank = F.dense_rank().over(Window.partitionBy(has_field_name).orderBy("field_name"))
    return rules.withColumn("error_code", F.when(has_field_name, rank - 1))


def add_required_fields(
    sheets: DataFrame, rules: DataFrame, use_rules: bool = True
) -> DataFrame:
    """Add each sheet's required_fields, their required_positions (0 if absent) and its missing_columns.

    Rules are matched by sheet name, falling back to the ENVELOPE fields if none match or `use_rules` is False.
    The rules come from a single sheet, so they are small enough to broadcast.
    """
    ordered_fields = F.array_sort(F.collect_list(F.struct("line_no", "field_name")))[
        "field_name"
    ]
    per_dataset = (
        rules.where(F.col("field_name").isNotNull() & F.lit(use_rules))
        .groupBy(F.col("dataset_code").alias("sheet_name"))
        .agg(ordered_fields.alias("required_fields"))
    )
    with_required_fields = sheets.join(
        F.broadcast(per_dataset), "sheet_name", "left"
    ).withColumn(
        "required_fields", F.coalesce("required_fields", F.lit(list(ENVELOPE)))
    )
    return with_required_fields.withColumns(
        {
            "required_positions": F.transform(
                "required_fields", lambda field: header_position("headers", field)
            ),
            "missing_columns": F.sort_array(
                F.array_except("required_fields", "headers")
            ),
        }
    )


def has_missing_fields() -> Column:
    """Return whether a row is missing any required field."""
    return F.exists("required_positions", lambda position: cell_at(position).isNull())


def get_missing_fields() -> Column:
    """Return a row's missing required fields in rule order, preserving duplicates."""
    return F.filter(
        "required_fields",
        lambda _, index: cell_at(F.get("required_positions", index)).isNull(),
    )


def passes_field_check() -> Column:
    """Return whether a sheet has no missing_columns and no failing_rows (null for a sheet with no rows)."""
    return (F.size("missing_columns") == 0) & (
        F.coalesce("failing_rows", F.lit(0)) == 0
    )


def check_required_fields(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Add data_rows, failing_rows and passed to the output of `add_required_fields`."""
    rows = get_data_rows(
        sheets.select(*SHEET_KEY, "width", "required_positions"), sheet_rows
    )
    counts = rows.groupBy(SHEET_KEY).agg(
        F.count("*").alias("data_rows"),
        F.count_if(has_missing_fields()).alias("failing_rows"),
    )
    with_counts = sheets.join(counts, SHEET_KEY, "left").fillna(
        0, ["data_rows", "failing_rows"]
    )
    return with_counts.withColumn("passed", passes_field_check())
