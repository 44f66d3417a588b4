"""Rejection reports for filers: the submitted rows, annotated with their validation errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.filings import (
    ROW_KEY,
    SHEET_KEY,
    Filings,
    get_data_rows,
    sheet_layout_columns,
    get_sheet_rows,
)
from schemewatch.functions.cells import cell_at, pad_or_truncate
from schemewatch.functions.filenames import extract_dataset_code, file_name
from schemewatch.operators.ranking import first_row
from schemewatch.register import Register
from schemewatch.storage.tables import Table, to_safe_folder_name
from schemewatch.validation.entities import (
    count_entity_ids,
    entity_position,
    with_entity_kind,
)
from schemewatch.validation.mandatory import get_missing_fields, add_required_fields

# Error code for a complete row in the missing-field report.
NO_ERROR_CODE = "NO_ERROR::0"

# (code, description) pairs for the entity report.
MISSING_ID_RESULT = ("MISSING:E", "MISSING Entity_ID : ERROR")
COMMON_ID_RESULT = ("COMMON:NE", "Common Entity_ID : NO_ERROR")
UNCOMMON_ID_RESULT = ("UNCOMMON:E", "Different Entity_ID : ERROR")


def file_name_matches(pattern: str | None) -> Column:
    """Return whether a submission's file name contains a match for the regex; always true if `pattern` is None."""
    return F.lit(True) if pattern is None else file_name().rlike(pattern)


def _get_report_rows(
    sheets: DataFrame, sheet_rows: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    layouts = sheets.select(
        *SHEET_KEY, "sheet_name", "headers", "width", entity_position(), *extra_columns
    )
    return get_data_rows(layouts, sheet_rows).withColumn(
        "entity_id", cell_at("entity_position")
    )


def _select_report_columns(
    rows: DataFrame, code: Column, description: Column
) -> DataFrame:
    return rows.select(
        *ROW_KEY,
        F.concat("sheet_name", F.lit("_ERROR")).alias("report_sheet"),
        "headers",
        "cells",
        "entity_id",
        "common_id",
        code.alias("error_code"),
        description.alias("error_description"),
    )


def build_missing_field_rows(
    failing_sheets: DataFrame, sheet_rows: DataFrame, rules: DataFrame
) -> DataFrame:
    """Annotate data rows with the codes and names of their missing fields. Expects sheets from `add_required_fields`."""
    code_entries = rules.where("field_name IS NOT NULL").select(
        F.struct("field_name", "error_code").alias("entry")
    )
    code_map = code_entries.agg(F.map_from_entries(F.collect_set("entry"))).scalar()
    rows = _get_report_rows(
        failing_sheets, sheet_rows, "required_fields", "required_positions"
    )
    rows = rows.withColumns(
        {
            "gaps": get_missing_fields(),
            "codes": code_map,
            "common_id": F.lit(None).cast("string"),
        }
    )

    def format_errors(items: Column | str) -> Column:
        return F.when(F.size("gaps") > 0, F.array_join(items, "-", "None")).otherwise(
            "NO_ERROR"
        )

    missing_field_codes = F.transform(
        "gaps", lambda field: F.try_element_at("codes", field).cast("string")
    )
    count = F.size("gaps").cast("string")
    code = F.concat(format_errors(missing_field_codes), F.lit("::"), count)
    return _select_report_columns(
        rows,
        code,
        F.concat(
            F.lit("MISSING_COLUMNS:"),
            format_errors("gaps"),
            F.lit("::NULL_VALUES:"),
            count,
        ),
    )


def build_entity_error_rows(
    failing_sheets: DataFrame, sheet_rows: DataFrame, register: Register
) -> DataFrame:
    """Annotate each data row with whether its entity ID is both the sheet's most frequent ID and registered."""
    counts = count_entity_ids(failing_sheets, sheet_rows).where("entity_id IS NOT NULL")
    most_frequent = first_row(
        counts.withColumn("rarity", -F.col("count")), SHEET_KEY, ["rarity", "entity_id"]
    )
    common_ids = with_entity_kind(most_frequent, register).selectExpr(
        *SHEET_KEY, "entity_id AS common_id", "entity_kind IS NOT NULL AS registered"
    )
    rows = _get_report_rows(
        failing_sheets.join(common_ids, SHEET_KEY, "left"),
        sheet_rows,
        "common_id",
        "registered",
    )
    is_common_id = F.col("registered") & (F.col("entity_id") == F.col("common_id"))
    code, description = (
        F.when(F.col("common_id").isNull(), missing_text)
        .when(is_common_id, common_text)
        .otherwise(uncommon_text)
        for missing_text, common_text, uncommon_text in zip(
            MISSING_ID_RESULT, COMMON_ID_RESULT, UNCOMMON_ID_RESULT, strict=True
        )
    )
    return _select_report_columns(rows, code, description)


def build_resubmission_rows(rejected: Filings, rules: DataFrame) -> DataFrame:
    """Build a resubmission template from the first sheet of each rejected workbook.

    The dataset is inferred from the file name. Missing required columns are appended empty, and null_values
    counts the missing required fields in each row, including blank rows.
    """
    first_sheets = rejected.submissions.where(F.size("sheets") > 0).select(
        "submission_id",
        F.lit(1).alias("sheet_no"),
        extract_dataset_code(file_name()).alias("sheet_name"),
        *sheet_layout_columns(F.get("sheets", 0)),
    )
    sheets = add_required_fields(first_sheets.where("sheet_name IS NOT NULL"), rules)
    return get_sheet_rows(sheets, rejected.sheet_rows.where("sheet_no = 1")).select(
        *ROW_KEY,
        F.col("sheet_name").alias("dataset_code"),
        F.concat("headers", "missing_columns").alias("headers"),
        pad_or_truncate("cells", F.col("width") + F.size("missing_columns")).alias(
            "cells"
        ),
        F.size(get_missing_fields()).alias("null_values"),
        F.col("missing_columns").alias("added_columns"),
    )


def write_partitioned(table: Table, rows: DataFrame, column: str, load: str) -> None:
    """Append rows partitioned by `column` and sorted by submission, sheet and row.

    Each file covers a range of submissions, so readers can use Parquet statistics to skip to one submission's sheet.
    Partitioning by submission instead would create millions of small files.
    """
    [partition_column] = table.partition_by
    with_partition = rows.withColumn(
        partition_column, to_safe_folder_name(F.col(column))
    )
    table.append(with_partition.orderBy(partition_column, *ROW_KEY), load)


def read_report_sheet(
    report_rows: DataFrame, submission_id: int, sheet_no: int
) -> DataFrame:
    """Return one stored report or resubmission sheet in filer format: a column per header, then the error columns."""
    rows = report_rows.where(
        (F.col("submission_id") == submission_id) & (F.col("sheet_no") == sheet_no)
    )
    sheet = rows.select("headers").first()
    if sheet is None:
        raise LookupError(
            f"nothing is stored for sheet {sheet_no} of submission {submission_id}"
        )
    cells = (
        F.get("cells", index).alias(header)
        for index, header in enumerate(sheet.headers)
    )
    error_columns = (
        name
        for name in ("error_code", "error_description", "null_values")
        if name in report_rows.columns
    )
    return rows.orderBy("row_no").select(
        *cells, *(F.col(name).alias(name.upper()) for name in error_columns)
    )
