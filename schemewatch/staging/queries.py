"""Staging queries over the sheets of every opened workbook in an extract, regardless of validation status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from schemewatch import datasets
from schemewatch.filings import ROW_KEY, SHEET_KEY, get_dataset_sheets
from schemewatch.functions.cells import has_duplicates, to_staged_names
from schemewatch.functions.parsing import AMOUNT_TYPE
from schemewatch.functions.periods import timestamp_ntz_literal
from schemewatch.functions.text import as_column
from schemewatch.sources.extract import Extract
from schemewatch.staging.declarations import Declarations, DeclaredColumn
from schemewatch.staging.stage import assign_load_times
from schemewatch.warehouse import Run, Warehouse

CONTRIBUTION_SHEET = datasets.SHEET_PREFIX + datasets.CONTRIBUTIONS
CONTRIBUTION_COLUMNS = (
    DeclaredColumn("entity_id", StringType(), ["entity_id"]),
    DeclaredColumn("referenceperiodyear", LongType(), ["referenceperiodyear"]),
    DeclaredColumn("referenceperiod", StringType(), ["referenceperiod"]),
    DeclaredColumn("card_no", StringType(), ["card no."]),
    DeclaredColumn("receipt_date", DateType(), ["contributions receipt date"]),
    DeclaredColumn("contribution_amount", AMOUNT_TYPE, ["contribution amount"]),
)

# Default cutoff: workbooks received at or after this time go into the second load.
SECOND_LOAD_FROM = datetime(2024, 4, 1)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each submitted header to its stage column name and flag name collisions within a sheet."""
    sheets = get_dataset_sheets(
        Extract(spark, data_dir).filings.submissions, by_key=False
    )
    sheets = sheets.withColumn("names", to_staged_names("headers"))
    duplicate_names = F.filter(
        "names", lambda name, index: F.array_position("names", name) <= index
    )
    sheets = sheets.withColumns(
        {"repeated": duplicate_names, "columns": F.arrays_zip("headers", "names")}
    )
    columns = sheets.select(
        *SHEET_KEY, "repeated", F.posexplode("columns").alias("index", "column")
    )
    return columns.selectExpr(
        *SHEET_KEY,
        "index + 1 AS column_no",
        "column.headers AS clean_header",
        "column.names AS staged_name",
        "array_contains(repeated, column.names) AS collides",
    )


def undeclared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted columns that match no dataset field or form header and are therefore unavailable to scoring."""
    sheets = get_dataset_sheets(
        Extract(spark, data_dir).filings.submissions, "received_at"
    )
    return Declarations.of_official_forms().undeclared(sheets)


def stage_typed_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage contribution sheets with a declared schema, listing the columns that failed to convert in each row."""
    stage = Warehouse.scratch(spark).stage
    run = Run("1")
    filings = Extract(spark, data_dir).filings
    sheets = get_dataset_sheets(filings.submissions, "received_at").where(
        F.col("sheet_name") == CONTRIBUTION_SHEET
    )
    declarations = Declarations(
        {CONTRIBUTION_SHEET: CONTRIBUTION_COLUMNS}, header_key=as_column
    )
    stage.append(
        assign_load_times(sheets, run.clock), filings.sheet_rows, run.id, declarations
    )
    schema = datasets.to_struct_type(
        {column.name: column.data_type for column in CONTRIBUTION_COLUMNS}
    )
    return stage.typed(CONTRIBUTION_SHEET, schema).select(
        *ROW_KEY, *schema.names, "unreadable"
    )


def stage_evolving_schema(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Stage two loads with schema drift and return the table row count and non-null count for each column."""
    stage = Warehouse.scratch(spark).stage
    filings = Extract(spark, data_dir).filings
    sheets = get_dataset_sheets(filings.submissions, "received_at").where(
        ~has_duplicates(to_staged_names("headers"))
    )
    is_first_load = F.col("received_at") < timestamp_ntz_literal(second_load_from)
    for run_id, load_filter in (("1", is_first_load), ("2", ~is_first_load)):
        stage.append(
            assign_load_times(sheets.where(load_filter), Run(run_id).clock),
            filings.sheet_rows,
            run_id,
            Declarations(),
        )
    used_columns = stage.column_profile().where("column_rows > 0")
    return used_columns.select(
        "table_name", "column_name", "table_rows", "filled_cells"
    )


def infer_stage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each submitted column's type from its values and profile the column as staged with that type."""
    stage = Warehouse.scratch(spark).stage
    run = Run("1")
    filings = Extract(spark, data_dir).filings
    sheets = assign_load_times(
        get_dataset_sheets(filings.submissions, "received_at"), run.clock
    )
    stage.append(
        sheets, filings.sheet_rows, run.id, Declarations(column_names=as_column)
    )
    return (
        stage.column_profile()
        .drop("table_rows", "column_rows")
        .fillna("string", ["column_type"])
    )
