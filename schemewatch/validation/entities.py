"""Entity validation: a sheet must reference exactly one entity, and that entity must be authorised to file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.filings import SHEET_KEY, get_data_rows
from schemewatch.functions.cells import cell_at, header_position
from schemewatch.operators.skew import salted_join
from schemewatch.register import Register


def entity_position() -> Column:
    return header_position("headers", "entity_id").alias("entity_position")


def count_entity_ids(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Count data rows per sheet and entity_id, including null ids."""
    rows = get_data_rows(
        sheets.select(*SHEET_KEY, "width", entity_position()), sheet_rows
    )
    return rows.groupBy(
        *SHEET_KEY, cell_at("entity_position").alias("entity_id")
    ).count()


def with_entity_kind(sheets: DataFrame, register: Register) -> DataFrame:
    """Join sheets to the register on entity_id, adding entity_kind (null if unregistered) and the may_file flag."""
    return salted_join(
        sheets, register.filers(), ["entity_id"], "submission_id", "left"
    ).fillna(False, ["may_file"])


def check_entities(
    sheets: DataFrame, sheet_rows: DataFrame, register: Register
) -> DataFrame:
    """Add the columns distinct_ids, entity_id (null unless the sheet has exactly one), entity_kind and passed."""
    sheet_entities = (
        count_entity_ids(sheets, sheet_rows)
        .groupBy(SHEET_KEY)
        .agg(
            F.count("*").alias("distinct_ids"),
            F.when(F.count("*") == 1, F.max("entity_id")).alias("entity_id"),
        )
    )
    sheets_with_ids = sheets.join(sheet_entities, SHEET_KEY, "left").fillna(
        0, ["distinct_ids"]
    )
    return with_entity_kind(sheets_with_ids, register).withColumnRenamed(
        "may_file", "passed"
    )
