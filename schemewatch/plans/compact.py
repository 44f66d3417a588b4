"""Small-file compaction job for the staging layer, and control totals to verify that it leaves the data unchanged."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.filings import SHEET_KEY
from schemewatch.functions.parsing import AMOUNT_TYPE
from schemewatch.operators.batches import ENTITY, LOAD_TIME
from schemewatch.operators.frames import run_concurrently, union_all
from schemewatch.staging.pruning import LOAD_TICK
from schemewatch.staging.stage import LOAD_ORDER
from schemewatch.storage import compaction
from schemewatch.storage.tables import LoadFolders
from schemewatch.warehouse import Warehouse


def _sort_orders(warehouse: Warehouse) -> list[tuple[LoadFolders, Sequence[str]]]:
    """Return the tables that every run appends to, each with the sort columns that later runs use for lookups."""
    return [
        (warehouse.stage.tables, LOAD_ORDER),
        (warehouse.stage.index, ["dataset", LOAD_TICK]),
        (warehouse.ledger, ["fingerprint"]),
        (warehouse.staged_sheets, SHEET_KEY),
        (warehouse.arrivals, ["file_path"]),
    ]


def compact_stage(
    warehouse: Warehouse, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> None:
    """Compact small loads into files of about `target_bytes`, preserving each row's values, load and order."""
    steps = (
        partial(compaction.compact, table, order, target_bytes)
        for table, order in _sort_orders(warehouse)
    )
    run_concurrently(warehouse.spark, steps)


def compaction_log(warehouse: Warehouse) -> DataFrame:
    """Return each table's load, file, row and byte counts before and after every compaction."""
    return union_all(
        compaction.get_compaction_history(table) for table, _ in _sort_orders(warehouse)
    )


def list_retired_folders(warehouse: Warehouse) -> list[str]:
    """List the superseded folders that no job reads any more. Deleting them is left to the storage administrator."""
    return [
        folder
        for table, _ in _sort_orders(warehouse)
        for folder in compaction.list_superseded_folders(table)
    ]


def _case_by_dataset(expressions: dict[str, str]) -> Column:
    cases = " ".join(
        f"WHEN '{code}' THEN {expression}" for code, expression in expressions.items()
    )
    return F.expr(f"CASE dataset {cases} END")


def control_totals(records: DataFrame) -> DataFrame:
    """Return each batch's sequence number per dataset and entity, row count, non-null field count and amount total."""
    non_null_exprs, amount_exprs = {}, {}
    for code, fields in datasets.FIELDS.items():
        non_null_exprs[code] = " + ".join(
            f"int(d{code}.{name} IS NOT NULL)" for name in fields
        )
        if amount_cols := [
            f"d{code}.{name}"
            for name, data_type in fields.items()
            if data_type == AMOUNT_TYPE
        ]:
            total = " + ".join(f"coalesce({amount}, 0)" for amount in amount_cols)
            amount_exprs[code] = (
                f"if(coalesce({', '.join(amount_cols)}) IS NULL, NULL, CAST({total} AS decimal(28,6)))"
            )
    rows = records.withColumns(
        {
            "filled": _case_by_dataset(non_null_exprs),
            "amounts": _case_by_dataset(amount_exprs),
        }
    )
    batches = rows.groupBy("dataset", ENTITY, LOAD_TIME).agg(
        F.count("*").alias("batch_rows"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.expr("coalesce(sum(filled), 0) AS filled_fields"),
        F.sum("amounts").alias("number_total"),
    )
    batch_no = F.row_number().over(
        Window.partitionBy("dataset", ENTITY).orderBy(LOAD_TIME)
    )
    return batches.select(
        *batches.columns[:3], batch_no.alias("batch_no"), *batches.columns[3:]
    )
