"""Content fingerprints that identify duplicate workbooks regardless of file name.

A workbook's content is its sequence of dataset sheets, each with its cleaned headers and ordered data rows. Blank rows
and row numbers are ignored. SHA-256 is applied hierarchically: to each row, each block of consecutive row digests, each
sheet's blocks and each workbook's sheets. Every level is order-sensitive, yet no task has to hold an entire large sheet.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.filings import (
    SHEET_KEY,
    Filings,
    get_data_rows,
    get_dataset_sheets,
    is_dataset_sheet,
    is_readable,
)
from schemewatch.functions.cells import clean_headers
from schemewatch.functions.filenames import file_name
from schemewatch.functions.text import as_column
from schemewatch.operators.frames import union_all
from schemewatch.operators.skew import BUCKET
from schemewatch.storage.scratch import checkpoint

# Part of the hashing scheme: changing it would invalidate the fingerprints of large sheets in existing ledgers.
ROWS_PER_BLOCK = 4096
_DIGEST_LENGTH = 64

# An aggregate function that can merge its own partial results (e.g. sum, min or max) and the column to aggregate.
Measure = tuple[Callable[[Column | str], Column], Column]


def _hash_value(value: Column | str) -> Column:
    """Hash a value as JSON, which preserves cell boundaries and distinguishes null from any string."""
    return F.sha2(F.to_json(value), 256)


def _concat_digests(digest: Column | str, order_by: str) -> Column:
    """Return an aggregate expression that concatenates digests sorted by `order_by`."""
    return F.concat_ws(
        "",
        F.sort_array(
            F.collect_list(F.struct(order_by, as_column(digest).alias("text")))
        )["text"],
    )


def _compute_block_digests(buckets: DataFrame) -> DataFrame:
    """Regroup row digests from buckets (by row number) into blocks (by position among data rows) and hash each block."""
    preceding_window = (
        Window.partitionBy(SHEET_KEY)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = buckets.select(
        *SHEET_KEY, BUCKET, F.sum("data_rows").over(preceding_window).alias("offset")
    ).dropna()
    with_offsets = buckets.join(offsets, [*SHEET_KEY, BUCKET], "left").fillna(
        0, ["offset"]
    )
    blocks = F.expr(
        f"explode(sequence(offset div {ROWS_PER_BLOCK}, (offset + data_rows - 1) div {ROWS_PER_BLOCK}))"
    )
    end = ((F.col("block") + 1) * ROWS_PER_BLOCK - F.col("offset")) * _DIGEST_LENGTH
    start = F.greatest(end - ROWS_PER_BLOCK * _DIGEST_LENGTH, F.lit(0))
    digest_slice = F.substr(
        "digests", (start + 1).cast("int"), (end - start).cast("int")
    )
    by_block = with_offsets.withColumn("block", blocks).groupBy(*SHEET_KEY, "block")
    return by_block.agg(
        F.sha2(_concat_digests(digest_slice, BUCKET), 256).alias("block_digest")
    )


def compute_sheet_digests(
    sheets: DataFrame,
    sheet_rows: DataFrame,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Replace each sheet's headers with a sheet_digest, and add its data_rows count and any `measures` over those rows.

    Layouts are computed once and cells are scanned once; all later steps operate on their digests.
    """
    measures = {"data_rows": (F.sum, F.lit(1)), **(measures or {})}
    layouts = checkpoint(
        sheets.withColumn("sheet_digest", _hash_value("headers")).drop("headers")
    )
    by_bucket = get_data_rows(layouts, sheet_rows).groupBy(*SHEET_KEY, BUCKET)
    partial_aggs = (
        agg_func(value).alias(name) for name, (agg_func, value) in measures.items()
    )
    buckets = checkpoint(
        by_bucket.agg(
            _concat_digests(_hash_value("cells"), "row_no").alias("digests"),
            *partial_aggs,
        )
    )

    final_aggs = (
        agg_func(name).alias(name) for name, (agg_func, _) in measures.items()
    )
    by_sheet = union_all(
        [buckets.drop("digests"), _compute_block_digests(buckets)]
    ).groupBy(SHEET_KEY)
    aggregated = layouts.join(
        by_sheet.agg(
            _concat_digests("block_digest", "block").alias("blocks"), *final_aggs
        ),
        SHEET_KEY,
        "left",
    )
    return aggregated.withColumn(
        "sheet_digest", F.sha2(F.concat_ws("", "sheet_digest", "blocks"), 256)
    ).drop("blocks")


def collect_sheet_digests() -> Column:
    """Return an aggregate expression that concatenates a workbook's sheet digests in sheet order."""
    return _concat_digests("sheet_digest", "sheet_no").alias("sheet_digests")


def workbook_fingerprint() -> Column:
    """Compute a workbook's fingerprint from sheet_digests, a column that is null if it has no dataset sheets."""
    return F.sha2(F.concat_ws("", "sheet_digests"), 256).alias("fingerprint")


def to_ledger_entries(workbooks: DataFrame) -> DataFrame:
    """Project submissions to the ledger schema. The input must include data_rows and fingerprint."""
    sheets = F.coalesce(F.filter("sheets", is_dataset_sheet), F.array())
    return workbooks.select(
        "submission_id",
        file_name().alias("file_name"),
        "received_at",
        "created_at",
        "modified_at",
        sheets["sheet_name"].alias("sheet_names"),
        F.transform(
            sheets,
            lambda sheet: F.concat_ws(
                "", clean_headers(F.slice(sheet["headers"], 1, 5))
            ),
        ).alias("first_five_columns"),
        "data_rows",
        "fingerprint",
    )


def fingerprint_workbooks(filings: Filings) -> DataFrame:
    """Return the readable workbooks with their data_rows count and fingerprint."""
    sheets = compute_sheet_digests(
        get_dataset_sheets(filings.submissions).drop("sheet_name"), filings.sheet_rows
    )
    per_workbook = sheets.groupBy("submission_id").agg(
        F.sum("data_rows").alias("data_rows"), collect_sheet_digests()
    )
    workbooks = filings.submissions.where(is_readable()).join(
        per_workbook, "submission_id", "left"
    )
    return (
        workbooks.select("*", workbook_fingerprint())
        .drop("sheet_digests")
        .fillna(0, ["data_rows"])
    )
