"""Parsed workbooks: one record per file with its sheet headers, and one per spreadsheet row with its cells."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.datasets import SHEET_PREFIX
from schemewatch.functions.cells import clean_headers, pad_or_truncate, has_value
from schemewatch.functions.filenames import is_csv, is_xlsx
from schemewatch.operators.frames import as_struct
from schemewatch.operators.skew import (
    BUCKET,
    join_by_bucket,
    lookup_join,
    bucket_by_serial,
)
from schemewatch.storage.scratch import checkpoint

SHEETS_TYPE = "array<struct<sheet_name:string,headers:array<string>>>"
SUBMISSION_SCHEMA = (
    "submission_id bigint, file_path string, received_at timestamp_ntz, created_at timestamp_ntz, "
    f"modified_at timestamp_ntz, read_error string, sheets {SHEETS_TYPE}"
)
SHEET_ROW_SCHEMA = "submission_id bigint, sheet_no int, row_no int, cells array<string>"

SHEET_KEY = ["submission_id", "sheet_no"]
ROW_KEY = [*SHEET_KEY, "row_no"]

# Large sheets are processed in chunks of this many consecutive rows.
ROWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Filings:
    submissions: DataFrame
    sheet_rows: DataFrame

    @classmethod
    def from_parts(cls, combined_df: DataFrame) -> "Filings":
        """Split a combined DataFrame into submissions and sheet rows using its `part` column."""
        return cls(
            combined_df.where("part = 'submissions'").select(
                as_struct(SUBMISSION_SCHEMA).names
            ),
            combined_df.where("part = 'sheet_rows'").select(
                as_struct(SHEET_ROW_SCHEMA).names
            ),
        )


def arrival_order() -> Column:
    """Return the sort key that orders submissions by arrival time, breaking ties by submission_id."""
    return F.struct("received_at", "submission_id")


def is_readable() -> Column:
    return (is_xlsx() | is_csv()) & F.col("read_error").isNull()


def is_dataset_sheet(sheet: Column) -> Column:
    return sheet["sheet_name"].startswith(SHEET_PREFIX)


def sheet_layout_columns(sheet: Column) -> list[Column]:
    """Return the normalized `headers` and the header count (`width`) for an element of `sheets`."""
    headers = F.coalesce(sheet["headers"], F.array().cast("array<string>"))
    return [clean_headers(headers).alias("headers"), F.size(headers).alias("width")]


def get_dataset_sheets(
    submissions_df: DataFrame, *extra_cols: str, by_key: bool = True
) -> DataFrame:
    """Return one row per readable dataset sheet, with its key, sheet_name, headers, width and `extra_cols`.

    The next step is nearly always a join on the sheet key, so `by_key` performs that shuffle before header
    normalization. Headers compress so well that the scan has too few partitions to parallelize that work.
    """
    exploded_sheet = F.posexplode("sheets").alias("tab", "sheet")
    exploded_df = submissions_df.where(is_readable()).select(
        "submission_id", *extra_cols, exploded_sheet
    )
    sheets_df = exploded_df.where(is_dataset_sheet(F.col("sheet"))).withColumn(
        "sheet_no", F.col("tab") + 1
    )
    sheets_df = sheets_df.repartition(*SHEET_KEY) if by_key else sheets_df
    return sheets_df.select(
        *SHEET_KEY,
        "sheet.sheet_name",
        *sheet_layout_columns(F.col("sheet")),
        *extra_cols,
    )


def materialize_sheet_rows(rows_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Checkpoint the rows of a small subset of sheets so that later steps avoid shuffling all rows."""
    return checkpoint(
        lookup_join(
            rows_df,
            sheets_df.select(SHEET_KEY),
            SHEET_KEY,
            bucket_by_serial("row_no"),
            "semi",
        )
    )


def get_sheet_rows(
    sheets_df: DataFrame, rows_df: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the given sheets' rows with one cell per header, the BUCKET column and all columns of `sheets_df`."""
    bucket = F.floor(F.col("row_no") / ROWS_PER_CHUNK)
    # Force a sort-merge join: cells and headers compress so well that Spark would underestimate and broadcast them.
    joined_df = join_by_bucket(
        rows_df.withColumn(BUCKET, bucket).hint("merge"),
        sheets_df,
        SHEET_KEY,
        tasks=tasks,
    )
    return joined_df.withColumn("cells", pad_or_truncate("cells", "width"))


def get_data_rows(
    sheets_df: DataFrame, rows_df: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return the non-blank rows from `get_sheet_rows`."""
    return get_sheet_rows(sheets_df, rows_df, tasks).where(has_value("cells"))
