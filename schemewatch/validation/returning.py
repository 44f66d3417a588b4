"""Export error reports for rejected workbooks: one CSV file per failing sheet, all written in a single job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.filings import SHEET_KEY
from schemewatch.operators.skew import bucket_by_serial, skew_join
from schemewatch.sources.spreadsheets import csv_chunks
from schemewatch.storage.text_files import write_text_files
from schemewatch.validation.reports import NO_ERROR_CODE, COMMON_ID_RESULT

ERROR_COLUMNS = ["ERROR_CODE", "ERROR_DESCRIPTION"]
# Tells spreadsheet programs that a file is UTF-8.
_BYTE_ORDER_MARK = "\ufeff"


def format_csv_record(cells: Column) -> Column:
    """Format cells as a CSV record. Every string is quoted, so only null produces an empty field."""
    quoted = F.transform(
        cells,
        lambda cell: F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        ),
    )
    return F.concat(F.array_join(quoted, ",", ""), F.lit("\r\n"))


def write_error_sheets(
    failing_sheets: DataFrame, report_rows: DataFrame, report_dir: str
) -> DataFrame:
    """Write `<area>/<submission_id>/sheet-<sheet_no>.csv` for each sheet, and return the sheets with that file_path.

    Each file contains the sheet's cleaned headers and data rows, with the error columns appended. Files are written
    lazily, when the result is evaluated. Paths contain no filer-supplied input.
    """
    path = F.format_string("%s/%d/sheet-%d.csv", "area", *SHEET_KEY)
    sheets = failing_sheets.withColumn("file_path", path)
    header = F.concat(
        F.lit(_BYTE_ORDER_MARK),
        format_csv_record(F.concat("headers", F.lit(ERROR_COLUMNS))),
    )
    rows = skew_join(
        report_rows,
        sheets.select(*SHEET_KEY, "file_path"),
        SHEET_KEY,
        bucket_by_serial("row_no"),
    )
    line = format_csv_record(F.concat("cells", F.array(*ERROR_COLUMNS)))
    lines = rows.select("file_path", "row_no", line).union(
        sheets.select("file_path", F.lit(None), header)
    )
    return sheets.join(write_text_files(lines, report_dir), "file_path")


def read_error_sheets(manifest: DataFrame, report_dir: str) -> DataFrame:
    """Read each row's CSV file and add its headers, report_rows and error_rows; all are null if file_path is null."""
    chunks = csv_chunks(manifest.select("file_path").dropna(), report_dir)
    error_rows = F.filter(
        "rows",
        lambda row: ~F.element_at(row["cells"], -2).isin(
            NO_ERROR_CODE, COMMON_ID_RESULT[0]
        ),
    )
    file_stats = chunks.groupBy("file_path").agg(
        F.max("headers").alias("headers"),
        F.sum(F.size("rows")).alias("report_rows"),
        F.sum(F.size(error_rows)).alias("error_rows"),
    )
    with_files = manifest.join(file_stats, "file_path")
    return with_files.unionByName(
        manifest.where("file_path IS NULL"), allowMissingColumns=True
    )
