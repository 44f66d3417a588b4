"""Match each rejected return to the accepted workbook that replaced it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.filings import (
    SHEET_KEY,
    Filings,
    arrival_order,
    get_data_rows,
    get_dataset_sheets,
)
from schemewatch.functions.cells import cell_at, header_position
from schemewatch.functions.parsing import parse_whole_number
from schemewatch.functions.periods import YEAR
from schemewatch.operators.batches import PERIOD_KEY
from schemewatch.operators.ranking import with_row_number
from schemewatch.operators.skew import BUCKET
from schemewatch.storage.scratch import checkpoint
from schemewatch.validation import outcomes

RETURN_KEY = ["sheet_name", *PERIOD_KEY]
_SHEETS_PER_PIECE = 4096


def _returns(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Derive each dataset sheet's return key: its name and its first non-null entity, year and period."""
    positions = {f"{name}_at": header_position("headers", name) for name in PERIOD_KEY}
    sheets = checkpoint(
        get_dataset_sheets(workbooks, "received_at", "accepted")
        .withColumns(positions)
        .drop("headers")
    )

    def first_non_null(name: str) -> Column:
        cell = cell_at(f"{name}_at")
        return F.min_by(cell, F.when(cell.isNotNull(), F.col("row_no"))).alias(name)

    period_keys = (
        get_data_rows(sheets, sheet_rows)
        .groupBy(SHEET_KEY)
        .agg(*map(first_non_null, PERIOD_KEY))
    )
    return checkpoint(
        sheets.join(period_keys, SHEET_KEY, "left").withColumn(
            YEAR, parse_whole_number(YEAR)
        )
    )


def _with_accepted_matches(returns: DataFrame) -> DataFrame:
    """Add `next_match` and `first_match`: the arrival order of the next and first accepted sheets with the same key.

    Sheets are bucketed by arrival order so that a frequently resubmitted return cannot skew a window partition.
    """
    numbered = with_row_number(returns, ["received_at", *SHEET_KEY], "place")
    rows = numbered.withColumns(
        {
            BUCKET: F.expr(f"place div {_SHEETS_PER_PIECE}"),
            "match": F.when(F.col("accepted"), arrival_order()),
        }
    )
    return_window = Window.partitionBy(RETURN_KEY)
    later_buckets_window = return_window.orderBy(F.desc(BUCKET)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_bucket_window = Window.partitionBy(*RETURN_KEY, BUCKET).orderBy(F.desc("place"))
    buckets = rows.groupBy(*RETURN_KEY, BUCKET).agg(F.min("match").alias("earliest"))
    earliest = F.min("earliest")
    buckets = buckets.withColumns(
        {
            "beyond": earliest.over(later_buckets_window),
            "first_match": earliest.over(return_window),
        }
    )
    joined = rows.join(buckets, [*RETURN_KEY, BUCKET], "left")
    return joined.withColumn(
        "next_match", F.coalesce(F.min("match").over(in_bucket_window), "beyond")
    )


def track_resubmissions(routed: DataFrame, filings: Filings) -> DataFrame:
    """Return the status, replacement and days open for each dataset sheet of the INVALID workbooks in `routed`.

    For outstanding returns, days_open is measured up to the date of the latest submission.
    """
    is_accepted = outcomes.VALID.applies() & ~F.col("columns_collide")
    workbooks = routed.withColumn("accepted", is_accepted).where(
        F.col("accepted") | (F.col("status") == "INVALID")
    )
    rejected = _with_accepted_matches(_returns(workbooks, filings.sheet_rows)).where(
        "NOT accepted"
    )
    status = (
        F.when(F.greatest(*map(F.isnull, RETURN_KEY)), "UNIDENTIFIED")
        .when(F.isnotnull("next_match"), "REPLACED")
        .when(F.isnotnull("first_match"), "EARLIER_STANDS")
        .otherwise("OUTSTANDING")
    )
    replacement = F.when(F.col("status") == "REPLACED", F.col("next_match"))
    latest_received_at = filings.submissions.agg(F.max("received_at")).scalar()
    open_until = F.when(F.col("status") == "OUTSTANDING", latest_received_at).otherwise(
        replacement["received_at"]
    )
    return rejected.withColumn("status", status).select(
        *SHEET_KEY,
        *RETURN_KEY,
        "status",
        replacement["submission_id"].alias("replaced_by"),
        F.datediff(open_until, "received_at").alias("days_open"),
    )
