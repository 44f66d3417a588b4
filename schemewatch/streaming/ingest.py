"""Validate and stage workbooks as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schemewatch.filings import ROW_KEY, Filings
from schemewatch.operators.skew import lookup_join, bucket_by_serial
from schemewatch.plans.stage import validate_and_stage
from schemewatch.plans.validate import ValidationOptions
from schemewatch.register import Register
from schemewatch.staging.declarations import Declarations
from schemewatch.storage.scratch import checkpoint
from schemewatch.streaming import running
from schemewatch.warehouse import Run, Warehouse

_ROWS_PER_PAGE = 100
_MAX_ID_RANGES = 512
_MIN_ID_GAP_TO_SKIP = 16


def cluster_by_submission(sheet_rows: DataFrame, folder: str) -> None:
    """Append rows to a Parquet table, sorted by submission and in small pages, so `filter_arrived_rows` can skip most."""
    sorted_writer = sheet_rows.orderBy(ROW_KEY).write.option(
        "parquet.page.row.count.limit", _ROWS_PER_PAGE
    )
    sorted_writer.parquet(folder, mode="append")


def _compute_id_ranges(submissions: DataFrame) -> list[list[int]]:
    """Cover all submission ids with at most _MAX_ID_RANGES ranges, split by quantile so sparse ids each get their own."""
    percentiles = ", ".join(f"{i / _MAX_ID_RANGES}D" for i in range(1, _MAX_ID_RANGES))
    boundaries = submissions.agg(
        F.percentile_approx("submission_id", F.expr(f"array({percentiles})"))
    ).scalar()
    bucket = F.size(
        F.filter("cuts", lambda boundary: boundary < F.col("submission_id"))
    )
    submissions = submissions.withColumn("cuts", boundaries).withColumn(
        "bucket", bucket
    )
    buckets = submissions.groupBy("bucket").agg(
        F.array(F.min("submission_id"), F.max("submission_id")).alias("ids")
    )
    ranges = []
    for low, high in sorted(row.ids for row in buckets.collect()):
        if ranges and low - ranges[-1][1] <= _MIN_ID_GAP_TO_SKIP:
            low = ranges.pop()[0]
        ranges.append([low, high])
    return ranges


def _build_range_predicate(ranges: list[list[int]]) -> str:
    """Build a SQL predicate for the id ranges as a balanced OR tree, since a deep chain would overflow the optimiser's stack."""
    if len(ranges) > 1:
        return f"({_build_range_predicate(ranges[::2])} OR {_build_range_predicate(ranges[1::2])})"
    return (
        "(submission_id >= {}L AND submission_id <= {}L)".format(*ranges[0])
        if ranges
        else "false"
    )


def filter_arrived_rows(sheet_rows: DataFrame, submissions: DataFrame) -> DataFrame:
    """Filter rows to the given submissions and checkpoint the result. Parquet skips pages outside their id ranges."""
    candidate_rows = sheet_rows.where(
        _build_range_predicate(_compute_id_ranges(submissions))
    )
    ids = submissions.select("submission_id")
    return checkpoint(
        lookup_join(
            candidate_rows,
            ids,
            ["submission_id"],
            bucket_by_serial("row_no"),
            "left_semi",
        )
    )


def start_submission_stream(
    warehouse: Warehouse,
    submissions: DataFrame,
    sheet_rows: Callable[[], DataFrame],
    register: Callable[[], Register],
    declarations: Declarations | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run the validation and staging jobs on a stream of submissions.

    Each micro-batch is a run named after its batch id, so it can simply be restarted if interrupted, and the ledger
    deduplicates against all previously staged content. `sheet_rows` and `register` are called for every batch to get
    current data. A submission's rows must be written before the submission arrives.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run = Run(f"ingest-{batch_id}")
        rows = filter_arrived_rows(sheet_rows(), batch)
        options = ValidationOptions(export_logs=False)
        validate_and_stage(
            warehouse, run, Filings(batch, rows), register(), options, declarations
        )

    return running.start(
        submissions, process_batch, f"{warehouse.root}/intake/progress", every
    )


def summarise_staged_contents(warehouse: Warehouse) -> DataFrame:
    """Summarise each fingerprint in the ledger: its valid copy count, lowest and staged submission ids, and staged rows."""
    valid_submissions = warehouse.validated.read().where(
        "sound AND NOT columns_collide"
    )
    row_counts = warehouse.stage.origins().groupBy("submission_id").count()
    fingerprint_stats = (
        valid_submissions.join(row_counts, "submission_id", "left")
        .groupBy("fingerprint")
        .agg(
            F.min("submission_id").alias("lowest_submission_id"),
            F.count("*").alias("copies"),
            F.expr("coalesce(sum(count), 0) AS staged_rows"),
        )
    )
    return fingerprint_stats.join(warehouse.ledger.read(), "fingerprint").selectExpr(
        "lowest_submission_id",
        "copies",
        "submission_id AS staged_submission_id",
        "staged_rows",
    )
