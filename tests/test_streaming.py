"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from schemewatch.mart import sql as mart_sql
from schemewatch.mart.latest import latest_scores, merge_scores
from schemewatch.sources.extract import SCHEMAS, Extract
from schemewatch.storage.tables import LoadFolders
from schemewatch.streaming import ingest, sql
from schemewatch.streaming.complaint_scores import ComplaintScores
from schemewatch.streaming.contribution_totals import ContributionTotals
from schemewatch.streaming.ingest import (
    cluster_by_submission,
    start_submission_stream,
    filter_arrived_rows,
)
from tests.support import assert_same_rows, collect_rows, count_rows_read, run_sql


@pytest.fixture
def extract(spark, messy_extract) -> Extract:
    return Extract(spark, messy_extract)


@pytest.fixture
def deliver(spark, extract, tmp_path, monkeypatch):
    """Return a helper that streams a table in three random batches. The second fails after a write and is retried."""

    def stream_in_batches(table_name: str, start_query, failing_table: str) -> None:
        landing_dir = f"{tmp_path}/landing"
        original_save = LoadFolders._save

        def save_and_fail(folders, writer, load):
            original_save(folders, writer, load)
            if failing_table in folders.path:
                raise OSError("lost the cluster")

        for batch_index, batch_df in enumerate(
            extract.table(table_name).randomSplit([1.0] * 3, seed=1)
        ):
            batch_df.write.parquet(landing_dir, mode="append")
            stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
                landing_dir
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost the cluster"
                ):
                    patch.setattr(LoadFolders, "_save", save_and_fail)
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return stream_in_batches


def test_contribution_totals_match_batch_result(spark, extract, tmp_path, deliver):
    totals = ContributionTotals(spark, f"{tmp_path}/state")
    deliver("contributions", totals.follow, failing_table="state/totals")
    assert sorted(totals.table.loads()) == ["0", "1", "2"]
    assert_same_rows(totals.read(), run_sql(extract.folder, sql.CONTRIBUTION_TOTALS))


def test_running_stream_picks_up_new_files(spark, extract, tmp_path):
    totals = ContributionTotals(spark, f"{tmp_path}/state")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = totals.follow(
        spark.readStream.schema(SCHEMAS["contributions"]).parquet(str(landing_dir)),
        every="1 second",
    )
    try:
        for batch_df in extract.table("contributions").randomSplit([1.0, 1.0], seed=3):
            batch_df.write.parquet(str(landing_dir), mode="append")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(totals.read(), run_sql(extract.folder, sql.CONTRIBUTION_TOTALS))


def test_complaint_scores_match_batch_result(spark, extract, tmp_path, deliver):
    scores = ComplaintScores(spark, f"{tmp_path}/state")
    deliver("complaints", scores.follow, failing_table="state/tallies")
    assert_same_rows(
        scores.read(extract.register), run_sql(extract.folder, sql.COMMUNICATION_SCORES)
    )


def test_validation_receives_only_current_batch_rows_when_ids_are_out_of_order(
    spark, extract, warehouse, tmp_path, monkeypatch
):
    def record_batch(warehouse, run, filings, *args):
        batches.append(
            (
                collect_rows(filings.submissions, "submission_id"),
                collect_rows(filings.sheet_rows),
            )
        )

    batches = []
    all_rows = collect_rows(extract.filings.sheet_rows)
    monkeypatch.setattr(ingest, "validate_and_stage", record_batch)
    extract.filings.submissions.repartition(4).write.parquet(f"{tmp_path}/landing")
    rate_limited_reader = spark.readStream.schema(SCHEMAS["submissions"]).option(
        "maxFilesPerTrigger", 1
    )
    stream_df = rate_limited_reader.parquet(f"{tmp_path}/landing")
    start_submission_stream(
        warehouse, stream_df, lambda: extract.filings.sheet_rows, lambda: None
    ).awaitTermination()
    assert len(batches) == 4
    for submission_ids, batch_rows in batches:
        assert batch_rows == [row for row in all_rows if row[:1] in submission_ids]


def test_batch_with_sparse_ids_skips_most_history_rows(spark, tmp_path):
    history_df = spark.range(200_000).selectExpr(
        "id div 10 AS submission_id", "1 AS sheet_no", "int(id % 10) AS row_no"
    )
    cluster_by_submission(history_df, f"{tmp_path}/rows")
    clustered_df = spark.read.parquet(f"{tmp_path}/rows")
    batch_df = (
        spark.range(7, 20_000, 400)
        .union(spark.range(10**12, 10**12 + 1))
        .toDF("submission_id")
    )
    assert (
        500
        <= count_rows_read(spark, lambda: filter_arrived_rows(clustered_df, batch_df))
        <= 10_000
    )


def test_latest_scores_are_independent_of_batch_boundaries(extract, warehouse):
    table = warehouse.business.latest_scores
    for batch_df in extract.history.randomSplit([1.0] * 3, seed=2):
        merge_scores(table, batch_df)
    assert_same_rows(
        latest_scores(table), run_sql(extract.folder, mart_sql.LATEST_SCORES_SQL)
    )
    merge_scores(table, extract.history)
    assert table.has(4) and table.read([4]).isEmpty()
