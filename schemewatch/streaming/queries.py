"""Queries that run a streaming job over an extract until it has caught up, then return its stored output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.filings import SHEET_ROW_SCHEMA, SUBMISSION_SCHEMA
from schemewatch.functions.periods import timestamp_ntz_literal
from schemewatch.sources.extract import Extract
from schemewatch.staging.queries import SECOND_LOAD_FROM
from schemewatch.storage.scratch import new_scratch_path
from schemewatch.streaming.complaint_scores import ComplaintScores
from schemewatch.streaming.contribution_totals import ContributionTotals
from schemewatch.streaming.ingest import (
    cluster_by_submission,
    start_submission_stream,
    summarise_staged_contents,
)
from schemewatch.warehouse import Warehouse


def contribution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contribution totals per entity and period, for the latest batch and across all batches."""
    totals = ContributionTotals(spark, new_scratch_path(spark, "contribution-totals"))
    totals.follow(Extract(spark, data_dir).stream("contributions")).awaitTermination()
    return totals.read()


def complaint_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheme's current scores for indicators 4, 5 and 6."""
    scores = ComplaintScores(spark, new_scratch_path(spark, "complaint-scores"))
    extract = Extract(spark, data_dir)
    scores.follow(extract.stream("complaints")).awaitTermination()
    return scores.read(extract.register)
