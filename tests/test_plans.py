"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from schemewatch.datasets import CONTRIBUTIONS
from schemewatch.mart import queries as mart
from schemewatch.operators.batches import summarise_batches
from schemewatch.plans import queries as plans
from schemewatch.scoring import queries as scoring
from schemewatch.scoring.inputs import AggregationRequest, run_aggregations
from schemewatch.sources.extract import Extract
from schemewatch.validation.gate import validate_workbooks
from schemewatch.validation.mandatory import get_mandatory_rules
from tests.support import assert_same_rows, get_query_plan


def find_parquet_scans(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Scan parquet.*?ReadSchema: .*?\n", plan, re.S)


def test_indicator_scan_pushes_down_dataset_filter_and_prunes_fields(
    spark, sample_extract
):
    [scan] = [
        scan
        for scan in find_parquet_scans(
            get_query_plan(scoring.receivables(spark, sample_extract))
        )
        if "d0301" in scan
    ]
    assert "EqualTo(dataset,0301)" in scan
    assert re.findall(r"d\d{4}:struct<(.*?)>", scan) == [
        "total_aum:decimal(24,6),investment_receivables:decimal(24,6)"
    ]


def test_aggregations_with_same_dataset_and_grain_share_one_scan(spark, sample_extract):
    extract = Extract(spark, sample_extract)
    extract_spy = Mock(wraps=extract, spark=spark)
    requests = [
        AggregationRequest(CONTRIBUTIONS, {"figure": agg_fn("contribution_amount")})
        for agg_fn in (F.sum, F.max)
    ]
    summaries = run_aggregations(extract_spy, requests)
    extract_spy.stacked.assert_called_once_with([CONTRIBUTIONS])
    for request in requests:
        assert not find_parquet_scans(get_query_plan(summaries[request]))
        assert_same_rows(
            summaries[request],
            summarise_batches(extract.returns(CONTRIBUTIONS), request.measures),
        )


def test_validation_scans_sheet_rows_twice_and_cells_once(
    spark, sample_extract, monkeypatch
):
    def record_plan_and_checkpoint(df):
        recorded_plans.append(get_query_plan(df))
        return original_checkpoint(df)

    extract = Extract(spark, sample_extract)
    recorded_plans = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", record_plan_and_checkpoint)
    record_plan_and_checkpoint(
        validate_workbooks(
            extract.filings,
            get_mandatory_rules(extract.table("field_rules")),
            extract.register,
        )
    )
    sheet_row_scans = [
        scan
        for plan in recorded_plans
        for scan in find_parquet_scans(plan)
        if "row_no" in scan
    ]
    assert sorted("cells" in scan for scan in sheet_row_scans) == [False, True]
