"""Drill-downs and models over the staged returns in an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schemewatch import datasets
from schemewatch.analytics import contributions, drilldowns
from schemewatch.analytics.complaint_types import suggest_types
from schemewatch.analytics.exposure import compute_issuer_exposures
from schemewatch.analytics.forecast import forecast_late_remittances
from schemewatch.analytics.identities import build_identity_clusters
from schemewatch.analytics.peers import assign_peer_groups
from schemewatch.analytics.reconciliation import reconcile_members
from schemewatch.operators.frames import union_all
from schemewatch.sources.extract import Extract

# By default, complaints loaded before this time are used as training data.
TRAINING_CUTOFF = datetime(2024, 7, 1)


def withdrawals_by_benefit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each scheme's withdrawals by period and benefit type."""
    extract = Extract(spark, data_dir)
    return drilldowns.summarize_withdrawals_by_type(
        extract.returns(datasets.WITHDRAWALS), extract.register
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field null counts and fill rates for each entity's member and employer records."""
    extract = Extract(spark, data_dir)
    dataset_ids = (datasets.MEMBERS, datasets.EMPLOYERS)
    return union_all(
        drilldowns.compute_field_completeness(extract.returns(dataset), dataset)
        for dataset in dataset_ids
    )


def loose_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare normalized and exact type matches to show complaints the indicators miss due to spelling variants."""
    return drilldowns.count_misspelled_complaint_types(
        Extract(spark, data_dir).returns(datasets.COMPLAINTS)
    )


def unit_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit price changes between consecutive valuations over each scheme's full history."""
    return drilldowns.compute_price_changes(
        Extract(spark, data_dir).returns(datasets.VALUATIONS)
    )


def uncredited_member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months with an unchanged account balance (drill-down for indicator 19)."""
    return drilldowns.find_unchanged_balance_periods(
        Extract(spark, data_dir).returns(datasets.ACCRUED_BENEFITS)
    )


def contribution_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes in restated contribution returns and the double counting in the all-batch statistic."""
    return contributions.find_restatements(
        Extract(spark, data_dir).returns(datasets.CONTRIBUTIONS)
    )


def employer_late_remittances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score late contributions per scheme, period and employer."""
    return contributions.summarize_employer_remittances(
        Extract(spark, data_dir).returns(datasets.CONTRIBUTIONS)
    )


def reconcile_member_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile contributions received against amounts credited, per member and month."""
    extract = Extract(spark, data_dir)
    return reconcile_members(
        extract.returns(datasets.CONTRIBUTIONS),
        extract.returns(datasets.ACCRUED_BENEFITS),
    )


def distinct_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contributor counts per tier and sector-wide, by month, quarter and year."""
    extract = Extract(spark, data_dir)
    return contributions.estimate_distinct_contributors(
        extract.returns(datasets.CONTRIBUTIONS), extract.register
    )


def contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of contributions per period, as a baseline for outlier detection."""
    return contributions.estimate_amount_quantiles(
        Extract(spark, data_dir).returns(datasets.CONTRIBUTIONS)
    )


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ID cards by shared social security numbers to detect reissued, mistyped and fictitious identities."""
    return build_identity_clusters(
        Extract(spark, data_dir).returns(datasets.CONTRIBUTIONS)
    )


def late_remittance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employer's probability of remitting late in the latest month, based on earlier months."""
    return forecast_late_remittances(employer_late_remittances(spark, data_dir))


def allocation_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schemes into four peer groups by asset allocation, with each scheme's distance from its centroid."""
    extract = Extract(spark, data_dir)
    return assign_peer_groups(extract.returns(datasets.PORTFOLIO), extract.register)


def complaint_type_suggestions(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a type for each new complaint using a model trained on earlier complaint descriptions."""
    return suggest_types(
        Extract(spark, data_dir).returns(datasets.COMPLAINTS), training_cutoff
    )


def issuer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector-wide exposure per issuer and period, and identify the scheme with the highest concentration."""
    extract = Extract(spark, data_dir)
    return compute_issuer_exposures(
        extract.returns(datasets.HOLDINGS), extract.register
    )
