"""Mart tables and ratings computed from the stored results in an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.mart import ratings, star
from schemewatch.mart.latest import latest_scores, merge_scores
from schemewatch.operators.ranking import max_or_default
from schemewatch.sources.extract import Extract
from schemewatch.warehouse import Warehouse


def scheme_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered scheme with its type, trustee, custodian and fund manager."""
    return star.scheme_dimension(Extract(spark, data_dir).register)


def statistic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each statistic across all schemes, per calculation run."""
    return star.statistic_totals(Extract(spark, data_dir).history)


def latest_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores after upserting the earlier runs, then the latest run, then replaying the latest run."""
    history = Extract(spark, data_dir).history
    table = Warehouse.scratch(spark).business.latest_scores
    is_latest_run = F.col("calculation_id") == max_or_default(
        history, "calculation_id", 0
    )
    for batch_filter in (~is_latest_run, is_latest_run, is_latest_run):
        merge_scores(table, history.where(batch_filter))
    return latest_scores(table)


def sector_statistics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each statistic by scheme type, tier, trustee and for the whole sector, per run."""
    extract = Extract(spark, data_dir)
    return ratings.sector_rollup(extract.history, extract.register)


def weighted_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's weighted score per risk category and overall, for every run."""
    return ratings.risk_profiles(Extract(spark, data_dir).history)


def scheme_impact_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheme's impact band per run, based on its share of the sector's assets and members."""
    return ratings.impact_bands(Extract(spark, data_dir).history)


def net_risk_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one supervisory rating per scheme from weighted scores, mitigation, scheme type and impact."""
    extract = Extract(spark, data_dir)
    return ratings.net_risk_ratings(extract.history, extract.register)
