"""Queries that compute scores and statistics from the staged returns in an extract."""

from pyspark.sql import DataFrame, SparkSession

from schemewatch.functions.periods import Period
from schemewatch.scoring import conduct, operational, prudential
from schemewatch.scoring.indicator import compute_current_scores, compute_score_history
from schemewatch.scoring.reporting_periods import (
    find_missing_returns,
    get_latest_batches,
)
from schemewatch.sources.extract import Extract

# Default scoring period for schemes that have never been sanctioned.
REPORTING_PERIOD = Period(2024, "June")


def late_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 1: whether any contribution for the current month was received after the 14th."""
    return compute_current_scores(
        Extract(spark, data_dir), conduct.late_contributions()
    )


def unpaid_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 2: complaints about unpaid contributions per employer in the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), conduct.unpaid_contributions()
    )


def mis_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 3: advertising found misleading in the current quarter."""
    return compute_current_scores(Extract(spark, data_dir), conduct.mis_selling())


def poor_communication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 4: complaints about a lack of communication in the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), conduct.poor_communication()
    )


def inaccurate_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 5: complaints about inaccurate information in the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), conduct.inaccurate_information()
    )


def retiree_communication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 6: upcoming retirees' complaints about communication in the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), conduct.retiree_communication()
    )


def unresolved_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 7: complaints carried into the next month within the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), conduct.unresolved_complaints()
    )


def benchmark_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 8: deviation of the current month's net return from the benchmark."""
    return compute_current_scores(
        Extract(spark, data_dir), prudential.benchmark_deviation()
    )


def unit_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 9: whether the unit price changed during the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), prudential.unit_price_change()
    )


def allocation_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 10: asset classes above their allocation cap in the current month."""
    return compute_current_scores(
        Extract(spark, data_dir), prudential.allocation_limits()
    )


def impairment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 11: impaired holdings as a share of assets in the current month."""
    return compute_current_scores(Extract(spark, data_dir), prudential.impairment())


def receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 12: investment receivables as a percentage of assets in the current month."""
    return compute_current_scores(Extract(spark, data_dir), prudential.receivables())


def liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 13: ratio of holdings maturing within a year to projected withdrawals, for tiers 2 and 3."""
    return compute_current_scores(Extract(spark, data_dir), prudential.liquidity())


def aum_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 14: whether the custodian and fund manager report the same AUM as the scheme."""
    return compute_current_scores(
        Extract(spark, data_dir), prudential.aum_reconciliation()
    )


def accrued_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 15: the largest difference between reported and recomputed interest in the current month."""
    return compute_current_scores(
        Extract(spark, data_dir), prudential.accrued_interest()
    )


def fee_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 16: fees charged above their caps in the current month."""
    return compute_current_scores(Extract(spark, data_dir), prudential.fee_caps())


def suspense_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 17: month-over-month change in the suspense account balance."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.suspense_balance()
    )


def transfer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 18: the longest delay in allocating a transferred benefit in the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.transfer_delay()
    )


def uncredited_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 19: member accounts whose total is unchanged from the previous month."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.uncredited_returns()
    )


def payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 20: the longest benefit payment delay in the current month."""
    return compute_current_scores(Extract(spark, data_dir), operational.payment_delay())


def unknown_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 21: benefits paid to people who are neither members nor nominees."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.unknown_beneficiaries()
    )


def unclaimed_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 22: unclaimed benefits as a share of assets at the start of the current quarter."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.unclaimed_benefits()
    )


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 23: missing values in the current year's employer and member records."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.data_completeness()
    )


def cyber_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 24: findings in each trustee's current vulnerability tests."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.cyber_findings()
    )


def business_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator 25: availability, testing and remediation of each trustee's business continuity plan."""
    return compute_current_scores(
        Extract(spark, data_dir), operational.business_continuity()
    )


def backfill_complaint_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five quarterly complaint indicators for every reported quarter."""
    indicators = [
        conduct.unpaid_contributions(),
        conduct.poor_communication(),
        conduct.inaccurate_information(),
        conduct.retiree_communication(),
        conduct.unresolved_complaints(),
    ]
    return compute_score_history(Extract(spark, data_dir), indicators)


def backfill_portfolio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven monthly investment indicators for every reported period."""
    indicators = [
        prudential.benchmark_deviation(),
        prudential.allocation_limits(),
        prudential.impairment(),
        prudential.receivables(),
        prudential.liquidity(),
        prudential.aum_reconciliation(),
        prudential.accrued_interest(),
    ]
    return compute_score_history(Extract(spark, data_dir), indicators)


def backfill_operational_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contribution, account and payment indicators (1 and 17 to 22) for every reported period."""
    indicators = [
        conduct.late_contributions(),
        operational.suspense_balance(),
        operational.transfer_delay(),
        operational.uncredited_returns(),
        operational.payment_delay(),
        operational.unknown_beneficiaries(),
        operational.unclaimed_benefits(),
    ]
    return compute_score_history(Extract(spark, data_dir), indicators)


def current_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest batch and current period in every dataset."""
    return get_latest_batches(Extract(spark, data_dir).envelopes())


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly returns that registered schemes have not filed, with the responsible trustee."""
    extract = Extract(spark, data_dir)
    return find_missing_returns(extract.envelopes(), extract.register)
