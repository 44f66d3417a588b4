"""Indicators 8 to 16: investment, valuation and fee risks of a scheme's assets."""

from collections.abc import Mapping
from decimal import Decimal
from operator import gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.functions.bands import (
    Ratio,
    at_most,
    score_by_bands,
    below,
    exactly,
    count_true,
    zero_tolerance_score,
)
from schemewatch.functions.parsing import days_between
from schemewatch.functions.periods import PERIOD_LABEL, YEAR, Grain
from schemewatch.operators.batches import (
    ENTITY,
    LOAD_TIME,
    PERIOD_KEY,
    first_in_batch,
    aggregate_by_period,
)
from schemewatch.operators.skew import (
    lookup_join,
    bucket_by_hash,
    bucket_by_serial,
    skew_join,
    with_group_aggregate,
)
from schemewatch.register import CUSTODIAN, FUND_MANAGER, SCHEME
from schemewatch.scoring.indicator import (
    Indicator,
    RelatedMeasures,
    join_period_measures,
    related_first_value,
)
from schemewatch.scoring.inputs import Inputs
from schemewatch.storage.scratch import checkpoint

# Maximum share of total assets allowed in each asset class.
ALLOCATION_CAPS = {
    "government_securities": Decimal("0.75"),
    "local_government_securities": Decimal("0.25"),
    "corporate_debt": Decimal("0.35"),
    "bank_securities": Decimal("0.35"),
    "shares": Decimal("0.20"),
    "collective_schemes": Decimal("0.15"),
    "alternative_investments": Decimal("0.25"),
}

# Maximum fee rate that each party may charge.
FEE_CAPS = {
    "regulator_fees": Decimal("0.0033"),
    "trustee_fees": Decimal("0.013"),
    "fund_manager_fees": Decimal("0.005"),
    "custodian_fees": Decimal("0.0028"),
}

# Per-tier ratio of maturing holdings to projected withdrawals at or above which a scheme scores 4.
LIQUIDITY_THRESHOLDS = {2: Decimal("0.2"), 3: Decimal("0.5")}

# Day-count basis for accrued interest, and the average month length, used as the minimum accrual period.
DAYS_PER_YEAR = 364
DAYS_PER_MONTH = Decimal("30.33")

_REPORTING_PROVIDERS = (CUSTODIAN, FUND_MANAGER)


def benchmark_deviation() -> Indicator:
    """Score the net return's absolute deviation from the market benchmark, as a percentage of the benchmark."""
    benchmark = F.col("benchmark_return")
    deviation = Ratio(
        F.abs(F.col("net_return") - benchmark), F.abs(benchmark), times=100
    )
    return Indicator(
        number=8,
        dataset=datasets.PORTFOLIO,
        measures={"net_return": first_in_batch("net_return")},
        related=related_first_value(datasets.BENCHMARKS, "benchmark_return"),
        metric=deviation.value,
        score=score_by_bands(
            deviation, below(30, 1), below(60, 2), below(80, 3), otherwise=4
        ),
        unscorable="the net return or a non-zero benchmark for the period is missing",
    )


def unit_price_change() -> Indicator:
    """Score the number of distinct unit prices in the quarter. Any change scores 4."""
    distinct_price_count = F.when(
        F.col("priced_valuations") >= 2, F.col("different_prices")
    )
    return Indicator(
        number=9,
        dataset=datasets.VALUATIONS,
        grain=Grain.QUARTER,
        measures={
            "priced_valuations": F.count("unit_price"),
            "different_prices": F.count_distinct("unit_price"),
            "lowest_price": F.min("unit_price"),
            "highest_price": F.max("unit_price"),
        },
        metric=distinct_price_count,
        score=score_by_bands(distinct_price_count, exactly(1, 1), otherwise=4),
        unscorable="fewer than two valuations have a unit price",
    )


def allocation_is_complete() -> Column:
    return (F.col("total_aum") != 0) & (count_true(map(F.isnull, ALLOCATION_CAPS)) == 0)


def allocation_limits(caps: Mapping[str, Decimal] = ALLOCATION_CAPS) -> Indicator:
    """Score the number of asset classes that exceed their allocation cap."""
    total_aum = F.col("total_aum")
    above_cap = (
        Ratio(F.col(asset_class), total_aum).meets(gt, cap)
        for asset_class, cap in caps.items()
    )
    # Count over an array, since chaining seven exact comparisons generates a method too large for the JIT.
    breach_count = F.when(
        allocation_is_complete(),
        F.size(F.filter(F.array(*above_cap), lambda is_breach: is_breach)),
    )
    return Indicator(
        number=10,
        dataset=datasets.PORTFOLIO,
        measures={
            name: first_in_batch(name) for name in ("total_aum", *ALLOCATION_CAPS)
        },
        metric=breach_count,
        score=zero_tolerance_score(breach_count),
        unscorable="an asset class or non-zero total assets are missing",
    )


def impairment() -> Indicator:
    """Score impaired holdings as a share of total assets."""
    impaired_ratio = Ratio(F.col("amount_impaired"), F.col("total_aum"))
    return Indicator(
        number=11,
        dataset=datasets.HOLDINGS,
        measures={"amount_impaired": F.sum("amount_impaired")},
        related=related_first_value(datasets.PORTFOLIO, "total_aum"),
        metric=impaired_ratio.value,
        score=score_by_bands(
            impaired_ratio, below(0.1, 1), below(0.2, 2), below(0.3, 3), otherwise=4
        ),
        unscorable="the impaired amounts or non-zero total assets for the period are missing",
    )


def receivables() -> Indicator:
    """Score investment receivables as a percentage of total assets."""
    receivables_pct = Ratio(F.col("investment_receivables"), F.col("assets"), times=100)
    return Indicator(
        number=12,
        dataset=datasets.PORTFOLIO,
        measures={
            "investment_receivables": first_in_batch("investment_receivables"),
            "assets": first_in_batch("total_aum"),
        },
        metric=receivables_pct.value,
        score=score_by_bands(
            receivables_pct, below(1, 1), below(2, 2), below(3, 3), otherwise=4
        ),
        unscorable="the receivables or non-zero total assets are missing",
    )


def _with_tier(measures_df: DataFrame, inputs: Inputs) -> DataFrame:
    return measures_df.join(
        inputs.register.schemes().select(ENTITY, "tier_type"), ENTITY, "left"
    )


def liquidity(thresholds: Mapping[int, Decimal] = LIQUIDITY_THRESHOLDS) -> Indicator:
    """Score the ratio of holdings maturing within a year to projected annual withdrawals."""
    matures_within_year = days_between("reporting_date", "maturity_date") <= 365
    withdrawal_measures = {
        "projected_withdrawals": F.sum("yearly_projected_withdrawals")
    }
    ratio = Ratio(F.col("maturing_value"), F.col("projected_withdrawals"))
    tier_scores = (
        F.when(
            F.col("tier_type") == tier,
            score_by_bands(ratio, below(threshold, 1), otherwise=4),
        )
        for tier, threshold in thresholds.items()
    )
    return Indicator(
        number=13,
        dataset=datasets.HOLDINGS,
        measures={
            "maturing_value": F.coalesce(
                F.sum(F.when(matures_within_year, F.col("market_value"))), F.lit(0)
            )
        },
        related=RelatedMeasures(
            datasets.UNCLAIMED_BENEFITS, withdrawal_measures, all_batches=True
        ),
        lookup=_with_tier,
        metric=ratio.value,
        score=F.coalesce(*tier_scores),
        unscorable="non-zero projected withdrawals are missing, or the scheme's tier has no threshold",
    )


def _get_first_provider_rows(periods: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the first matching row of the provider's latest batch for each scheme, period and `role`.

    A row matches if its `for_scheme` is that scheme or null. Only rows for the relevant providers and periods are
    shuffled. Each mandate joins on just those two candidate keys, which avoids a many-to-many join between a
    provider's rows and its schemes.
    """
    schemes = inputs.register.with_providers(inputs.register.registered(SCHEME))
    mandates = schemes.unpivot(
        ENTITY, [f"{kind}_id" for kind in _REPORTING_PROVIDERS], "role", "provider"
    ).dropna()
    mandate_periods = checkpoint(periods.select(PERIOD_KEY).join(mandates, ENTITY))
    filing_key = ["provider", YEAR, PERIOD_LABEL]
    rows = inputs.returns(datasets.PORTFOLIO).withColumnRenamed(ENTITY, "provider")
    rows = lookup_join(
        rows,
        mandate_periods.select(filing_key).distinct(),
        filing_key,
        bucket_by_serial("row_id"),
        "left_semi",
    )
    # Wrap for_scheme in an array to make the join key null-safe: nulls inside arrays compare equal.
    first_rows = rows.groupBy(
        *filing_key, LOAD_TIME, F.array("for_scheme").alias("names")
    )
    first_rows = checkpoint(
        first_rows.agg(
            F.min("row_id").alias("row_id"),
            first_in_batch("total_aum").alias("total_aum"),
        )
    )
    with_latest_load = with_group_aggregate(
        first_rows, filing_key, bucket_by_hash("names"), "newest", F.max, LOAD_TIME
    )
    latest_rows = with_latest_load.where(f"newest = {LOAD_TIME}")
    lookup_keys = mandate_periods.selectExpr(
        "*", "explode(array(array(entity_id), array(NULL))) AS names"
    )
    candidates = skew_join(
        lookup_keys, latest_rows, [*filing_key, "names"], bucket_by_hash(ENTITY)
    )
    aggregates = (
        F.max(LOAD_TIME).alias(LOAD_TIME),
        F.min("row_id").alias("row_id"),
        first_in_batch("total_aum").alias("total_aum"),
    )
    return candidates.groupBy(*PERIOD_KEY, "role", "provider").agg(*aggregates)


def _with_provider_measures(measures_df: DataFrame, inputs: Inputs) -> DataFrame:
    measures_df = checkpoint(measures_df)
    aum_measures = {
        f"{kind}_aum": F.expr(f"max(if(role = '{kind}_id', total_aum, NULL))")
        for kind in _REPORTING_PROVIDERS
    }
    return join_period_measures(
        measures_df,
        aggregate_by_period(
            _get_first_provider_rows(measures_df, inputs), aum_measures
        ),
    )


def _get_provider_lineage(scores: DataFrame, inputs: Inputs) -> DataFrame:
    rows = _get_first_provider_rows(scores, inputs)
    return rows.select(
        F.lit(datasets.PORTFOLIO).alias("dataset"),
        F.col("provider").alias(ENTITY),
        LOAD_TIME,
        "row_id",
    )


def aum_reconciliation() -> Indicator:
    """Score the number of providers (custodian and fund manager) whose reported AUM differs from the scheme's."""
    scheme_aum = F.col("scheme_aum")
    mismatch_count = F.when(
        scheme_aum.isNotNull(),
        count_true(F.col(f"{kind}_aum") != scheme_aum for kind in _REPORTING_PROVIDERS),
    )
    return Indicator(
        number=14,
        dataset=datasets.PORTFOLIO,
        measures={"scheme_aum": first_in_batch("total_aum")},
        lookup=_with_provider_measures,
        looked_up=_get_provider_lineage,
        metric=mismatch_count,
        score=zero_tolerance_score(mismatch_count),
        unscorable="the scheme's own total assets are missing",
    )


def _scaled_interest_difference() -> Column:
    """Return abs(recomputed - reported interest) for a holding, scaled by DAYS_PER_YEAR to defer division."""
    days_held = days_between("date_of_investment", "reporting_date")
    accrual_days = F.when(
        days_held.isNotNull(),
        F.greatest(days_held.cast("decimal(9,2)"), F.lit(DAYS_PER_MONTH)),
    )
    face_value = F.col("face_value")
    rate_days = F.col("coupon_rate_percent") * accrual_days
    scaled_reported = F.col("accrued_interest_month") * DAYS_PER_YEAR
    exact_difference = F.try_subtract(
        F.try_multiply(face_value, rate_days), scaled_reported
    )
    # Fall back to floating point only when the decimal arithmetic overflows.
    return F.abs(
        F.coalesce(
            exact_difference.cast("double"),
            face_value.cast("double") * rate_days - scaled_reported,
        )
    )


def accrued_interest() -> Indicator:
    """Score the largest daily difference between a holding's reported and recomputed interest.

    Coupon rates are treated as fractions.
    """
    max_difference = F.col("largest_interest_gap")
    return Indicator(
        number=15,
        dataset=datasets.HOLDINGS,
        measures={
            "largest_interest_gap": F.round(
                F.max(_scaled_interest_difference()) / DAYS_PER_YEAR**2, 9
            )
        },
        metric=max_difference,
        score=score_by_bands(
            max_difference, exactly(0, 1), at_most(0.0027, 2), otherwise=4
        ),
        unscorable="no holding has a face value, rate, accrued interest and readable dates",
    )


def fee_caps(caps: Mapping[str, Decimal] = FEE_CAPS) -> Indicator:
    """Score the number of fee types charged above their cap on any valuation day."""
    breach_count = count_true(
        F.col(f"highest_{fee}") > F.lit(cap) for fee, cap in caps.items()
    )
    return Indicator(
        number=16,
        dataset=datasets.VALUATIONS,
        measures={f"highest_{fee}": F.max(fee) for fee in caps},
        metric=breach_count,
        score=zero_tolerance_score(breach_count),
    )
