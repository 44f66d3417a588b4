"""Operational indicators 17 to 25: record keeping, payment processing and systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.functions.bands import (
    Ratio,
    at_most,
    score_by_bands,
    exactly,
    count_true,
    zero_tolerance_score,
)
from schemewatch.functions.parsing import days_between
from schemewatch.functions.periods import (
    PERIOD_LABEL,
    MONTHS,
    YEAR,
    Grain,
    first_month_of_quarter,
    month_of_quarter,
    previous_month,
)
from schemewatch.operators.batches import (
    ENTITY,
    LOAD_TIME,
    SLICE_KEY,
    first_in_batch,
    aggregate_by_period,
    get_batch_rows,
)
from schemewatch.operators.skew import lookup_join, bucket_by_serial
from schemewatch.register import TRUSTEE
from schemewatch.scoring.indicator import (
    Indicator,
    RelatedMeasures,
    join_period_measures,
    related_first_value,
)
from schemewatch.scoring.inputs import Inputs
from schemewatch.storage.scratch import checkpoint

ACCOUNT_KEY = ["card_no", "employer_enrolment_no"]
TRANSFER_DATE_COLUMNS = ("date_of_receipt", "date_of_allocation")
PAYMENT_DATE_COLUMNS = ("date_of_request", "date_of_payment")
_KNOWN_BENEFICIARY_DATASETS = (datasets.NOMINEES, datasets.MEMBERS)


def _previous_month_measures(dataset: str, **measures: Column) -> RelatedMeasures:
    year, label = previous_month()
    return RelatedMeasures(dataset, measures, year=year, label=label)


def suspense_balance() -> Indicator:
    """Score the month-over-month change in funds not yet allocated to members. Only zero in both months scores 1."""
    balance = F.col("balance")
    previous = F.col("previous_balance")
    return Indicator(
        number=17,
        dataset=datasets.SUSPENSE_ACCOUNTS,
        measures={"balance": F.sum("total_balance")},
        related=_previous_month_measures(
            datasets.SUSPENSE_ACCOUNTS, previous_balance=F.sum("total_balance")
        ),
        metric=(balance - previous).cast("decimal(38,6)"),
        score=F.when(balance != previous, 4).when(
            balance == previous, F.when(balance == 0, 1).otherwise(3)
        ),
        unscorable="the balance of this month or of the month before is missing",
    )


def transfer_delay() -> Indicator:
    """Score the maximum number of days between receiving and allocating a transferred benefit."""
    max_delay_days = F.col("longest_allocation_days")
    return Indicator(
        number=18,
        dataset=datasets.TRANSFERS,
        grain=Grain.QUARTER,
        measures={
            "longest_allocation_days": F.max(days_between(*TRANSFER_DATE_COLUMNS))
        },
        metric=max_delay_days,
        score=score_by_bands(max_delay_days, at_most(5, 1), otherwise=4),
        unscorable="no transfer has readable dates of receipt and allocation",
    )


def get_complete_account_rows(accrued_benefits: DataFrame) -> DataFrame:
    """Drop rows with a null account key or amount, and add account_total, which changes on any account activity."""
    complete_rows = accrued_benefits.dropna(
        subset=[*ACCOUNT_KEY, "contribution_a", "gain_b", "withdrawal_c"]
    )
    return complete_rows.withColumn(
        "account_total", F.expr("contribution_a + gain_b + withdrawal_c")
    )


def find_unchanged_accounts(slices: DataFrame, inputs: Inputs) -> DataFrame:
    """Return each slice's accounts whose `total` is non-zero and unchanged from the previous month's latest batch.

    Each account includes its row count in the slice (`lines`) and its first row_id. Only rows from the two batches are
    shuffled, and they are partitioned by account, so a large scheme is spread across many tasks.
    """
    accrued_benefits = inputs.returns(datasets.ACCRUED_BENEFITS)
    previous_year, previous_label = previous_month()
    current_key = F.struct(YEAR, PERIOD_LABEL, LOAD_TIME)
    previous_key = F.struct(
        previous_year.alias(YEAR),
        previous_label.alias(PERIOD_LABEL),
        F.col("previous_load").alias(LOAD_TIME),
    )
    exploded_keys = F.posexplode(F.array(current_key, previous_key)).alias(
        "months_back", "batch"
    )
    batches = slices.where("previous_load IS NOT NULL").select(
        ENTITY, current_key.alias("slice"), exploded_keys
    )
    batches = batches.selectExpr(
        ENTITY,
        "batch.*",
        "months_back",
        f"slice.{YEAR} AS year",
        f"slice.{PERIOD_LABEL} AS label",
    )
    accounts = (
        get_complete_account_rows(get_batch_rows(accrued_benefits, batches))
        .groupBy(
            ENTITY,
            F.col("year").alias(YEAR),
            F.col("label").alias(PERIOD_LABEL),
            *ACCOUNT_KEY,
        )
        .agg(
            F.expr("sum(account_total) FILTER (WHERE months_back = 1) AS before"),
            F.expr("sum(account_total) FILTER (WHERE months_back = 0) AS total"),
            F.expr("count_if(months_back = 0) AS lines"),
            F.expr("min(row_id) FILTER (WHERE months_back = 0) AS row_id"),
        )
    )
    return accounts.where("before = total AND total != 0")


def _with_unchanged_accounts(slices: DataFrame, inputs: Inputs) -> DataFrame:
    slices = checkpoint(slices)
    unchanged_counts = aggregate_by_period(
        find_unchanged_accounts(slices, inputs), {"unmoved_accounts": F.count("*")}
    )
    return join_period_measures(slices, unchanged_counts).fillna(
        0, ["unmoved_accounts"]
    )


def uncredited_returns() -> Indicator:
    """Score the number of non-zero member accounts unchanged since the previous month, i.e. credited no return."""
    unchanged_count = F.when(
        F.col(PERIOD_LABEL).isin(MONTHS), F.col("unmoved_accounts")
    )
    return Indicator(
        number=19,
        dataset=datasets.ACCRUED_BENEFITS,
        related=_previous_month_measures(
            datasets.ACCRUED_BENEFITS, previous_load=F.max(LOAD_TIME)
        ),
        lookup=_with_unchanged_accounts,
        metric=unchanged_count,
        score=zero_tolerance_score(unchanged_count),
        unscorable="the period is not a calendar month",
    )


def payment_delay() -> Indicator:
    """Score the maximum number of days between a benefit request and its payment."""
    max_delay_days = F.col("longest_payment_days")
    return Indicator(
        number=20,
        dataset=datasets.WITHDRAWALS,
        measures={"longest_payment_days": F.max(days_between(*PAYMENT_DATE_COLUMNS))},
        metric=max_delay_days,
        score=score_by_bands(max_delay_days, at_most(60, 1), otherwise=4),
        unscorable="no withdrawal has readable dates of request and payment",
    )


def _with_unknown_beneficiaries(slices: DataFrame, inputs: Inputs) -> DataFrame:
    """Add unknown_payees, the number of payments to people never listed as a member or nominee.

    Only the slices' payees, and the historical member and nominee rows that match them, are shuffled.
    """
    slices = checkpoint(slices)
    payee_key = [ENTITY, "beneficiary_card_no"]
    withdrawals = get_batch_rows(
        inputs.returns(datasets.WITHDRAWALS), slices.select(SLICE_KEY), Grain.QUARTER
    )
    payment_counts = checkpoint(
        withdrawals.groupBy(*SLICE_KEY, "beneficiary_card_no").count()
    )
    beneficiaries = inputs.stacked(_KNOWN_BENEFICIARY_DATASETS).select(
        ENTITY, F.coalesce("card_no", "id_number").alias(payee_key[1]), "row_id"
    )
    payees = payment_counts.select(payee_key).distinct()
    known_payees = lookup_join(
        beneficiaries,
        payees,
        payee_key,
        bucket_by_serial("row_id"),
        "left_semi",
        selective=True,
    )
    unknown_payees = payment_counts.join(
        known_payees.select(payee_key).distinct(), payee_key, "left_anti"
    )
    unknown_payees = unknown_payees.groupBy(SLICE_KEY).agg(
        F.sum("count").alias("unknown_payees")
    )
    return slices.join(unknown_payees, SLICE_KEY, "left").fillna(0, ["unknown_payees"])


def unknown_beneficiaries() -> Indicator:
    """Score the number of benefit payments to people the scheme has never listed as a member or a nominee."""
    payment_count = F.col("unknown_payees")
    return Indicator(
        number=21,
        dataset=datasets.WITHDRAWALS,
        grain=Grain.QUARTER,
        lookup=_with_unknown_beneficiaries,
        consults=_KNOWN_BENEFICIARY_DATASETS,
        metric=payment_count,
        score=zero_tolerance_score(payment_count),
    )


def unclaimed_benefits() -> Indicator:
    """Score the ratio of unclaimed benefits to total assets, both taken from the quarter's first month."""
    unclaimed_ratio = Ratio(F.col("unclaimed_value"), F.col("total_aum"))
    return Indicator(
        number=22,
        dataset=datasets.UNCLAIMED_BENEFITS,
        grain=Grain.QUARTER,
        measures={
            "unclaimed_value": F.sum(
                F.when(month_of_quarter() == 1, F.col("current_value"))
            )
        },
        related=related_first_value(
            datasets.PORTFOLIO, "total_aum", label=first_month_of_quarter()
        ),
        metric=unclaimed_ratio.value,
        score=score_by_bands(unclaimed_ratio, at_most(0.01, 1), otherwise=4),
        unscorable="unclaimed benefits or non-zero total assets for the quarter's first month are missing",
    )


def _count_empty_cells(dataset: str) -> Column:
    """Count nulls in declared columns only, so that a column added by one filer does not raise other filers' scores."""
    return F.sum(
        count_true(
            map(
                F.isnull,
                ["reportcode", "entityname", PERIOD_LABEL, *datasets.FIELDS[dataset]],
            )
        )
    )


def data_completeness() -> Indicator:
    """Score the number of null values in the year's latest employer and member records."""
    null_count = F.col("empty_employer_cells") + F.coalesce(
        "empty_member_cells", F.lit(0)
    )
    return Indicator(
        number=23,
        dataset=datasets.EMPLOYERS,
        grain=Grain.YEAR,
        measures={"empty_employer_cells": _count_empty_cells(datasets.EMPLOYERS)},
        related=RelatedMeasures(
            datasets.MEMBERS,
            {"empty_member_cells": _count_empty_cells(datasets.MEMBERS)},
            Grain.YEAR,
        ),
        metric=null_count,
        score=score_by_bands(
            null_count, exactly(0, 1), at_most(4, 2), at_most(9, 3), otherwise=4
        ),
    )


def cyber_findings() -> Indicator:
    """Score the number of findings in a trustee's vulnerability tests. Each non-null value counts as one finding."""
    finding_count = F.col("findings")
    return Indicator(
        number=24,
        dataset=datasets.VULNERABILITY_TESTS,
        subject=TRUSTEE,
        measures={
            "findings": F.sum(
                count_true(
                    map(F.isnotnull, datasets.FIELDS[datasets.VULNERABILITY_TESTS])
                )
            )
        },
        metric=finding_count,
        score=score_by_bands(
            finding_count, at_most(3, 1), at_most(8, 2), at_most(12, 3), otherwise=4
        ),
    )


def business_continuity() -> Indicator:
    """Score a trustee's continuity plan by penalty points, from 2 (tested, no mitigation needed) to 6 (no plan)."""
    testing_points = F.when(F.col("plan_tested") == "NO", 2).otherwise(1)
    remediation_points = F.expr(
        "CASE remediation WHEN 'NO MITIGATION NEEDED' THEN 0 WHEN 'YES' THEN 1 ELSE 2 END"
    )
    points = F.when(F.col("plan_available") == "NO", 6).otherwise(
        1 + testing_points + remediation_points
    )
    return Indicator(
        number=25,
        dataset=datasets.CONTINUITY_PLANS,
        grain=Grain.YEAR,
        subject=TRUSTEE,
        measures={
            col_name: first_in_batch(col_name)
            for col_name in datasets.FIELDS[datasets.CONTINUITY_PLANS]
        },
        first_row_only=True,
        metric=points,
        score=score_by_bands(
            points, at_most(2, 1), at_most(3, 2), at_most(5, 3), otherwise=4
        ),
    )
