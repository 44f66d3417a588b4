"""Reconcile the contributions a scheme received against the amounts credited to member accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import PERIOD_LABEL, MONTHS, YEAR, month_start
from schemewatch.operators.batches import (
    ENTITY,
    LOAD_TIME,
    aggregate_by_period,
    get_batch_rows,
)
from schemewatch.storage.scratch import checkpoint

# A line's role in a month's reconciliation: a payment, or an account's closing or opening contribution balance.
PAID = "paid"
CLOSING = "closing"
OPENING = "opening"


def _get_latest_batches(df: DataFrame, role: str) -> DataFrame:
    months = aggregate_by_period(
        df.where(month_start().isNotNull()), {LOAD_TIME: F.max(LOAD_TIME)}
    )
    return months.select(
        ENTITY,
        month_start().alias("month"),
        F.struct(YEAR, PERIOD_LABEL, LOAD_TIME).alias(role),
    )


def _select_reconciliation_lines(
    df: DataFrame, amount_col: str, months: DataFrame, roles: list[str]
) -> DataFrame:
    batches = months.unpivot([ENTITY, "month"], roles, "role", "batch").select(
        ENTITY, "month", "role", "batch.*"
    )
    lines = get_batch_rows(df.where("card_no IS NOT NULL"), batches)
    return lines.select(
        ENTITY, "month", "card_no", "role", F.col(amount_col).alias("amount")
    )


def reconcile_members(
    contributions: DataFrame, accrued_benefits: DataFrame
) -> DataFrame:
    """Return the `paid` and `credited` amounts, their difference and a status for each card and month.

    A month is included if the entity filed both returns for it and accrued benefits for the previous month. Only those
    batches' lines are shuffled, once and by card, which distributes a large scheme across many tasks.
    """
    closing = _get_latest_batches(accrued_benefits, CLOSING)
    opening = closing.select(
        ENTITY, F.add_months("month", 1).alias("month"), F.col(CLOSING).alias(OPENING)
    )
    months = (
        _get_latest_batches(contributions, PAID)
        .join(closing, [ENTITY, "month"])
        .join(opening, [ENTITY, "month"])
    )
    months = checkpoint(months)
    payments = _select_reconciliation_lines(
        contributions, "contribution_amount", months, [PAID]
    )
    accounts = _select_reconciliation_lines(
        accrued_benefits, "contribution_a", months, [CLOSING, OPENING]
    )

    def sum_amounts(role: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("role") == role, F.col("amount"))), F.lit(0)
        )

    def has_role(role: str) -> Column:
        return F.bool_or(F.col("role") == role)

    paid = sum_amounts(PAID)
    credited = sum_amounts(CLOSING) - sum_amounts(OPENING)
    status = (
        F.when(~has_role(CLOSING), F.when(has_role(PAID), "NO_ACCOUNT"))
        .when(~has_role(OPENING), "NEW_ACCOUNT")
        .when(F.count("amount") < F.count("*"), "INCOMPLETE")
        .when(paid == credited, "MATCHED")
        .when(paid > credited, "UNDER_CREDITED")
        .otherwise("OVER_CREDITED")
    )
    amounts = {"paid": paid, "credited": credited, "difference": paid - credited}
    amount_aggs = (
        value.cast("decimal(38,6)").alias(name) for name, value in amounts.items()
    )
    cards = (
        payments.union(accounts)
        .groupBy(ENTITY, "month", "card_no")
        .agg(*amount_aggs, status.alias("status"))
    )
    period_cols = F.year("month").cast("bigint").alias(YEAR), F.element_at(
        F.lit(MONTHS), F.month("month")
    ).alias(PERIOD_LABEL)
    return cards.where("status IS NOT NULL").select(
        ENTITY, *period_cols, "card_no", *amounts, "status"
    )
