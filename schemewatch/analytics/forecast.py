"""Forecast late employer remittances with an empirical Bayes beta-binomial model.

Each employer is assumed to have a fixed probability of remitting late, drawn from a beta prior.
The prior is fitted on all employers' histories and then updated with each employer's own history.
The higher the variance between employers, the more weight their own history gets.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import PERIOD_LABEL, MONTHS, YEAR, month_number
from schemewatch.operators.batches import ENTITY
from schemewatch.storage.scratch import checkpoint

EMPLOYER_KEY_COLUMNS = [ENTITY, "employer_key"]


class HabitPrior(NamedTuple):
    """Beta prior on an employer's late rate: `late_share` is its mean and `months` its effective sample size."""

    late_share: float = 0.5
    months: float = 1.0

    @classmethod
    def learn(cls, employer_stats: DataFrame) -> "HabitPrior":
        """Fit by the method of moments, using the probability that two months of the same employer are both late."""
        p_late, p_both_late = employer_stats.selectExpr(
            "try_divide(sum(late_months), sum(history_months))",
            "try_divide(sum(late_months * (late_months - 1)), sum(history_months * (history_months - 1)))",
        ).first()
        if p_late is None:
            return cls()
        if p_both_late is None or p_late in (0, 1):
            return cls(p_late)
        # Clamp away from 0 and 1 so that a small sample cannot make the model ignore the employer's data or the prior.
        correlation = min(
            max((p_both_late - p_late**2) / (p_late * (1 - p_late)), 0.02), 0.98
        )
        return cls(p_late, (1 - correlation) / correlation)

    def late_probability(self) -> Column:
        return (F.col("late_months") + self.late_share * self.months) / (
            F.col("history_months") + self.months
        )


def forecast_late_remittances(remittances: DataFrame) -> DataFrame:
    """Predict the late-remittance probability of each employer in the latest month, using only earlier months."""
    monthly = checkpoint(
        remittances.where(F.col(PERIOD_LABEL).isin(MONTHS)).select(
            *EMPLOYER_KEY_COLUMNS,
            F.struct(YEAR, month_number().alias("number")).alias("month"),
            (F.col("late_receipts") > 0).alias("late"),
        )
    )
    flagged = monthly.withColumn(
        "is_target", F.col("month") == monthly.agg(F.max("month")).scalar()
    )
    employer_stats = checkpoint(
        flagged.groupBy(EMPLOYER_KEY_COLUMNS).agg(
            F.expr("count_if(NOT is_target) AS history_months"),
            F.expr("count_if(late AND NOT is_target) AS late_months"),
            F.expr("bool_or(if(is_target, late, NULL)) AS was_late"),
        )
    )
    prior = HabitPrior.learn(employer_stats)
    return employer_stats.where("was_late IS NOT NULL").withColumn(
        "late_probability", prior.late_probability()
    )
