"""Threshold-based scoring of metrics."""

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

Comparison = Callable[[Column, Column], Column]

# Wide enough for any sum of amounts, and narrow enough to multiply by a threshold without precision loss.
_EXACT_DECIMAL_TYPE = "decimal(32,6)"


@dataclass(frozen=True)
class Ratio:
    """A ratio stored as numerator and denominator so that threshold comparisons are exact.

    In floating point, 0.07 / 7 * 100 is greater than 1, which would put a scheme in the wrong band.
    """

    numerator: Column
    denominator: Column
    times: int = 1

    @cached_property
    def value(self) -> Column:
        """The ratio as a double, or null if either operand is null or the denominator is 0."""
        return (
            F.try_divide(self.numerator.cast("double"), self.denominator.cast("double"))
            * self.times
        )

    @cached_property
    def _over_positive(self) -> tuple[Column, Column]:
        num = self.numerator.cast(_EXACT_DECIMAL_TYPE)
        denom = self.denominator.cast(_EXACT_DECIMAL_TYPE)
        return F.when(denom > 0, num).when(denom < 0, -num), F.abs(denom)

    def meets(self, compare: Comparison, threshold: Decimal) -> Column:
        """Compare the ratio to a threshold by cross-multiplying. Return null when `value` is null."""
        num, denom = self._over_positive
        return compare(num, denom * F.lit(threshold / self.times))


class Band(NamedTuple):
    compare: Comparison
    bound: Decimal
    score: int | None


def below(threshold: float | Decimal, score: int | None) -> Band:
    return Band(operator.lt, Decimal(str(threshold)), score)


def at_most(threshold: float | Decimal, score: int | None) -> Band:
    return Band(operator.le, Decimal(str(threshold)), score)


def exactly(threshold: float | Decimal, score: int | None) -> Band:
    return Band(operator.eq, Decimal(str(threshold)), score)


def score_by_bands(
    metric: Column | Ratio, *bands: Band, otherwise: int | None
) -> Column:
    """Return the score of the first matching band. A null or NaN metric yields null rather than the worst score."""
    is_ratio = isinstance(metric, Ratio)
    value = metric.value if is_ratio else metric
    score = F.when(value.isNull() | F.isnan(value), None)
    for compare, threshold, points in bands:
        score = score.when(
            (
                metric.meets(compare, threshold)
                if is_ratio
                else compare(metric, F.lit(threshold))
            ),
            points,
        )
    return score.otherwise(otherwise).cast("int")


def zero_tolerance_score(count: Column) -> Column:
    """Score a violation count: 1 if it is zero, 4 if it is non-zero."""
    return 1 + 3 * (count != 0).cast("int")


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add, (F.when(condition, 1).otherwise(0) for condition in conditions)
    )
