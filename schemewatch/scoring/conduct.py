"""Conduct indicators 1 to 7: employer contribution payments and schemes' treatment of members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.functions.bands import (
    Ratio,
    at_most,
    score_by_bands,
    below,
    exactly,
    zero_tolerance_score,
)
from schemewatch.functions.parsing import parse_date
from schemewatch.functions.periods import (
    Grain,
    first_month_of_quarter,
    month_of_quarter,
)
from schemewatch.operators.batches import SLICE_KEY, get_batch_rows
from schemewatch.scoring.indicator import Indicator, RelatedMeasures
from schemewatch.scoring.inputs import Inputs
from schemewatch.storage.scratch import checkpoint


def _is_complaint_type(complaint_type: str) -> Column:
    return F.col("type_of_complaint") == complaint_type


def _score_complaint_volume(complaint_count: Column) -> Column:
    return score_by_bands(
        complaint_count, at_most(4, 1), at_most(10, 2), at_most(20, 3), otherwise=4
    )


def receipt_day() -> Column:
    return F.dayofmonth(parse_date("contributions_receipt_date"))


def score_punctuality(latest_day: Column) -> Column:
    return score_by_bands(
        latest_day, at_most(datasets.CONTRIBUTION_DUE_DAY, 1), otherwise=4
    )


def late_contributions() -> Indicator:
    """Score the latest day of the month on which a contribution was received. Any late receipt scores 4."""
    latest_day = F.col("latest_receipt_day")
    return Indicator(
        number=1,
        dataset=datasets.CONTRIBUTIONS,
        measures={"latest_receipt_day": F.max(receipt_day())},
        metric=latest_day,
        score=score_punctuality(latest_day),
        unscorable="no contribution has a readable receipt date",
    )


def unpaid_contributions(population: Column | None = None) -> Indicator:
    """Score the number of non-payment complaints per employer reported in the quarter's first month.

    `population` is a sum or count over the employer rows that replaces the row count as the denominator. Note that
    the supervisor's bands assign the worst score to non-zero rates up to 0.1.
    """
    employer_aggs = {"employers": F.count("*") if population is None else population}
    has_employers = F.col("employers") != 0
    rate = Ratio(
        F.when(has_employers, F.col("non_payment_complaints")).otherwise(0),
        F.when(has_employers, F.col("employers")).otherwise(1),
    )
    return Indicator(
        number=2,
        dataset=datasets.COMPLAINTS,
        grain=Grain.QUARTER,
        measures={
            "non_payment_complaints": F.count_if(
                _is_complaint_type(datasets.NON_PAYMENT)
            )
        },
        related=RelatedMeasures(
            datasets.EMPLOYERS,
            employer_aggs,
            label=first_month_of_quarter(),
            all_batches=True,
        ),
        metric=rate.value,
        score=score_by_bands(
            rate, exactly(0, 1), at_most(0.1, 4), below(0.3, 2), otherwise=4
        ),
    )


def mis_selling() -> Indicator:
    """Score the number of advertising messages that a review found misleading."""
    misleading_count = F.col("misleading_messages")
    return Indicator(
        number=3,
        dataset=datasets.ADVERTISING_REVIEWS,
        grain=Grain.QUARTER,
        measures={
            "misleading_messages": F.count_if(F.col("review_status") == "Misleading")
        },
        metric=misleading_count,
        score=zero_tolerance_score(misleading_count),
    )


def poor_communication() -> Indicator:
    """Complaints about a lack of communication."""
    complaint_count = F.col("communication_complaints")
    return Indicator(
        number=4,
        dataset=datasets.COMPLAINTS,
        grain=Grain.QUARTER,
        measures={
            "communication_complaints": F.count_if(
                _is_complaint_type(datasets.LACK_OF_COMMUNICATION)
            )
        },
        metric=complaint_count,
        score=_score_complaint_volume(complaint_count),
    )


def inaccurate_information() -> Indicator:
    """Score the number of complaints that members were given inaccurate information."""
    complaint_count = F.col("inaccuracy_complaints")
    return Indicator(
        number=5,
        dataset=datasets.COMPLAINTS,
        grain=Grain.QUARTER,
        measures={
            "inaccuracy_complaints": F.count_if(
                _is_complaint_type(datasets.INACCURATE_INFORMATION)
            )
        },
        metric=complaint_count,
        score=zero_tolerance_score(complaint_count),
    )


def retiree_communication() -> Indicator:
    """Complaints about a lack of communication from members who are about to retire."""
    is_retiring = F.col("employment_status") == datasets.UPCOMING_RETIREE
    complaint_count = F.col("retiree_complaints")
    return Indicator(
        number=6,
        dataset=datasets.COMPLAINTS,
        grain=Grain.QUARTER,
        measures={
            "retiree_complaints": F.count_if(
                _is_complaint_type(datasets.LACK_OF_COMMUNICATION) & is_retiring
            )
        },
        metric=complaint_count,
        score=_score_complaint_volume(complaint_count),
    )


def _with_carried_over(slices: DataFrame, inputs: Inputs) -> DataFrame:
    """Add carried_over, the number of complaint rows whose complaint_no recurs in the next month of the quarter.

    Counting rows per complaint and month avoids a self-join, which would explode on a heavily duplicated complaint_no.
    """
    slices = checkpoint(slices)
    complaints = get_batch_rows(
        inputs.returns(datasets.COMPLAINTS), slices.select(SLICE_KEY), Grain.QUARTER
    )
    count_aggs = (
        F.count_if(month_of_quarter("filed_label") == month).alias(f"month_{month}")
        for month in (1, 2, 3)
    )
    monthly_counts = complaints.groupBy(*SLICE_KEY, "complaint_no").agg(*count_aggs)
    carried_over = F.expr(
        "sum(if(month_2 > 0, month_1, 0) + if(month_3 > 0, month_2, 0)) AS carried_over"
    )
    return slices.join(
        monthly_counts.groupBy(SLICE_KEY).agg(carried_over), SLICE_KEY, "left"
    )


def unresolved_complaints() -> Indicator:
    """Score the number of complaints that are still listed in the next month of the quarter."""
    complaint_count = F.col("carried_over")
    return Indicator(
        number=7,
        dataset=datasets.COMPLAINTS,
        grain=Grain.QUARTER,
        lookup=_with_carried_over,
        metric=complaint_count,
        score=zero_tolerance_score(complaint_count),
    )
