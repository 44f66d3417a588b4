"""Score details for indicators 9, 18, 19 and 20: the range of input values, and the deciding row to review first."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.parsing import parse_date
from schemewatch.operators.batches import PERIOD_KEY, SLICE_KEY, get_batch_rows
from schemewatch.operators.frames import run_concurrently, union_all
from schemewatch.operators.skew import bucket_by_hash, with_group_aggregate
from schemewatch.scoring import operational, prudential
from schemewatch.scoring.indicator import Indicator, score_current_slices
from schemewatch.scoring.inputs import Inputs
from schemewatch.storage.scratch import checkpoint

DETAIL_COLUMNS = [
    "input_rows",
    "low_value",
    "high_value",
    "deciding_row_id",
    "card_no",
    "start_date",
    "end_date",
]

# Returns the input rows of the given slices, individually or grouped, with a row count (`lines`), a `value` and the
# first row_id. The deciding row has the lowest `rank`, with ties broken by lowest row_id; a null rank is never chosen.
InputFinder = Callable[[Inputs, Indicator, DataFrame], DataFrame]


def _get_slice_rows(
    inputs: Inputs, indicator: Indicator, slices: DataFrame
) -> DataFrame:
    return get_batch_rows(
        inputs.returns(indicator.dataset), slices.select(SLICE_KEY), indicator.grain
    )


def _find_price_inputs(
    inputs: Inputs, indicator: Indicator, slices: DataFrame
) -> DataFrame:
    """Return each slice's distinct unit prices, ranked so that the first price change is the deciding row."""
    price_rows = _get_slice_rows(inputs, indicator, slices).where(
        "unit_price IS NOT NULL"
    )
    by_price = price_rows.groupBy(*PERIOD_KEY, F.col("unit_price").alias("value"))
    prices = checkpoint(
        by_price.agg(F.count("*").alias("lines"), F.min("row_id").alias("row_id"))
    )
    with_opening = with_group_aggregate(
        prices, PERIOD_KEY, bucket_by_hash("value"), "opening_row_id", F.min, "row_id"
    )
    return with_opening.withColumn(
        "rank", F.when(F.col("row_id") > F.col("opening_row_id"), 0)
    )


def _find_delay_inputs(
    card: str,
    start: str,
    end: str,
    inputs: Inputs,
    indicator: Indicator,
    slices: DataFrame,
) -> DataFrame:
    """Return each row's delay in days, ranked so that the longest delay is the deciding row."""
    dates = parse_date(start).alias("start_date"), parse_date(end).alias("end_date")
    rows = _get_slice_rows(inputs, indicator, slices).select(
        *PERIOD_KEY, "row_id", F.col(card).alias("card_no"), *dates
    )
    delay_days = F.datediff("end_date", "start_date")
    return rows.withColumns(
        {"lines": F.lit(1), "value": delay_days, "rank": -delay_days}
    ).where("value IS NOT NULL")


def _find_account_inputs(inputs: Inputs, _: Indicator, slices: DataFrame) -> DataFrame:
    """Return the unchanged accounts, ranked equally so that the first one is the deciding row."""
    return operational.find_unchanged_accounts(slices, inputs).withColumns(
        {"value": F.col("total"), "rank": F.lit(0)}
    )


def _join_score_details(
    inputs: Inputs, indicator: Indicator, find_inputs: InputFinder
) -> DataFrame:
    slices = checkpoint(score_current_slices(inputs, indicator))
    input_rows = find_inputs(inputs, indicator, slices)
    optional_cols = [
        name
        for name in ("card_no", "start_date", "end_date")
        if name in input_rows.columns
    ]
    sort_key = F.when(F.isnotnull("rank"), F.struct("rank", "row_id"))
    details = input_rows.groupBy(PERIOD_KEY).agg(
        F.sum("lines").alias("input_rows"),
        F.min("value").cast("decimal(38,6)").alias("low_value"),
        F.max("value").cast("decimal(38,6)").alias("high_value"),
        F.min_by(
            F.struct(F.col("row_id").alias("deciding_row_id"), *optional_cols), sort_key
        ).alias("deciding"),
    )
    scores = slices.select(
        *PERIOD_KEY, F.lit(indicator.id).alias("indicator_id"), "score"
    )
    return (
        scores.join(details, PERIOD_KEY, "left")
        .select("*", "deciding.*")
        .drop("deciding")
        .fillna(0, ["input_rows"])
    )


def get_deciding_inputs(inputs: Inputs) -> DataFrame:
    """Return the current scores of the four indicators with DETAIL_COLUMNS, which are null where not applicable."""
    finders = [
        (prudential.unit_price_change(), _find_price_inputs),
        (
            operational.transfer_delay(),
            partial(_find_delay_inputs, "card_no", *operational.TRANSFER_DATE_COLUMNS),
        ),
        (operational.uncredited_returns(), _find_account_inputs),
        (
            operational.payment_delay(),
            partial(
                _find_delay_inputs,
                "beneficiary_card_no",
                *operational.PAYMENT_DATE_COLUMNS
            ),
        ),
    ]
    return union_all(
        run_concurrently(
            inputs.spark,
            (partial(_join_score_details, inputs, *finder) for finder in finders),
        )
    )


def to_evidence_rows(score_details: DataFrame) -> DataFrame:
    """Unpivot the detail columns into (label, value) rows, dropping null values."""
    as_strings = score_details.withColumns(
        {name: F.col(name).cast("string") for name in DETAIL_COLUMNS}
    )
    return as_strings.unpivot(
        [*PERIOD_KEY, "indicator_id"], DETAIL_COLUMNS, "label", "value"
    ).where("value IS NOT NULL")
