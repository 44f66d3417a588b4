"""Batch selection for append-only staging tables.

A *batch* is the rows of one loaded sheet: an entity's rows with the same time_added_to_db. Corrections are
appended as newer batches, so there are two ways to select data:

- an entity's *current* slice is the rows with the same batch and period as its last-loaded row;
- a period's *latest batch* rows are its rows in the most recent batch that contains the period.

Where possible, rows are pre-aggregated to one summary per batch and period, and the selection runs on the
summaries. This scans the table once and avoids shuffling a large scheme's rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.functions.periods import PERIOD_LABEL, YEAR, Grain
from schemewatch.operators.ranking import last_row
from schemewatch.operators.skew import lookup_join, bucket_by_serial

ENTITY = "entity_id"
LOAD_TIME = "time_added_to_db"
PERIOD_KEY = [ENTITY, YEAR, PERIOD_LABEL]
SLICE_KEY = [*PERIOD_KEY, LOAD_TIME]


def has_period() -> Column:
    return F.expr(f"{YEAR} IS NOT NULL AND {PERIOD_LABEL} IS NOT NULL")


def first_in_batch(column: Column | str) -> Column:
    """Aggregate function: return the value from the first row of a batch, even if it is null."""
    return F.min_by(column, "row_id")


def decimal_sum(column: str) -> Column:
    """Aggregate function: sum as decimal, so that one filer's extreme counts cannot overflow and fail the run."""
    return F.sum(F.col(column).cast("decimal(25,6)"))


def summarise_batches(
    df: DataFrame,
    measures: Mapping[str, Column],
    grain: Grain = Grain.MONTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the measures and last_row_id per entity, period, batch and any additional `by` keys.

    Rows without a period at this grain are kept with a null year or label, since they may be the last loaded.
    """
    return df.groupBy(
        ENTITY, YEAR, grain.label().alias(PERIOD_LABEL), LOAD_TIME, *by
    ).agg(
        F.max("row_id").alias("last_row_id"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def list_batches(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and the first and last row_id per dataset, entity, period and batch."""
    return summarise_batches(
        df, {"rows": F.count("*"), "first_row_id": F.min("row_id")}, by=["dataset", *by]
    )


def current(summaries: DataFrame) -> DataFrame:
    """Return the summary containing each entity's last-loaded row. After a late correction, this is an old period."""
    return last_row(summaries, [ENTITY], [LOAD_TIME, "last_row_id"])


def get_latest_summaries(summaries: DataFrame) -> DataFrame:
    """Return the latest batch summary for each entity and period."""
    return last_row(summaries.where(has_period()), PERIOD_KEY, [LOAD_TIME])


def aggregate_latest_batches(
    df: DataFrame, measures: Mapping[str, Column], grain: Grain = Grain.MONTH
) -> DataFrame:
    """Aggregate the measures over the latest batch for each entity and period."""
    return get_latest_summaries(
        summarise_batches(df, measures, grain).drop("last_row_id")
    ).drop(LOAD_TIME)


def aggregate_by_period(
    df: DataFrame, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate all rows per entity and period. On staged data, this includes both originals and corrections."""
    grouped = df.where(has_period()).groupBy(*PERIOD_KEY, *by)
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def get_latest_batch_rows(df: DataFrame) -> DataFrame:
    """Return the latest batch's rows for each entity and period, for processing at a finer grain, such as per member.

    Only corrected periods need a lookup, which keeps the lookup table small.
    """
    load_times = aggregate_by_period(
        df, {"oldest_load": F.min(LOAD_TIME), "newest_load": F.max(LOAD_TIME)}
    )
    corrected_periods = load_times.where("oldest_load < newest_load").drop(
        "oldest_load"
    )
    joined = lookup_join(
        df.where(has_period()),
        corrected_periods,
        PERIOD_KEY,
        bucket_by_serial("row_id"),
        "left",
    )
    return joined.where(f"newest_load IS NULL OR newest_load = {LOAD_TIME}").drop(
        "newest_load"
    )


def get_batch_rows(
    df: DataFrame, batches: DataFrame, grain: Grain = Grain.MONTH
) -> DataFrame:
    """Inner join staged rows to the given batches on entity, period and load time.

    Each row's period label is converted to the given grain, and the original is kept as filed_label.
    """
    labelled = df.withColumns(
        {"filed_label": F.col(PERIOD_LABEL), PERIOD_LABEL: grain.label()}
    )
    return lookup_join(
        labelled, batches, SLICE_KEY, bucket_by_serial("row_id"), selective=True
    )
