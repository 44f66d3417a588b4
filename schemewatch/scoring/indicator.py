"""The risk indicator model and the logic for evaluating a set of indicators."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemewatch.catalogue import kri_id
from schemewatch.functions.periods import PERIOD_LABEL, YEAR, Grain
from schemewatch.operators.batches import (
    ENTITY,
    PERIOD_KEY,
    current,
    first_in_batch,
    has_period,
    aggregate_by_period,
    get_latest_summaries,
)
from schemewatch.operators.frames import union_all
from schemewatch.register import SCHEME
from schemewatch.scoring.inputs import (
    Inputs,
    AggregationResults,
    AggregationRequest,
    run_aggregations,
)
from schemewatch.scoring.wants import (
    ALL_BATCHES,
    EVER_FILED,
    FIRST,
    LOOKED_UP,
    STANDING,
    InputRequirement,
    prune_to_current_periods,
)


@dataclass(frozen=True, eq=False)
class RelatedMeasures(AggregationRequest):
    """Measures for a slice's entity that come from another dataset or another period.

    Each sheet has its own load time, so the join is on period: the slice's own, unless `year` or `label` derives
    another from it. Measures come from the period's latest batch, or are summed over every batch with `all_batches`.
    `first_row_only` tells lineage that the measures read only the first row of the latest batch.
    """

    year: Column | None = None
    label: Column | None = None
    all_batches: bool = False
    first_row_only: bool = False

    def attach_to(self, slices: DataFrame, summaries: DataFrame) -> DataFrame:
        if self.all_batches:
            measures_df = aggregate_by_period(
                summaries, {name: F.sum(name) for name in self.measures}
            )
        else:
            measures_df = get_latest_summaries(summaries.drop("last_row_id")).select(
                *PERIOD_KEY, *self.measures
            )
        return join_period_measures(slices, measures_df, self.year, self.label)


@dataclass(frozen=True, eq=False, kw_only=True)
class Indicator:
    """A rule that scores a slice (an entity's rows for one batch and period) from 1 (low risk) to 4 (high risk).

    Its input columns come from `measures`, which are aggregates over the slice's rows, from `related` rows, and from
    `lookup`, a function that adds any other columns and must preserve every slice. `metric` and `score` are
    expressions over those columns; a null score means that the slice cannot be scored, for the reason in
    `unscorable`. Use `dataclasses.replace` to try other thresholds.

    A score depends on its whole slice (or only the first row, with `first_row_only`) and on the related rows. If a
    lookup reads other rows, list the datasets it reads in full in `consults`, or set `looked_up` to a function that
    returns the rows it reads from its own dataset. Lineage copies those rows, and scoring may prune all others.
    """

    number: int
    dataset: str
    grain: Grain = Grain.MONTH
    subject: str = SCHEME
    measures: Mapping[str, Column] = field(default_factory=dict)
    related: RelatedMeasures | None = None
    lookup: Callable[[DataFrame, Inputs], DataFrame] | None = None
    metric: Column
    score: Column
    unscorable: str = "a figure that the score needs is missing"
    scores_non_filers: bool = False
    first_row_only: bool = False
    consults: Sequence[str] = ()
    looked_up: Callable[[DataFrame, Inputs], DataFrame] | None = None

    @property
    def id(self) -> str:
        return kri_id(self.number)

    def wants(self) -> Iterator[InputRequirement]:
        make_requirement = partial(
            InputRequirement, self.id, (self.dataset, self.grain)
        )
        yield make_requirement(
            self.dataset, FIRST if self.first_row_only else STANDING, self.grain
        )
        if related := self.related:
            scope = (
                ALL_BATCHES
                if related.all_batches
                else FIRST if related.first_row_only else STANDING
            )
            yield make_requirement(
                related.dataset, scope, related.grain, related.year, related.label
            )
        yield from (make_requirement(dataset, EVER_FILED) for dataset in self.consults)
        if self.looked_up:
            yield make_requirement(self.dataset, LOOKED_UP)


def join_period_measures(
    slices: DataFrame,
    measures_df: DataFrame,
    year: Column | None = None,
    label: Column | None = None,
) -> DataFrame:
    """Left-join measures to slices on entity and period, using the slice's own period or one derived from it."""
    join_keys = {
        "wanted_year": F.col(YEAR) if year is None else year,
        "wanted_label": F.col(PERIOD_LABEL) if label is None else label,
    }
    renamed_df = measures_df.withColumnsRenamed(
        dict(zip([YEAR, PERIOD_LABEL], join_keys, strict=True))
    )
    return (
        slices.withColumns(join_keys)
        .join(renamed_df, [ENTITY, *join_keys], "left")
        .drop(*join_keys)
    )


def related_first_value(
    dataset: str, col_name: str, label: Column | None = None
) -> RelatedMeasures:
    """Build a related measure that reads one column from the first row of another dataset's latest batch."""
    return RelatedMeasures(
        dataset, {col_name: first_in_batch(col_name)}, label=label, first_row_only=True
    )


def _build_score_struct(indicator: Indicator, *details: Column) -> Column:
    metric = indicator.metric.cast("double")
    score = F.when(has_period(), indicator.score)
    return F.struct(
        F.lit(indicator.id).alias("indicator_id"),
        metric.alias("metric"),
        score.alias("score"),
        *details,
    )


def score_slices(slices: DataFrame, indicators: Iterable[Indicator]) -> DataFrame:
    """Return indicator_id, metric and score per slice and indicator. `slices` must already have the input columns."""
    return slices.select(
        *PERIOD_KEY, F.inline(F.array(*map(_build_score_struct, indicators)))
    )


class IndicatorGroup:
    """Indicators with the same dataset, grain and subject, evaluated over the same slices."""

    def __init__(self, indicators: Sequence[Indicator]) -> None:
        first = indicators[0]
        measures = {
            name: measure
            for indicator in indicators
            for name, measure in indicator.measures.items()
        }
        if len(measures) < sum(len(indicator.measures) for indicator in indicators):
            raise ValueError(
                f"indicators of dataset {first.dataset} must give their measures different names"
            )
        self.indicators = indicators
        self.subject = first.subject
        self.own = AggregationRequest(first.dataset, measures, first.grain)
        self.requests = [
            self.own,
            *(indicator.related for indicator in indicators if indicator.related),
        ]

    def slices(
        self,
        inputs: Inputs,
        summaries: AggregationResults,
        choose: Callable[[DataFrame], DataFrame] = current,
    ) -> tuple[DataFrame, dict[Indicator, list[str]]]:
        """Return the current or latest-per-period slices with all input columns, and each indicator's column names."""
        slices, input_cols = choose(summaries[self.own]), {}
        for indicator in self.indicators:
            prior_cols = set(slices.columns)
            if indicator.related:
                slices = indicator.related.attach_to(
                    slices, summaries[indicator.related]
                )
            if indicator.lookup:
                slices = indicator.lookup(slices, inputs)
            input_cols[indicator] = [
                *indicator.measures,
                *(name for name in slices.columns if name not in prior_cols),
            ]
        return slices, input_cols

    def assess(self, inputs: Inputs, summaries: AggregationResults) -> DataFrame:
        """Score every filer's current slice like `score_slices`, with two extra columns.

        `reason` explains a null score, and `figures` lists the score's inputs as (label, value) structs.
        """
        slices, input_cols = self.slices(inputs, summaries)

        def build_result_struct(indicator: Indicator) -> Column:
            structs_sql = ", ".join(
                f"struct('{name}' AS label, string({name}) AS value)"
                for name in input_cols[indicator]
            )
            details = F.lit(indicator.unscorable).alias("reason"), F.expr(
                f"array({structs_sql}) AS figures"
            )
            return _build_score_struct(indicator, *details)

        no_period_reason = (
            f"the last-loaded row of dataset {self.own.dataset} names no usable period"
        )
        reason = F.when(~has_period(), no_period_reason).when(
            F.col("score").isNull(), F.col("reason")
        )
        results = slices.select(
            *PERIOD_KEY, F.inline(F.array(*map(build_result_struct, self.indicators)))
        )
        return results.withColumn("reason", reason)


def group_indicators(indicators: Iterable[Indicator]) -> list[IndicatorGroup]:
    groups = defaultdict(list)
    for indicator in indicators:
        groups[indicator.dataset, indicator.grain, indicator.subject].append(indicator)
    return [IndicatorGroup(members) for members in groups.values()]


def score_current_slices(inputs: Inputs, indicator: Indicator) -> DataFrame:
    """Return the current slice of each scorable registered entity, with its input columns, metric and score."""
    group = IndicatorGroup([indicator])
    inputs = prune_to_current_periods(inputs, indicator.wants())
    slices, _ = group.slices(inputs, run_aggregations(inputs, group.requests))
    scored = slices.where(has_period()).withColumns(
        {"metric": indicator.metric, "score": indicator.score}
    )
    return scored.where("score IS NOT NULL").join(
        inputs.register.codes(indicator.subject), ENTITY
    )


def compute_current_scores(inputs: Inputs, indicator: Indicator) -> DataFrame:
    """Return one indicator's period, metric and score for each scorable registered entity."""
    return score_current_slices(inputs, indicator).select(
        *PERIOD_KEY, "metric", "score"
    )


def compute_score_history(inputs: Inputs, indicators: Iterable[Indicator]) -> DataFrame:
    """Score registered entities for every reported period, using each period's latest batch."""
    groups = group_indicators(indicators)
    summaries = run_aggregations(
        inputs, (request for group in groups for request in group.requests)
    )

    def score_group(group: IndicatorGroup) -> DataFrame:
        slices, _ = group.slices(inputs, summaries, choose=get_latest_summaries)
        return score_slices(
            slices.join(inputs.register.codes(group.subject), ENTITY), group.indicators
        )

    return union_all(map(score_group, groups)).where("score IS NOT NULL")
