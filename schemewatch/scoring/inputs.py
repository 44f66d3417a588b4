"""The input interface for scoring, and aggregation planning that lets several consumers share one dataset scan."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.functions.periods import Grain
from schemewatch.operators.batches import SLICE_KEY, summarise_batches
from schemewatch.operators.frames import run_concurrently
from schemewatch.register import Register
from schemewatch.storage.scratch import checkpoint

# Datasets in the same table are aggregated in one pass, as long as their combined measures stay within this limit.
_MAX_MEASURES_PER_PASS = 16

# Takes all batches and a collection of dataset codes, and returns the required batches of those datasets.
RowSelector = Callable[[DataFrame, Collection[str]], DataFrame]


class Inputs(Protocol):
    """A data source for scoring: an extract or a warehouse's staging layer."""

    spark: SparkSession
    register: Register

    def returns(self, dataset: str) -> DataFrame:
        """Return the staged rows of a dataset, conforming to `datasets.returns_schema`."""

    def table_of(self, dataset: str) -> str | None:
        """Return the name of the (possibly shared) table that stores a dataset, or None if nothing is staged for it."""

    def stacked(self, codes: Sequence[str]) -> DataFrame:
        """Return the union of several datasets, with a `dataset` column and the fields of all of them."""

    def records(self, codes: Sequence[str]) -> DataFrame:
        """Return several datasets' rows with `dataset`, the common columns and one struct per dataset (e.g. d0404)."""

    def batches(self) -> DataFrame:
        """Return all batches, in the format produced by `list_batches`."""

    def narrowed(self, codes: Collection[str], selector: RowSelector) -> "Inputs":
        """Return inputs that may prune any batches of the given datasets that `selector` does not return."""


@dataclass(frozen=True, eq=False)
class AggregationRequest:
    """A request for aggregates over a dataset's rows, per entity, batch and period."""

    dataset: str
    measures: Mapping[str, Column]
    grain: Grain = Grain.MONTH


AggregationResults = Mapping[AggregationRequest, DataFrame]


def _aggregate_in_one_pass(
    inputs: Inputs, requests: Sequence[AggregationRequest]
) -> dict[AggregationRequest, DataFrame]:
    grain = requests[0].grain
    if len(requests) == 1:
        return {
            requests[0]: summarise_batches(
                inputs.returns(requests[0].dataset), requests[0].measures, grain
            )
        }
    prefixes = {request: f"request_{index}_" for index, request in enumerate(requests)}
    measures = {
        prefixes[request] + name: measure
        for request in requests
        for name, measure in request.measures.items()
    }
    rows = inputs.stacked(sorted({request.dataset for request in requests}))
    summaries = checkpoint(summarise_batches(rows, measures, grain, by=["dataset"]))

    def select_result(request: AggregationRequest) -> DataFrame:
        measure_cols = (
            f"{prefixes[request]}{name} AS {name}" for name in request.measures
        )
        return summaries.where(F.col("dataset") == request.dataset).selectExpr(
            *SLICE_KEY, "last_row_id", *measure_cols
        )

    return {request: select_result(request) for request in requests}


def _plan_aggregation_passes(
    inputs: Inputs, requests: Iterable[AggregationRequest]
) -> list[list[AggregationRequest]]:
    request_groups = defaultdict(list)
    passes_by_table = defaultdict(list)
    for request in requests:
        request_groups[request.dataset, request.grain].append(request)
    for (dataset, grain), group in request_groups.items():
        passes = passes_by_table[inputs.table_of(dataset) or dataset, grain]
        for pass_requests in passes:
            if (
                sum(len(request.measures) for request in pass_requests + group)
                <= _MAX_MEASURES_PER_PASS
            ):
                pass_requests += group
                break
        else:
            passes.append(group)
    return [group for passes in passes_by_table.values() for group in passes]


def run_aggregations(
    inputs: Inputs, requests: Iterable[AggregationRequest]
) -> AggregationResults:
    """Run the requests with at most one aggregation per dataset and grain, since Catalyst does not merge aggregations.

    An aggregation shared by several requests is computed eagerly; the others stay lazy.
    """
    results = run_concurrently(
        inputs.spark,
        (
            partial(_aggregate_in_one_pass, inputs, group)
            for group in _plan_aggregation_passes(inputs, requests)
        ),
    )
    return {
        request: summaries
        for result in results
        for request, summaries in result.items()
    }
