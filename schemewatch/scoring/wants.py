"""Resolve which batches a result depends on, using only batch metadata and without reading any data rows.

Each indicator or statistic declares *input requirements*: the rows it needs from a dataset and period. These are
matched against the batch index to find the *required batches*. Lineage copies the matching rows, and scoring uses the
required batches of the results it is about to compute to prune the rest of the history.
"""

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.functions.periods import PERIOD_LABEL, YEAR, Grain
from schemewatch.operators.batches import ENTITY, LOAD_TIME
from schemewatch.operators.frames import constant_frame
from schemewatch.operators.ranking import last_row
from schemewatch.scoring.inputs import Inputs
from schemewatch.storage.scratch import checkpoint

# Requirement scopes, in order: a period's most recently loaded rows, the first of those, all of the period's rows,
# everything the entity has filed, and lookups of other entities' rows, which only the indicator itself can resolve.
STANDING = "standing"
FIRST = "first"
ALL_BATCHES = "all batches"
EVER_FILED = "ever filed"
LOOKED_UP = "looked up"


class InputRequirement(NamedTuple):
    """The rows an indicator needs. Its result period is the current period of the `dated_by` dataset and grain.

    `year` and `label` derive the required period from the result period, and `grain` determines which rows fall in it.
    """

    indicator_id: str
    dated_by: tuple[str, Grain]
    dataset: str
    scope: str
    grain: Grain = Grain.MONTH
    year: Column | None = None
    label: Column | None = None

    @property
    def grain_name(self) -> str:
        return EVER_FILED if self.scope == EVER_FILED else self.grain.value

    def period(self) -> Column:
        """Return a struct of the required year and label for an indicator result."""
        if self.scope == EVER_FILED:
            return F.expr("struct(0L AS year, '' AS label)")
        period = F.expr(f"struct({YEAR} AS year, {PERIOD_LABEL} AS label)")
        for name, override in (("year", self.year), ("label", self.label)):
            period = period if override is None else period.withField(name, override)
        return period


def _join_requirements(
    results: DataFrame, requirements: Iterable[InputRequirement]
) -> DataFrame:
    """Return one row per result and distinct requirement of its indicator. The static requirements are broadcast."""
    periods, rows = {}, set()
    for req in (req for req in requirements if req.scope != LOOKED_UP):
        period_key = req.scope == EVER_FILED, repr(req.year), repr(req.label)
        period_no, _ = periods.setdefault(period_key, (len(periods), req))
        rows.add((req.indicator_id, req.dataset, req.scope, req.grain_name, period_no))
    schema = (
        "indicator_id string, dataset string, scope string, grain string, period_no int"
    )
    joined = results.join(
        F.broadcast(constant_frame(results.sparkSession, sorted(rows), schema)),
        "indicator_id",
    )
    joined = joined.withColumn(
        "period",
        F.get(F.array(*(req.period() for _, req in periods.values())), "period_no"),
    )
    return joined.select(
        ENTITY, "indicator_id", "dataset", "scope", "grain", "period.*"
    )


def _explode_period_labels() -> Column:
    """Explode a row into one (`grain`, `label`) pair per grain, plus an EVER_FILED pair common to all rows."""
    by_grain = (part for grain in Grain for part in (F.lit(grain.value), grain.label()))
    return F.explode(F.create_map(*by_grain, F.lit(EVER_FILED), F.lit(""))).alias(
        "grain", "label"
    )


def match_required_batches(
    results: DataFrame, batches: DataFrame, requirements: Sequence[InputRequirement]
) -> DataFrame:
    """Return the rows of `batches` that each result requires, with its indicator_id and the requirement's `scope`."""
    join_keys = ["dataset", ENTITY, "grain", "year", "label"]
    candidates = batches.select("*", _explode_period_labels()).withColumn(
        "year", F.expr(f"if(grain = '{EVER_FILED}', 0L, {YEAR})")
    )
    dataset_grains = sorted({req.dataset + req.grain_name for req in requirements})
    candidates = candidates.where(F.concat("dataset", "grain").isin(dataset_grains))
    latest_first = Window.partitionBy(*join_keys, "indicator_id", "scope").orderBy(
        F.desc(LOAD_TIME), "first_row_id"
    )
    is_latest = F.col(LOAD_TIME) == F.first(LOAD_TIME).over(latest_first)
    is_first = F.rank().over(latest_first) == 1
    in_scope = F.when(F.col("scope") == FIRST, is_first).when(
        F.col("scope") == STANDING, is_latest
    )
    matched = (
        _join_requirements(results, requirements)
        .join(candidates, join_keys)
        .withColumn("in_scope", in_scope.otherwise(True))
    )
    return matched.where("in_scope").select(*batches.columns, "indicator_id", "scope")


def _get_current_required_batches(
    requirements: Sequence[InputRequirement], batches: DataFrame
) -> DataFrame:
    """Return each entity's latest batches, which set its current periods, plus the batches those periods require."""
    latest = checkpoint(
        last_row(batches, ["dataset", ENTITY], [LOAD_TIME, "last_row_id"])
    )
    if not requirements:
        return latest
    # Results with the same `dated_by` share a period, so one placeholder result represents all of them.
    by_grain = latest.select("*", _explode_period_labels())
    periods = by_grain.selectExpr(
        ENTITY, YEAR, f"label AS {PERIOD_LABEL}", "dataset || grain AS indicator_id"
    )
    rekeyed = [
        req._replace(indicator_id=req.dated_by[0] + req.dated_by[1].value)
        for req in requirements
    ]
    return latest.unionByName(
        match_required_batches(periods, batches, rekeyed).select(batches.columns)
    )


def prune_to_current_periods(
    inputs: Inputs, requirements: Iterable[InputRequirement]
) -> Inputs:
    """Return inputs that can skip history these requirements do not need, without changing the current results."""
    requirements = list(requirements)
    referenced_codes = {
        code for req in requirements for code in (req.dataset, req.dated_by[0])
    }
    full_scan_codes = {
        req.dataset for req in requirements if req.scope in (LOOKED_UP, EVER_FILED)
    }

    def select_batches(batches: DataFrame, codes: Collection[str]) -> DataFrame:
        applicable = [req for req in requirements if req.dataset in codes]
        candidates = batches.where(
            F.col("dataset").isin(
                sorted({*codes, *(req.dated_by[0] for req in applicable)})
            )
        )
        return _get_current_required_batches(applicable, candidates).where(
            F.col("dataset").isin(sorted(codes))
        )

    return inputs.narrowed(referenced_codes - full_scan_codes, select_batches)
