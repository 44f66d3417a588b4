"""Scoring inputs backed by the staging tables."""

from collections.abc import Collection, Mapping, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch import datasets
from schemewatch.operators.frames import union_all
from schemewatch.register import Register
from schemewatch.scoring.inputs import RowSelector
from schemewatch.staging.pruning import ScanPlan, plan_scans, get_prunable_datasets
from schemewatch.staging.stage import Stage


class StagedInputs:
    """A snapshot of exactly the given staged loads, plus a register. Later loads and compactions do not affect it."""

    def __init__(
        self,
        stage: Stage,
        loads: Collection[str],
        register: Register,
        scan_plans: Mapping[str, ScanPlan] | None = None,
    ) -> None:
        self.spark = stage.tables.spark
        self.stage = stage
        self.loads = sorted(loads)
        self.register = register
        self._narrowed_to = dict(scan_plans or {})
        # Cache per dataset so its files are listed only once, however many indicators read it.
        self.returns, self.table_of = cache(self._returns), cache(self._table_of)

    def _returns(self, dataset: str) -> DataFrame:
        scan_plan = self._narrowed_to.get(dataset, ScanPlan(self.loads))
        return self.stage.returns(dataset, scan_plan.loads, scan_plan.condition())

    def _table_of(self, dataset: str) -> str | None:
        name = datasets.SHEET_PREFIX + dataset
        return name if self.stage.tables.holds(name, self.loads) else None

    def stacked(self, codes: Sequence[str]) -> DataFrame:
        return union_all(
            self.returns(code).withColumn("dataset", F.lit(code)) for code in codes
        )

    def records(self, codes: Sequence[str]) -> DataFrame:
        def read_records(code: str) -> DataFrame:
            fields = f"struct({', '.join(datasets.FIELDS[code])}) AS d{code}"
            return self.returns(code).selectExpr(
                f"'{code}' AS dataset", *datasets.COMMON_FIELDS, fields
            )

        return union_all(map(read_records, codes))

    @cached_property
    def _index(self) -> DataFrame:
        return self.stage.batches(self.loads)

    def batches(self) -> DataFrame:
        return self._index

    def narrowed(self, codes: Collection[str], selector: RowSelector) -> "StagedInputs":
        """Return inputs whose scans can skip the batches `selector` excludes. Selection reads only the batch index."""
        if not (
            codes := get_prunable_datasets(
                self._index.where(F.col("dataset").isin(sorted(codes)))
            )
        ):
            return self
        batches = self._index.where(F.col("dataset").isin(codes))
        scan_plans = dict.fromkeys(codes, ScanPlan()) | plan_scans(
            batches, selector(self._index, codes)
        )
        return StagedInputs(self.stage, self.loads, self.register, scan_plans)
