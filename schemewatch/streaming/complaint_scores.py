"""Incrementally rescore communication indicators 4, 5 and 6 as complaint records arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schemewatch.functions.periods import Grain
from schemewatch.operators.batches import (
    ENTITY,
    LOAD_TIME,
    PERIOD_KEY,
    SLICE_KEY,
    current,
    summarise_batches,
)
from schemewatch.operators.ranking import last_row
from schemewatch.register import SCHEME, Register
from schemewatch.scoring import conduct
from schemewatch.scoring.indicator import score_slices
from schemewatch.storage.tables import UpsertTable
from schemewatch.streaming import running

_PERIOD_FIELDS = "referenceperiodyear bigint, referenceperiod string"


class ComplaintScores:
    """Maintains scores and every quarter's latest batch counts, since a late record may change which quarter is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.indicators = [
            conduct.poor_communication(),
            conduct.inaccurate_information(),
            conduct.retiree_communication(),
        ]
        self.counts = {
            name: count
            for indicator in self.indicators
            for name, count in indicator.measures.items()
        }
        count_fields = ", ".join(f"{name} bigint" for name in self.counts)
        self.tallies = UpsertTable(
            spark,
            f"{folder}/tallies",
            f"entity_id string, {_PERIOD_FIELDS}, {LOAD_TIME} timestamp_ntz, last_row_id bigint, {count_fields}, version bigint",
            key=PERIOD_KEY,
        )
        self.scores = UpsertTable(
            spark,
            f"{folder}/scores",
            f"entity_id string, indicator_id string, {_PERIOD_FIELDS}, metric bigint, score int, version bigint",
            key=[ENTITY, "indicator_id"],
        )

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Merge records into the counts and rescore their entities. Those that can no longer be scored get null scores."""
        new_counts = summarise_batches(records, self.counts, Grain.QUARTER)
        combined = new_counts.unionByName(
            self.tallies.current(matching=new_counts.select(ENTITY))
        )
        batch_counts = combined.groupBy(SLICE_KEY).agg(
            F.max("last_row_id").alias("last_row_id"),
            *(F.sum(name).alias(name) for name in self.counts),
        )
        self.tallies.upsert(last_row(batch_counts, PERIOD_KEY, [LOAD_TIME]), batch_id)

        slices = current(
            self.tallies.current(matching=self.tallies.read([batch_id]).select(ENTITY))
        )
        self.scores.upsert(score_slices(slices, self.indicators), batch_id)

    def follow(self, complaints: DataFrame, every: str | None = None) -> StreamingQuery:
        records = complaints.select(
            *SLICE_KEY, "row_id", "type_of_complaint", "employment_status"
        )
        return running.start(records, self.merge, f"{self.folder}/progress", every)

    def read(self, register: Register) -> DataFrame:
        """Return the scores of currently registered schemes, including those registered after they filed."""
        return (
            self.scores.current()
            .where("score IS NOT NULL")
            .join(register.codes(SCHEME), ENTITY)
        )
