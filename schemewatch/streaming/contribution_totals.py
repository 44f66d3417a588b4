"""Maintain contribution totals per entity and period as records and corrections arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schemewatch.operators.batches import LOAD_TIME, PERIOD_KEY, has_period
from schemewatch.storage.tables import UpsertTable
from schemewatch.streaming import running

_LATEST_BATCH_COLUMNS = ("standing_rows", "standing_amount", "standing_receivables")
_SCHEMA = (
    "entity_id string, referenceperiodyear bigint, referenceperiod string, newest_load timestamp_ntz, "
    "standing_rows bigint, standing_amount decimal(38,6), standing_receivables decimal(38,6), "
    "all_batches_amount decimal(38,6), version bigint"
)


class ContributionTotals:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = UpsertTable(spark, f"{folder}/totals", _SCHEMA, key=PERIOD_KEY)

    def merge(self, records: DataFrame, batch_id: int) -> None:
        """Merge records into the totals. Each stored total is aggregated as an extra record of its latest batch."""
        new_rows = records.where(has_period()).selectExpr(
            *PERIOD_KEY,
            f"{LOAD_TIME} AS newest_load",
            "1 AS standing_rows",
            "contribution_amount AS standing_amount",
            "contribution_receivables AS standing_receivables",
            "contribution_amount AS all_batches_amount",
        )
        combined = new_rows.unionByName(
            self.table.current(matching=new_rows.select(PERIOD_KEY))
        )
        batch_totals = combined.groupBy(
            *PERIOD_KEY, F.col("newest_load").alias(LOAD_TIME)
        ).agg(
            *(
                F.sum(name).alias(name)
                for name in (*_LATEST_BATCH_COLUMNS, "all_batches_amount")
            )
        )
        period_totals = batch_totals.groupBy(PERIOD_KEY).agg(
            F.max(LOAD_TIME).alias("newest_load"),
            *(F.max_by(name, LOAD_TIME).alias(name) for name in _LATEST_BATCH_COLUMNS),
            F.sum("all_batches_amount").alias("all_batches_amount"),
        )
        self.table.upsert(period_totals, batch_id)

    def follow(
        self, contributions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        records = contributions.select(
            *PERIOD_KEY, LOAD_TIME, "contribution_amount", "contribution_receivables"
        )
        return running.start(records, self.merge, f"{self.folder}/progress", every)

    def read(self) -> DataFrame:
        return self.table.current()
