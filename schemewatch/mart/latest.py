"""The latest and previous risk scores for each entity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.catalogue import is_score
from schemewatch.functions.periods import PERIOD_LABEL, YEAR
from schemewatch.storage.tables import UpsertTable


def merge_scores(table: UpsertTable, results: DataFrame) -> None:
    """Upsert stored results into the latest scores table. Results may come from any runs, in any order.

    For each key, the two most recent runs across the stored and incoming scores are kept, so the result does not
    depend on how runs are batched. Only changed keys are written.
    """
    key_cols = list(table.key)
    score = F.col("raw_value").cast("decimal(24,6)").alias("score")
    entry = F.struct("calculation_id", "result_id", YEAR, PERIOD_LABEL, score)
    incoming = results.where(is_score()).select(
        *key_cols, entry.alias("entry"), F.lit(False).alias("stored")
    )
    matched = table.current(matching=incoming.select(key_cols))
    stored = matched.selectExpr(
        *key_cols, "explode(array(latest, previous)) AS entry", "true AS stored"
    )
    scores_per_run = (
        incoming.union(stored.where("entry IS NOT NULL"))
        .groupBy(*key_cols, F.col("entry.calculation_id").alias("run"))
        .agg(F.max(F.struct("entry", "stored")).alias("best"))
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(key_cols).orderBy(F.desc("run"))
    )
    merged = (
        scores_per_run.withColumn("recency", recency_rank)
        .where("recency <= 2")
        .groupBy(key_cols)
        .agg(
            F.expr("max(best.entry) FILTER (WHERE recency = 1) AS latest"),
            F.expr("max(best.entry) FILTER (WHERE recency = 2) AS previous"),
            F.expr("bool_and(best.stored) AS unchanged"),
        )
    )
    table.upsert(merged.where("NOT unchanged").drop("unchanged"))


def latest_scores(table: UpsertTable) -> DataFrame:
    """Return the latest scores as flat columns, with the change since the previous run."""
    return table.current().selectExpr(
        *table.key,
        *(f"latest.{name}" for name in ("calculation_id", YEAR, PERIOD_LABEL, "score")),
        "previous.score AS previous_score",
        "latest.score - previous.score AS score_change",
    )
