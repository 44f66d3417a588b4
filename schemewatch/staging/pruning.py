"""Plan data skipping for staging table scans from a set of required batches.

Rows are mostly stored in load order, so unneeded batches form long contiguous ranges. Loads with no required batch
are pruned entirely. In the remaining loads, especially compacted ones, the largest ranges become a pushdown filter
that lets Parquet skip files and pages. The scan returns a superset of the required batches and never a partial batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.operators.frames import union_all
from schemewatch.storage.scratch import checkpoint
from schemewatch.storage.tables import LOAD_NAME, ROWS_PER_PAGE

LOAD_TICK = "load_tick"
MAX_SKIP_RANGES_PER_DATASET = 128
# Evaluating one batch for pruning costs about as much as aggregating this many rows.
MIN_ROWS_PER_BATCH = 16


def to_epoch_micros(ts: Column) -> Column:
    """Convert timestamp_ntz to epoch microseconds. Spark pushes Parquet filters down for numbers, not timestamp_ntz."""
    minutes = (
        F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)
    ) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast(
        "bigint"
    )


class ScanPlan(NamedTuple):
    """The loads to scan for a dataset, and the inclusive LOAD_TICK ranges to skip within them."""

    loads: Sequence[str] = ()
    skipped: Sequence[Sequence[int]] = ()

    def condition(self) -> str:
        return (
            " AND ".join(
                f"({LOAD_TICK} < {first}L OR {LOAD_TICK} > {last}L)"
                for first, last in self.skipped
            )
            or "true"
        )


def get_prunable_datasets(batches: DataFrame) -> list[str]:
    """Return the datasets in a batch index, excluding those with so many small batches that a full scan is cheaper."""
    sizes = batches.groupBy("dataset").agg(
        F.count("*").alias("batches"), F.avg("rows").alias("rows")
    )
    prunable = sizes.where(
        (F.col("batches") <= ROWS_PER_PAGE) | (F.col("rows") >= MIN_ROWS_PER_BATCH)
    )
    return sorted(row.dataset for row in prunable.collect())


def plan_scans(batches: DataFrame, required: DataFrame) -> dict[str, ScanPlan]:
    """Build a scan plan per dataset for the `required` subset of `batches`. Omitted datasets need not be read."""
    combined = union_all(
        [
            batches.select("dataset", LOAD_TICK, "rows"),
            required.select("dataset", LOAD_TICK, LOAD_NAME),
        ]
    )
    ticks = combined.groupBy("dataset", LOAD_TICK).agg(
        F.sum("rows").alias("rows"), F.collect_set(LOAD_NAME).alias("loads")
    )
    ticks = checkpoint(
        ticks.repartitionByRange("dataset", LOAD_TICK).withColumn(
            "range", F.spark_partition_id()
        )
    )

    is_required = F.size("loads") > 0
    running_required_count = F.count_if(is_required).over(
        Window.partitionBy("range", "dataset").orderBy(LOAD_TICK)
    )
    skippable = (
        ticks.withColumn("stretch", running_required_count)
        .where(~is_required)
        .groupBy("range", "dataset", "stretch")
    )
    skip_ranges = skippable.agg(
        F.sum("rows").alias("rows"),
        F.array(F.min(LOAD_TICK), F.max(LOAD_TICK)).alias("ends"),
    )
    rank = F.row_number().over(Window.partitionBy("dataset").orderBy(F.desc("rows")))
    ranked = skip_ranges.where(F.col("rows") >= ROWS_PER_PAGE).withColumn("rank", rank)
    parts = [
        ranked.where(F.col("rank") <= MAX_SKIP_RANGES_PER_DATASET),
        ticks.select("dataset", F.explode("loads")),
    ]
    plans = (
        union_all(parts)
        .groupBy("dataset")
        .agg(F.collect_set("col"), F.collect_list("ends"))
    )
    return {
        dataset: ScanPlan(sorted(loads), sorted(skipped))
        for dataset, loads, skipped in plans.collect()
    }
