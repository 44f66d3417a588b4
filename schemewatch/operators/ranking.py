"""First/last row selection and row numbering that avoid moving a whole group or table to a single partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.operators.frames import POSITION_BITS
from schemewatch.storage.scratch import checkpoint


def _select_row_per_group(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("chosen")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "chosen.*")


def first_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return each group's first row by `order_by`. Partial aggregation shuffles only one row per group and task."""
    return _select_row_per_group(F.min_by, df, keys, order_by)


def last_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return each group's last row by `order_by`. Partial aggregation shuffles only one row per group and task."""
    return _select_row_per_group(F.max_by, df, keys, order_by)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, like a global `row_number` but computed in parallel.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones. Only
    the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        output_col,
        partition_offset + F.col(output_col).bitwiseAND(2**POSITION_BITS - 1),
    )


def consecutive_runs(df: DataFrame, keys: Sequence[str], number_col: str) -> DataFrame:
    """Return the `first` and `last` value of each maximal run of two or more consecutive integers per group.

    Values are first packed into 64-bit masks by a hash aggregation. Masks with no adjacent set bits and no boundary
    bit set are dropped, so when runs are rare, few rows reach the window sort.
    """
    masks = df.groupBy(*keys, F.expr(f"shiftright({number_col}, 6) AS block")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({number_col} & 63))) AS mask")
    )
    candidates = (
        masks.where("mask & (shiftleft(mask, 1) | 1) != 0 OR mask < 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .where("getbit(mask, bit) = 1")
        .selectExpr(*keys, "block * 64 + bit AS number")
    )
    # Gaps and islands: a value minus its row number is constant within a consecutive run.
    island_id = F.col("number") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("number")
    )
    runs = candidates.withColumn("run", island_id).groupBy(*keys, "run")
    return (
        runs.agg(F.min("number").alias("first"), F.max("number").alias("last"))
        .where("last > first")
        .drop("run")
    )


def max_or_default(df: DataFrame, column: str, default=None):
    """Return the maximum value of a column, or `default` if there is none."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else value
