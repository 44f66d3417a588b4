"""Helpers for building DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")
Schema = StructType | str

MAX_CONCURRENT_STEPS = 8
# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID in the upper bits.
POSITION_BITS = 33


@cache
def _parse_ddl(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def as_struct(schema: Schema) -> StructType:
    return StructType(list(_parse_ddl(schema))) if isinstance(schema, str) else schema


def constant_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimiser knows its size and no Python worker is needed."""
    schema = as_struct(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins and aggregations over it are pruned."""
    return constant_frame(spark, [], schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_STEPS,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Results are returned in input order. If any step fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use when processing costs far more than reading.

    Only non-empty partitions are counted, since a file with one row group has only one non-empty split. The check
    reads no columns and stops once it finds enough partitions, in which case the input is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    first_rows = df.selectExpr("monotonically_increasing_id() AS id").where(
        F.col("id") % 2**POSITION_BITS == 0
    )
    return (
        df.repartition(cores)
        if 0 < len(first_rows.take(cores // 2 + 1)) <= cores // 2
        else df
    )
