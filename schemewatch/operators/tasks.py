"""Helpers for running Python functions on executors, for the few steps that have no Spark built-in."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schemewatch.operators.frames import Schema, as_struct

Columns = Mapping[str, np.ndarray | pa.Array | list]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules["schemewatch"])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column name to values."""
    register_pickle_by_value()
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        as_struct(schema), prefers_large_types=use_large_types
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_batches, as_struct(schema))


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    input_cols: Sequence[Column | str],
    schema: str,
    keep: Sequence[str] = (),
    batch_size: int = 128,
) -> DataFrame:
    """Call `func` with each row's `input_cols` and return the records it yields, along with the row's `keep` columns.

    Data is transferred through Arrow, and at most `batch_size` output records are buffered at a time.
    """
    output_schema = StructType([*df.select(*keep).schema, *StructType.fromDDL(schema)])

    def expand_row(row: dict) -> Iterator[dict]:
        return (row | record for record in func(*row.pop("arguments").values()))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in expand_row(row)
        )
        while chunk := list(islice(records, batch_size)):
            yield {
                name: [record.get(name) for record in chunk]
                for name in output_schema.names
            }

    return map_batches(
        df.select(*keep, F.struct(*input_cols).alias("arguments")),
        expand_batches,
        output_schema,
    )
