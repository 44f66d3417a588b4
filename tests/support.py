"""Test helpers for building small extracts and comparing results."""

import io
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from schemewatch.operators.frames import as_struct
from schemewatch.sources.extract import DEDICATED_TABLES, SCHEMAS, STACKED_TABLE


def write_extract(
    output_dir: Path,
    returns: Mapping[str, list[dict]] | None = None,
    **tables: list[dict],
) -> str:
    """Write all extract tables, with `returns` keyed by dataset. Omitted fields are null and omitted tables empty."""
    for dataset, rows in (returns or {}).items():
        stacked_rows = [
            row
            | {
                "dataset": dataset,
                f"d{dataset}": None if row.get("null_struct") else row,
            }
            for row in rows
        ]
        tables.setdefault(DEDICATED_TABLES.get(dataset, STACKED_TABLE), []).extend(
            stacked_rows
        )
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(as_struct(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        tuple(record.values())
        for record in table.select(columns or table.column_names).to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, list)
        ],
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=2e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not all(map(_is_close, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _counted(spark: SparkSession, metric: str, action: Callable[[], object]) -> int:
    """Return the change in a local executor counter during `action`. Unlike stage history, it is never evicted."""
    source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = source.metricRegistry().getCounters()[metric]
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of records that the action's tasks read from files."""
    return _counted(spark, "recordsRead", action)


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    return _counted(spark, "shuffleRecordsWritten", action)


def count_bytes_to_driver(spark: SparkSession, action: Callable[[], object]) -> int:
    return _counted(spark, "resultSize", action)
