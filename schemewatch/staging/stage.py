"""Staging layer with one table per sheet name, whose columns evolve as filers add them.

Filers can submit arbitrary headers and sheet names, so neither is part of a fixed schema. Each load is a single write
with one folder per table. Every row contains:

- table_name, submission_id, sheet_no and row_no: the source location;
- time_added_to_db and row_id: the load order, which matches source order if submissions are numbered by arrival;
- all cells, both as raw text and parsed as numbers or dates (see `columns`);
- for declared tables, the envelope columns, a struct named after the table with the other declared columns cast to
  their types, and `unreadable`, the names of the columns that failed to convert.

Each load also writes a batch index and a snapshot of all column types after the load.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schemewatch import datasets
from schemewatch.datasets import COMMON_FIELDS, SHEET_PREFIX
from schemewatch.filings import ROW_KEY, SHEET_KEY, get_data_rows
from schemewatch.functions.cells import first_position_map
from schemewatch.functions.periods import timestamp_ntz_literal
from schemewatch.operators.batches import LOAD_TIME, list_batches
from schemewatch.operators.frames import as_struct, run_concurrently, union_all
from schemewatch.operators.ranking import max_or_default, with_row_number
from schemewatch.operators.skew import lookup_join, bucket_by_hash, salted_join
from schemewatch.staging import columns
from schemewatch.staging.declarations import Declarations, is_envelope_column
from schemewatch.staging.pruning import LOAD_TICK, to_epoch_micros
from schemewatch.storage.scratch import checkpoint
from schemewatch.storage.tables import LOAD_NAME, LoadIds, DynamicTables, Table

LOAD_ORDER = [LOAD_TICK, "row_id"]
# A cell takes only a few bytes in a shuffle, but 100+ bytes during the sort once its name and type are attached.
CELLS_PER_TASK = 2**20
_BASE_SCHEMA = (
    f"table_name string, submission_id bigint, sheet_no int, row_no int, {LOAD_TICK} bigint, unreadable array<string>, "
    + ", ".join(
        f"{name} {data_type.simpleString()}"
        for name, data_type in COMMON_FIELDS.items()
    )
)
_SCHEMA_WITH_CELLS = f"{_BASE_SCHEMA}, {columns.VARIANT_COLUMNS_SCHEMA}"


def assign_load_times(sheets: DataFrame, start_time: datetime) -> DataFrame:
    """Assign load times one microsecond apart, by arrival and then tab order, so each sheet is a separate batch."""
    numbered_sheets = with_row_number(
        sheets, ["received_at", *SHEET_KEY], "sequence", start=0
    )
    return numbered_sheets.withColumn(
        LOAD_TIME,
        timestamp_ntz_literal(start_time) + F.expr("INTERVAL 1 MICROSECOND * sequence"),
    ).drop("sequence")


def _dataset_column() -> Column:
    return F.substr("table_name", F.lit(len(SHEET_PREFIX) + 1)).alias("dataset")


def _estimate_num_partitions(sheets: DataFrame, sheet_rows: DataFrame) -> int | None:
    """Estimate partitions from the cell count, including headers. Return None for small loads to let Spark decide."""
    sheet_sizes = sheets.select(*SHEET_KEY, "width").join(
        sheet_rows.groupBy(SHEET_KEY).count().hint("merge"), SHEET_KEY
    )
    num_partitions = math.ceil(
        (sheet_sizes.selectExpr("sum((count + 1) * width)").first()[0] or 0)
        / CELLS_PER_TASK
    )
    return (
        max(num_partitions, sheets.sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def to_stage_layout(records: DataFrame) -> DataFrame:
    """Convert records with `dataset`, the common columns and a struct per dataset (e.g. d0404) to the stage layout."""
    stage_columns = {
        "table_name": F.concat(F.lit(SHEET_PREFIX), "dataset"),
        LOAD_TICK: to_epoch_micros(F.col(LOAD_TIME)),
    }
    struct_renames = {f"d{code}": SHEET_PREFIX + code for code in datasets.FIELDS}
    return (
        records.withColumns(stage_columns)
        .withColumnsRenamed(struct_renames)
        .drop("dataset")
    )


@dataclass(frozen=True)
class Stage:
    tables: DynamicTables
    index: Table
    types: Table

    def append(
        self,
        sheets: DataFrame,
        sheet_rows: DataFrame,
        load_id: str,
        declarations: Declarations,
    ) -> None:
        """Append the data rows of sheets with assigned load times. For duplicate column names, keep the leftmost."""
        keys = F.transform(declarations.column_names("headers"), columns.to_variant_key)
        if not self.tables.has(load_id):
            num_partitions = _estimate_num_partitions(sheets, sheet_rows)
            keyed_sheets = (
                sheets.repartition(num_partitions, *SHEET_KEY)
                if num_partitions
                else sheets
            ).withColumn("keys", keys)
            mapped_sheets = declarations.with_positions(keyed_sheets).withColumn(
                "positions", first_position_map("keys")
            )
            mapped_sheets = mapped_sheets.withColumns(
                {
                    "table_name": F.col("sheet_name"),
                    LOAD_TICK: to_epoch_micros(F.col(LOAD_TIME)),
                }
            )
            layouts = mapped_sheets.select(
                *SHEET_KEY,
                "table_name",
                "width",
                LOAD_TIME,
                LOAD_TICK,
                "declared",
                "positions",
            )
            rows = get_data_rows(layouts, sheet_rows, num_partitions).withColumn(
                "row_id", F.col("row_no").cast("bigint")
            )
            output_columns = [
                "table_name",
                *ROW_KEY,
                LOAD_TIME,
                *LOAD_ORDER,
                *columns.build_variant_columns("positions"),
            ]
            self.tables.append(
                declarations.typed(rows, keep=output_columns), load_id, ROW_KEY
            )
        headers = sheets.select(
            F.col("sheet_name").alias("table_name"), F.explode(keys).alias("key")
        )
        run_concurrently(
            sheets.sparkSession,
            [
                partial(self._index, load_id),
                partial(self._type_columns, headers, load_id),
            ],
        )

    def take_over(self, records: DataFrame, load_id: str) -> None:
        """Import externally staged returns, preserving their load times and row IDs. See `to_stage_layout`."""
        self.tables.append(to_stage_layout(records), load_id, LOAD_ORDER)
        self._index(load_id)

    def _batches_from_rows(self, load_ids: LoadIds, *group_by: str) -> DataFrame:
        rows = self.tables.read_all(f"{_BASE_SCHEMA}, {LOAD_NAME} string", load_ids)
        return list_batches(
            rows.select("*", _dataset_column()), by=[LOAD_TICK, *group_by]
        )

    def _index(self, load_id: str) -> None:
        self.index.append(self._batches_from_rows([load_id]), load_id)

    def _type_columns(self, headers: DataFrame, load_id: str) -> None:
        cells = union_all(
            [
                columns.cells_of(self.tables.read_all(_SCHEMA_WITH_CELLS, [load_id])),
                headers,
            ]
        )
        self.types.append(
            columns.evolve_column_types(self.column_types(), cells),
            self.types.in_turn(load_id),
        )

    def batches(self, load_ids: Collection[str]) -> DataFrame:
        """Return the batch index for the given loads, including LOAD_NAME. Scan the rows of any unindexed load."""
        indexed_batches = self.index.read(
            load_ids, f"{self.index.schema}, {LOAD_NAME} string"
        )
        unindexed_loads = set(load_ids) - set(self.index.loads())
        return (
            indexed_batches.unionByName(
                checkpoint(self._batches_from_rows(unindexed_loads, LOAD_NAME))
            )
            if unindexed_loads
            else indexed_batches
        )

    def last_load_time(self, since: datetime) -> datetime | None:
        """Return the latest load time at or after `since`, or None. Index statistics alone usually rule out a match."""
        return max_or_default(
            self.batches(self.tables.loads()).where(
                F.col(LOAD_TICK) >= to_epoch_micros(timestamp_ntz_literal(since))
            ),
            LOAD_TIME,
        )

    def typed(
        self,
        table_name: str,
        declared_schema: StructType,
        load_ids: LoadIds = None,
        with_cells: bool = False,
    ) -> DataFrame:
        """Read a table with the requested declared columns flattened to the top level."""
        read_schema = as_struct(_SCHEMA_WITH_CELLS if with_cells else _BASE_SCHEMA)
        if not (
            nested_fields := [
                field
                for field in declared_schema
                if not is_envelope_column(field.name, field.dataType)
            ]
        ):
            return self.tables.read_one(table_name, read_schema, load_ids)
        rows = self.tables.read_one(
            table_name, read_schema.add(table_name, StructType(nested_fields)), load_ids
        )
        return rows.select("*", f"{table_name}.*").drop(table_name)

    def returns(
        self, dataset: str, load_ids: LoadIds = None, condition: str = "true"
    ) -> DataFrame:
        """Read a dataset's declared columns for scoring. Each sheet is a batch, so its row numbers serve as row_id."""
        rows = self.typed(
            SHEET_PREFIX + dataset, datasets.declared_schema(dataset), load_ids
        )
        return rows.where(condition).selectExpr(*datasets.returns_schema(dataset).names)

    def records(self) -> DataFrame:
        """Read the declared columns of all tables in the layout that `take_over` expects."""
        read_schema = as_struct(_BASE_SCHEMA)
        for code, fields in datasets.FIELDS.items():
            read_schema.add(SHEET_PREFIX + code, datasets.to_struct_type(fields))
        structs = (
            F.col(SHEET_PREFIX + code).alias(f"d{code}") for code in datasets.FIELDS
        )
        return self.tables.read_all(read_schema).select(
            _dataset_column(), *COMMON_FIELDS, *structs
        )

    def column_types(self) -> DataFrame:
        """Return the table_name, column_name and column_type of every column submitted so far."""
        return self.types.read(sorted(self.types.loads())[-1:])

    def _read_columns(
        self, table_name: str, types: Mapping[str, str | None], struct_name: str
    ) -> DataFrame:
        cells = F.struct(
            *(
                columns.read_typed_column(name, column_type).alias(name)
                for name, column_type in types.items()
            )
        )
        return self.tables.read_one(table_name, _SCHEMA_WITH_CELLS).select(
            *ROW_KEY, LOAD_TIME, cells.alias(struct_name)
        )

    def fields(self, table_name: str, names: Sequence[str] | None = None) -> DataFrame:
        """Read the given submitted columns (all by default) into a `fields` struct, using their current types.

        A value is null if the source sheet lacked the column or the cell does not match its type; see `misfits`.
        """
        known_columns = self.column_types().where(F.col("table_name") == table_name)
        known_columns = (
            known_columns
            if names is None
            else known_columns.where(F.col("column_name").isin(*names))
        )
        types = dict(known_columns.select("column_name", "column_type").collect())
        return self._read_columns(
            table_name,
            {name: types.get(name) for name in names or sorted(types)},
            "fields",
        )

    def submitted(self, table_name: str, names: Sequence[str]) -> DataFrame:
        """Read the raw values of the given columns, nested in a `submitted` struct to avoid name collisions."""
        return self._read_columns(table_name, dict.fromkeys(names), "submitted")

    def misfits(self) -> DataFrame:
        """Return the location and raw text of every cell that does not match its column's type."""
        cells = columns.cells_of(
            self.tables.read_all(_SCHEMA_WITH_CELLS), *ROW_KEY
        ).where("text IS NOT NULL")
        types = self.column_types().withColumn(
            "key", columns.to_variant_key(F.col("column_name"))
        )
        typed_cells = lookup_join(
            cells, types, ["table_name", "key"], bucket_by_hash(F.struct(*ROW_KEY))
        )
        return typed_cells.where(columns.is_type_mismatch()).select(
            *ROW_KEY, *columns.COLUMN_KEY, "column_type", "text"
        )

    def origins(self) -> DataFrame:
        """Return the table_name and submission_id of every staged row."""
        return self.tables.read_all("table_name string, submission_id bigint")

    def rows_by_submission(self, workbooks: DataFrame) -> DataFrame:
        """Add each workbook's sorted stage table names (staged_tables) and total row count (staged_rows)."""
        table_counts = self.origins().groupBy("submission_id", "table_name").count()
        by_workbook = workbooks.join(table_counts, "submission_id", "left").groupBy(
            workbooks.columns
        )
        staged_tables = F.sort_array(F.collect_list("table_name")).alias(
            "staged_tables"
        )
        return by_workbook.agg(
            staged_tables, F.expr("coalesce(sum(count), 0) AS staged_rows")
        )

    def column_profile(self) -> DataFrame:
        """Return table_rows and the `columns.profile_columns` statistics for every submitted column of every table."""
        column_stats = columns.profile_columns(
            self.column_types(),
            columns.cells_of(self.tables.read_all(_SCHEMA_WITH_CELLS)),
        )
        row_counts = (
            self.origins().groupBy("table_name").agg(F.count("*").alias("table_rows"))
        )
        profile = salted_join(
            column_stats, row_counts, ["table_name"], "column_name", "left"
        ).fillna(0, ["table_rows"])
        metadata_columns = [*columns.COLUMN_KEY, "column_type"]
        return profile.select(
            *metadata_columns,
            "table_rows",
            *column_stats.drop(*metadata_columns).columns,
        )
