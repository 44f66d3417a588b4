"""Append-only Parquet tables.

Each write goes to its own folder, `load=<name>`, and is committed once Spark writes the _SUCCESS marker there.
A committed load is never rewritten, which makes jobs safe to restart. Nothing is overwritten or deleted, so readers
never see a partially replaced table. Assumes a single writer at a time.

Compaction copies multiple loads into one folder under `merged`, tags each row with its LOAD_NAME, and then records the
folder's loads in a manifest. Compacted loads keep their names and can still be read individually.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from schemewatch.operators.frames import (
    Schema,
    as_struct,
    empty_frame,
    run_concurrently,
)
from schemewatch.operators.ranking import last_row
from schemewatch.operators.skew import lookup_join
from schemewatch.storage import files

LoadIds = Iterable[str | int] | None
# A table name and a function that returns the rows of one of its files as a single sorted partition.
SortedFile = tuple[str, Callable[[], DataFrame]]

LOAD_NAME = "load_name"
# Parquet page row limit. A filter on a sort column skips this many rows at a time.
ROWS_PER_PAGE = 4096
# Maximum number of lookup keys to push down as a filter, which Parquet can use to skip files.
PUSHED_KEYS = 1024

_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_LOAD_PATH_PATTERN = "/load=([^/~]+)(?!.*/load=)"
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]{0,99}"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_safe_folder_name(name: Column) -> Column:
    """Map a name from the data to a unique folder name: the name itself if it is path-safe, otherwise its hash."""
    return F.when(name.rlike(rf"^{_SAFE_NAME_PATTERN}\z"), name).otherwise(
        F.concat(F.lit("~"), F.sha2(name, 256))
    )


def _table_folder_name(name: str) -> str:
    return "table=" + (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else f"~{hashlib.sha256(name.encode()).hexdigest()}"
    )


def load_name_column() -> Column:
    """Return a row's load name, taken from the LOAD_NAME column if compacted and from the file path otherwise."""
    return F.coalesce(
        LOAD_NAME, F.regexp_extract("_metadata.file_path", _LOAD_PATH_PATTERN, 1)
    )


class _LoadSelection(NamedTuple):
    """The folders of the selected loads, and the names of unselected loads compacted into the same folders."""

    folders: list[str]
    others: list[str]


@dataclass(frozen=True)
class LoadFolders:
    """A folder that stores named loads."""

    spark: SparkSession
    path: str

    @property
    def merges(self) -> "LoadFolders":
        return LoadFolders(self.spark, f"{self.path}/merged")

    def finished_merges(self) -> list[str]:
        """Return the names of committed merges, oldest first."""
        names = (
            files.list_names(self.spark, self.merges.path)
            if files.exists(self.spark, self.merges.path)
            else []
        )
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def merged_loads(self) -> dict[str, str]:
        """Map the name of each compacted load to its folder."""
        if not (merges := self.finished_merges()):
            return {}
        manifest = json.loads(
            files.read_text(self.spark, f"{self.merges.path}/{merges[-1]}.json")
        )
        return {
            load: f"{self.merges.path}/{folder}" for load, folder in manifest.items()
        }

    def finish_merge(self, merge_name: str, loads: Iterable[str]) -> None:
        """Commit a merge by writing its manifest, which atomically redirects reads of these loads to the merged folder."""
        folder_by_load = self.merged_loads() | dict.fromkeys(
            loads, self.merges.loads()[merge_name]
        )
        manifest = json.dumps(
            {load: folder.rpartition("/")[2] for load, folder in folder_by_load.items()}
        )
        files.write_text_atomic(
            self.spark, f"{self.merges.path}/{merge_name}.json", manifest
        )

    def loads(self) -> dict[str, str]:
        """Map the name of each committed load to its folder."""
        committed = sorted(
            files.list_folders_containing(self.spark, self.path, "_SUCCESS")
        )
        folder_by_load = {
            name.removeprefix("load=").partition("~")[0]: f"{self.path}/{name}"
            for name in committed
        }
        return folder_by_load | self.merged_loads()

    def _attempts(self, load: str | int) -> Iterator[str]:
        return (
            f"{self.path}/load={load}" + (f"~{retry}" if retry else "")
            for retry in count()
        )

    def _select(self, loads: LoadIds) -> _LoadSelection:
        """Resolve the given committed loads (all if None) to folders. A single uncompacted load needs no full listing."""
        names = None if loads is None else set(map(str, loads))
        if (
            names is not None
            and len(names) == 1
            and names.isdisjoint(self.merged_loads())
        ):
            attempts = takewhile(
                lambda folder: files.exists(self.spark, folder), self._attempts(*names)
            )
            return _LoadSelection(
                [
                    folder
                    for folder in attempts
                    if files.exists(self.spark, f"{folder}/_SUCCESS")
                ],
                [],
            )
        committed = self.loads()
        selected = committed.keys() if names is None else committed.keys() & names
        folders = {committed[name] for name in selected}
        return _LoadSelection(
            sorted(folders),
            sorted(
                name
                for name in committed.keys() - selected
                if committed[name] in folders
            ),
        )

    def _scan(
        self, selection: _LoadSelection, schema: Schema, **options: str | bool
    ) -> DataFrame:
        """Read the selected loads. Include LOAD_NAME in the schema to get each row's load name."""
        fields = as_struct(schema)
        if not selection.folders:
            return empty_frame(self.spark, fields)
        read_schema = StructType(
            [
                *(f for f in fields if f.name != LOAD_NAME),
                StructField(LOAD_NAME, StringType()),
            ]
        )
        rows = (
            self.spark.read.schema(read_schema)
            .options(**options)
            .parquet(*selection.folders)
        )
        if selection.others:
            rows = rows.where(
                f"{LOAD_NAME} IS NULL OR {LOAD_NAME} NOT IN ({', '.join(map(repr, selection.others))})"
            )
        if LOAD_NAME in fields.names:
            rows = rows.withColumn(LOAD_NAME, load_name_column())
        return rows.selectExpr(*(f"`{name}`" for name in fields.names))

    def has(self, load: str | int) -> bool:
        return bool(self._select([load]).folders)

    def in_turn(self, name: str) -> str:
        """Prefix an ordered load's name with a sequence number: its existing one if committed, otherwise the next."""
        committed = self.loads()
        return next(
            (load for load in committed if load.partition("-")[2] == name),
            f"{len(committed) + 1:08d}-{name}",
        )

    def _save(self, writer: DataFrameWriter, load: str | int) -> None:
        """Write a load unless it is already committed. A retry uses a new folder and leaves the failed attempt in place."""
        if not _LOAD_NAME_PATTERN.fullmatch(str(load)):
            raise ValueError(
                f"{load!r} cannot name a load: use letters, digits, '_', '.' and '-'"
            )
        if self.has(load):
            return
        writer.option(_SUCCESS_MARKER_OPTION, True).save(self._next_attempt(load))

    def _next_attempt(self, load: str | int) -> str:
        return next(
            attempt
            for attempt in self._attempts(load)
            if not files.exists(self.spark, attempt)
        )

    def _writer(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> DataFrameWriter:
        if not sort_by:
            return rows.write.format("parquet")
        sorted_writer = rows.sortWithinPartitions(*sort_by).write.format("parquet")
        return sorted_writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)

    def write_merge(
        self,
        rows: DataFrame,
        merge_name: str,
        sort_by: Sequence[str],
        presorted: Sequence[SortedFile] = (),
    ) -> str:
        """Write rows from several loads in the standard load layout and return the folder, not yet visible to readers.

        `DynamicTables` may also have `presorted` files, which are written as is. Each runs as a separate job and goes to
        a subfolder of its table's folder. The _SUCCESS marker is written once all jobs have succeeded.
        """
        folder = self.merges._next_attempt(merge_name)

        def write_rows() -> None:
            self._writer(rows, sort_by).option(_SUCCESS_MARKER_OPTION, False).save(
                folder, mode="append"
            )

        def write_file(
            index: int, table_name: str, read_rows: Callable[[], DataFrame]
        ) -> None:
            writer = (
                read_rows()
                .write.option(_SUCCESS_MARKER_OPTION, False)
                .option("parquet.page.row.count.limit", ROWS_PER_PAGE)
            )
            writer.parquet(f"{folder}/{_table_folder_name(table_name)}/{index:05d}")

        if not self.merges.has(merge_name):
            jobs = [
                write_rows,
                *(
                    partial(write_file, index, *file)
                    for index, file in enumerate(presorted)
                ),
            ]
            run_concurrently(
                self.spark, jobs, at_once=self.spark.sparkContext.defaultParallelism + 1
            )
            files.write_text_atomic(self.spark, f"{folder}/_SUCCESS", "")
        return self.merges.loads()[merge_name]


class CsvExport(LoadFolders):
    """CSV output intended for people rather than downstream jobs."""

    def write(self, rows: DataFrame, load: str | int) -> None:
        self._save(rows.write.format("csv").options(**_CSV_OPTIONS), load)


@dataclass(frozen=True)
class Table(LoadFolders):
    """A table whose schema is either declared or merged from all of its loads.

    `found_by` is the lookup key column. If `confirmed_by` is set, a load becomes visible only once that table has
    committed a load of the same name, which allows atomic commits across several tables.
    """

    schema: Schema | None = None
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    found_by: str | None = None
    confirmed_by: LoadFolders | None = None

    def _writer(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> DataFrameWriter:
        writer = super()._writer(rows, sort_by).partitionBy(*self.partition_by)
        if self.found_by in (None, *self.partition_by):
            return writer
        bloom_filter = {
            f"enabled#{self.found_by}": True,
            f"fpp#{self.found_by}": 1e-5,
            "adaptive.enabled": True,
        }
        return writer.options(
            **{
                f"parquet.bloom.filter.{option}": value
                for option, value in bloom_filter.items()
            }
        )

    def append(self, rows: DataFrame, load: str | int) -> None:
        """Append the rows as one load. This is a no-op if the load is already committed."""
        if self.schema is not None:
            fields = as_struct(self.schema)
            rows = rows.selectExpr(
                *(
                    f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                    for f in fields
                )
            )
        self._save(self._writer(rows), load)

    def create(self) -> None:
        """Write an empty load if the table has none, so that other tools can discover the table and its schema."""
        if not self.loads():
            self.append(empty_frame(self.spark, self.schema), "created")

    def counted_loads(self) -> set[str]:
        loads = set(self.loads())
        return loads & set(self.confirmed_by.loads()) if self.confirmed_by else loads

    def read(self, loads: LoadIds = None, schema: Schema | None = None) -> DataFrame:
        """Read the given loads, or all visible loads by default. A missing table or load reads as empty."""
        selection = self._select(
            self.counted_loads() if loads is None and self.confirmed_by else loads
        )
        if schema := schema or self.schema:
            return self._scan(
                selection,
                schema,
                **({"basePath": self.path} if self.partition_by else {}),
            )
        reader = self.spark.read.option("mergeSchema", True)
        return (
            reader.parquet(*selection.folders)
            if selection.folders
            else self.spark.range(0).select()
        )

    def read_except(self, load: str | int) -> DataFrame:
        """Read all visible loads except one, so that a restarted run does not see its own output."""
        return self.read(self.counted_loads() - {str(load)})

    def look_up(self, batch: DataFrame, ignoring: Iterable[str] = ()) -> DataFrame:
        """Return the stored rows whose `found_by` key appears in the batch, excluding the loads in `ignoring`.

        A small key set is pushed down as a filter, so partition pruning, statistics and Bloom filters skip most of the
        table. A larger one is broadcast-joined to a table scan. The table is shuffled only if that is too large as well.
        """
        loads = self.counted_loads() - set(ignoring)
        existing_rows = self.read(loads)
        lookup_keys = batch.select(self.found_by).dropna().distinct()
        collected_keys = (
            [value for (value,) in lookup_keys.take(PUSHED_KEYS + 1)] if loads else []
        )
        if len(collected_keys) <= PUSHED_KEYS:
            return existing_rows.where(F.col(self.found_by).isin(collected_keys))
        return lookup_join(existing_rows, lookup_keys, [self.found_by], how="left_semi")

    def insert_absent(self, rows: DataFrame, load: str | int) -> None:
        """Insert the rows whose key is not yet in the table. Existing keys are never updated."""
        if not self.has(load):
            existing_rows = self.look_up(rows) if self.found_by else self.read()
            self.append(
                rows.join(existing_rows.select(*self.key), list(self.key), "left_anti"),
                load,
            )


class DynamicTables(LoadFolders):
    """A set of tables whose names come from the data. Each load is a single write, partitioned by table."""

    def _writer(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> DataFrameWriter:
        with_partition_column = rows.withColumn(
            "table", to_safe_folder_name(F.col("table_name"))
        )
        return (
            super()
            ._writer(with_partition_column, ["table", *sort_by])
            .partitionBy("table")
        )

    def append(self, rows: DataFrame, load: str | int, sort_by: Sequence[str]) -> None:
        """Append each row to the table given by its table_name column."""
        self._save(self._writer(rows, sort_by), load)

    def _select_one(self, name: str, loads: LoadIds) -> _LoadSelection:
        """Resolve one table's folders in the given loads without listing the folders of other tables."""
        subdir = _table_folder_name(name)
        folders, excluded_loads = self._select(loads)
        parents = {folder.rpartition("/")[0] for folder in folders}
        matches = {
            f"{parent}/{load}"
            for parent in parents
            for load in files.list_folders_containing(self.spark, parent, subdir)
        }
        return _LoadSelection(
            [f"{folder}/{subdir}" for folder in folders if folder in matches],
            excluded_loads,
        )

    def holds(self, name: str, loads: LoadIds = None) -> bool:
        """Return whether the table has a folder in any of the loads."""
        return bool(self._select_one(name, loads).folders)

    def read_one(self, name: str, schema: Schema, loads: LoadIds = None) -> DataFrame:
        return self._scan(
            self._select_one(name, loads), schema, recursiveFileLookup=True
        )

    def read_all(self, schema: Schema, loads: LoadIds = None) -> DataFrame:
        return self._scan(self._select(loads), schema, recursiveFileLookup=True)


@dataclass(frozen=True)
class TableFolder:
    """A folder of tables. Names may come from the data, so they are URL-encoded for use as folder names."""

    spark: SparkSession
    path: str

    def table(self, name: str, schema: Schema | None = None, **table_options) -> Table:
        return Table(
            self.spark, f"{self.path}/{quote(name, safe='')}", schema, **table_options
        )

    def table_names(self) -> list[str]:
        return sorted(
            map(
                unquote,
                files.list_folders_containing(self.spark, self.path, "*/_SUCCESS"),
            )
        )


class SnapshotTable(Table):
    """A table that is replaced by writing a full snapshot. Earlier versions stay on disk as an audit trail."""

    def version(self) -> int:
        return max(map(int, self.loads()), default=0)

    def replace(self, rows: DataFrame) -> None:
        self.append(rows, self.version() + 1)

    def current(self) -> DataFrame:
        return self.read([self.version()])


class UpsertTable(Table):
    """A table with one row per key, whose schema includes `version bigint`.

    An upsert writes only the changed rows. A full snapshot is written every `FULL_COPY_EVERY` upserts, so readers
    only need the latest snapshot and the deltas after it.
    """

    FULL_COPY_EVERY = 16

    def _versions(self) -> list[int]:
        return sorted(map(int, self.loads()))

    def _since_full_copy(self) -> DataFrame:
        versions = self._versions()
        return self.read(
            versions[
                (len(versions) - 1) // self.FULL_COPY_EVERY * self.FULL_COPY_EVERY :
            ]
        )

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally filtered by a semi join on the columns of `matching`."""
        versioned_rows = self._since_full_copy()
        if matching is not None:
            versioned_rows = versioned_rows.join(
                matching.distinct(), matching.columns, "left_semi"
            )
        return last_row(versioned_rows, self.key, ["version"]).drop("version")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update rows, one per key. Versions must increase; repeating a committed version is a no-op."""
        versions = self._versions()
        if version is None:
            version = max(versions, default=0) + 1
        rows = rows.withColumn("version", F.lit(version))
        if versions and len(versions) % self.FULL_COPY_EVERY == 0:
            rows = last_row(
                self._since_full_copy().unionByName(rows), self.key, ["version"]
            )
        self.append(rows, version)
