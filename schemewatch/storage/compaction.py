"""Compact a table's small loads into fewer files, each covering a range of the table's sort key.

Compacted output is written alongside the source loads, validated against their row counts, and then committed with a
single small write. Readers therefore always see each row exactly once, even if the job is interrupted. Superseded
folders are kept because running queries may still read them; `list_superseded_folders` lists them for manual cleanup.

Large dynamic tables are compacted by key range (see `stretches`), which writes their rows once with no intermediate
output. All other tables are shuffled.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schemewatch.operators.frames import run_concurrently, union_all
from schemewatch.storage import files, stretches
from schemewatch.storage.scratch import checkpoint
from schemewatch.storage.tables import (
    LOAD_NAME,
    LoadFolders,
    DynamicTables,
    SortedFile,
    Table,
    load_name_column,
)

TARGET_FILE_BYTES = 256 * 2**20
# Cap each compaction at this many target-size files to limit the work lost if the job is interrupted.
FILES_PER_MERGE = 4096

_METRICS = ("loads", "files", "rows", "bytes")
_STATS_SCHEMA = "merge string, table_name string, " + ", ".join(
    f"{metric}_{phase} bigint" for phase in ("before", "after") for metric in _METRICS
)


def _get_stats_table(table: LoadFolders) -> Table:
    return Table(table.spark, f"{table.merges.path}/tally", _STATS_SCHEMA)


def _with_load_name(df: DataFrame) -> DataFrame:
    padded_df = (
        df
        if LOAD_NAME in df.columns
        else df.withColumn(LOAD_NAME, F.lit(None).cast("string"))
    )
    return padded_df.withColumn(LOAD_NAME, load_name_column())


@dataclass(frozen=True)
class Compaction:
    """A rewrite of several folders into one. `folders` maps each to its load IDs; `size` is their total in bytes."""

    table: LoadFolders
    name: str
    folders: Mapping[str, Sequence[str]]
    size: int
    order: Sequence[str]
    target_bytes: int

    @property
    def _tables(self) -> list[str]:
        return ["table_name"] if isinstance(self.table, DynamicTables) else []

    def _counted(self, rows: DataFrame, phase: str) -> DataFrame:
        table_name = (
            F.col("table_name") if self._tables else F.lit(basename(self.table.path))
        )
        file_stats = rows.groupBy(
            table_name.alias("table_name"), "_metadata.file_path", "_metadata.file_size"
        ).count()
        folder = F.regexp_replace("file_path", "(/[0-9]+)?/[^/]*$", "")
        aggregations = (
            F.count_distinct(folder),
            F.count("*"),
            F.sum("count"),
            F.sum("file_size"),
        )
        return (
            file_stats.groupBy("table_name")
            .agg(*aggregations)
            .toDF("table_name", *(f"{metric}_{phase}" for metric in _METRICS))
        )

    def _into_files(self, rows: DataFrame, before_stats: DataFrame) -> DataFrame:
        """Repartition rows into output files, skipping the range sampling pass if every table fits in one file."""
        total_bytes = self.size
        if self._tables:
            total_bytes, max_table_bytes = before_stats.agg(
                F.sum("bytes_before"), F.max("bytes_before")
            ).first()
            if (max_table_bytes or 0) <= self.target_bytes:
                return rows.repartition(*self._tables)
        return rows.repartitionByRange(
            max(math.ceil(total_bytes / self.target_bytes), 1),
            *self._tables,
            *self.order,
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.table.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        ).parquet(*folders)

    def _in_order(
        self, schema: StructType, key_ranges: Sequence[stretches.KeyRange]
    ) -> DataFrame:
        def read_sorted_range(key_range: stretches.KeyRange) -> DataFrame:
            source_df = self.table.spark.read.schema(schema).parquet(
                *key_range.folders, recursiveFileLookup=True
            )
            rows = _with_load_name(source_df).where(
                F.col(self.order[0]).between(key_range.first, key_range.last)
            )
            return rows.coalesce(1).sortWithinPartitions(*self.order)

        return union_all(map(read_sorted_range, key_ranges)).coalesce(1)

    def _unshuffled_files(
        self, source_df: DataFrame, before_stats: DataFrame
    ) -> list[SortedFile]:
        """Plan output files for tables too large for one sort that can be compacted by key range, largest first."""
        if (
            not self._tables
            or not self.order
            or dict(source_df.dtypes)[self.order[0]] != "bigint"
        ):
            return []
        exceeds_sort_limit = f"rows_before > {stretches.ROWS_PER_SORT} OR bytes_before > {stretches.BYTES_PER_SORT}"
        large_tables = (
            before_stats.where(exceeds_sort_limit)
            .select("bytes_before", "rows_before", "table_name")
            .dropna()
            .collect()
        )
        if not large_tables:
            return []
        large_tables_df = source_df.where(
            F.col("table_name").isin([table.table_name for table in large_tables])
        )
        folder_stats = stretches.collect_folder_stats(large_tables_df, self.order[0])

        def plan_table_files(
            size_bytes: int, rows: int, table_name: str
        ) -> list[SortedFile]:
            if not (
                planned_files := stretches.plan_key_ranges(
                    folder_stats[table_name], rows, size_bytes, self.target_bytes
                )
            ):
                return []
            schema = self._read(
                {
                    folder
                    for key_ranges in planned_files
                    for key_range in key_ranges
                    for folder in key_range.folders
                }
            ).schema
            return [
                (table_name, partial(self._in_order, schema, key_ranges))
                for key_ranges in planned_files
            ]

        tasks = (
            partial(plan_table_files, *table)
            for table in sorted(large_tables, reverse=True)
        )
        return [
            file
            for table_files in run_concurrently(self.table.spark, tasks)
            for file in table_files
        ]

    def write(self) -> None:
        """Write the compacted output with each table's merged schema and record before/after stats. Does not commit."""
        spark = self.table.spark
        stats_table = _get_stats_table(self.table)
        if stats_table.has(self.name):
            return
        source_df = self._read(self.folders)
        before_stats = checkpoint(self._counted(source_df, "before"))
        sorted_files = self._unshuffled_files(source_df, before_stats)
        needs_shuffle = F.lit(True)
        if sorted_files:
            needs_shuffle = F.isnull("table_name") | ~F.col("table_name").isin(
                sorted({name for name, _ in sorted_files})
            )
        rows = self._into_files(
            _with_load_name(source_df).where(needs_shuffle),
            before_stats.where(needs_shuffle),
        )
        output_folder = self.table.write_merge(
            rows, self.name, self.order, sorted_files
        )
        after_stats = self._counted(
            spark.read.schema(rows.schema).parquet(
                output_folder, recursiveFileLookup=True
            ),
            "after",
        )
        stats_table.append(
            before_stats.join(after_stats, "table_name", "full").withColumn(
                "merge", F.lit(self.name)
            ),
            self.name,
        )

    def finish(self) -> None:
        """Commit the compaction after verifying that the output is complete and every table's row count matches."""
        stats_table = _get_stats_table(self.table)
        if not (
            stats_table.has(self.name)
            and stats_table.read([self.name])
            .where("NOT rows_before <=> rows_after")
            .isEmpty()
        ):
            raise RuntimeError(
                f"merge {self.name} of {self.table.path} does not hold the rows that it would replace"
            )
        self.table.finish_merge(
            self.name,
            (load_id for load_ids in self.folders.values() for load_id in load_ids),
        )


def plan_compactions(
    table: LoadFolders,
    sort_columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> Iterator[Compaction]:
    """Yield compactions for groups of folders whose average file size is below half the target.

    Finish each compaction before requesting the next. Previously compacted output that is still small is recompacted,
    but only together with new loads. The table must be a `DynamicTables` or unpartitioned.
    """
    loads_by_folder = defaultdict(list)
    compacted_folders = set(table.merged_loads().values())
    for load_id, folder in table.loads().items():
        loads_by_folder[folder].append(load_id)
    data_file_glob = "*/*.parquet" if isinstance(table, DynamicTables) else "*.parquet"
    load_folders = {
        f"{table.path}/{name}"
        for name in files.list_folders_containing(
            table.spark, table.path, data_file_glob
        )
    }
    groups, remaining_bytes = [], 0
    for folder in sorted(loads_by_folder.keys() & (load_folders | compacted_folders)):
        size_bytes, file_count = files.get_folder_stats(table.spark, folder)
        # Exclude the _SUCCESS marker from the file count.
        if size_bytes < (file_count - 1) * target_bytes / 2:
            if remaining_bytes <= 0:
                groups, remaining_bytes = [*groups, {}], FILES_PER_MERGE * target_bytes
            groups[-1][folder], remaining_bytes = (
                size_bytes,
                remaining_bytes - size_bytes,
            )
    for folder_sizes in (
        group
        for group in groups
        if len(group) > 1 and not group.keys() <= compacted_folders
    ):
        digest = hashlib.sha256(
            " ".join(map(basename, folder_sizes)).encode()
        ).hexdigest()[:12]
        name, folders = f"{len(table.finished_merges()) + 1:08d}-{digest}", {
            folder: loads_by_folder[folder] for folder in folder_sizes
        }
        yield Compaction(
            table, name, folders, sum(folder_sizes.values()), sort_columns, target_bytes
        )


def compact(
    table: LoadFolders,
    sort_columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact small loads, reusing fully written output after a restart. This is a no-op without new loads."""
    for compaction in plan_compactions(table, sort_columns, target_bytes):
        compaction.write()
        compaction.finish()


def get_compaction_history(table: LoadFolders) -> DataFrame:
    """Return per-table load, file, row and byte counts before and after each committed compaction."""
    return _get_stats_table(table).read(table.finished_merges())


def list_superseded_folders(table: LoadFolders) -> list[str]:
    """List the folders replaced by committed compactions. They are safe to delete once older queries have finished."""
    written_folders = {
        f"{table.path}/{name}"
        for name in files.list_folders_containing(table.spark, table.path, "_SUCCESS")
    }
    committed_compactions = set(table.finished_merges())
    written_folders |= {
        folder
        for compaction_name, folder in table.merges.loads().items()
        if compaction_name in committed_compactions
    }
    return sorted(written_folders - set(table.loads().values()))
