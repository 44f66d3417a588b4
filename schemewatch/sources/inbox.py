"""The drop folder that filers upload to, backed by either a folder tree or a table with one row per file."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.functions.filenames import (
    file_name,
    parent_folder,
    is_csv,
    is_workbook,
)
from schemewatch.operators.frames import constant_frame, union_all
from schemewatch.operators.skew import lookup_join, bucket_by_hash, with_group_aggregate
from schemewatch.operators.tasks import flat_map
from schemewatch.sources.csv_ranges import read_in_ranges
from schemewatch.sources.folder_tree import list_folder, read_file
from schemewatch.sources.inventory import InventoryColumns, list_inventory_files
from schemewatch.storage.files import to_qualified_uri
from schemewatch.storage.scratch import checkpoint

# Workbooks are compressed and slow to decode, so use a smaller input size per task than for Parquet.
FILE_BYTES_PER_TASK = 16 * 2**20


class Inbox(Protocol):
    @property
    def listing(self) -> DataFrame:
        """The relative file_path, received_at and size_bytes of every file."""

    def contents(self, predicate: Column) -> DataFrame:
        """Return file_path and file_bytes for the files whose file_path satisfies `predicate`."""

    def with_bytes(self, files: DataFrame) -> DataFrame:
        """Add file_bytes for each file_path. A large CSV file may be split into several rows, each with a `part`."""


@dataclass(frozen=True)
class TableInbox:
    """An inbox backed by a table of file_path, received_at and file_bytes."""

    files: DataFrame

    @property
    def listing(self) -> DataFrame:
        return self.files.selectExpr(
            "file_path", "received_at", "bigint(length(file_bytes)) AS size_bytes"
        )

    def contents(self, predicate: Column) -> DataFrame:
        """Return the matching files, repartitioning only if there are too few partitions to decode on all cores."""
        files = self.files.where(predicate).select("file_path", "file_bytes")
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        return (
            files.repartition(parallelism, "file_path")
            if files.rdd.getNumPartitions() < parallelism
            else files
        )

    def with_bytes(self, files: DataFrame) -> DataFrame:
        return lookup_join(self.contents(F.lit(True)), files, ["file_path"])


@dataclass(frozen=True)
class FolderInbox:
    """An inbox backed by a folder tree that is listed and read on the executors.

    Spark's binaryFile source is unsuitable because it skips empty files and names starting with '_' or '.',
    and every upload must appear in the audit log. CSV files larger than `range_bytes` are split across tasks.
    """

    root: str
    listing: DataFrame
    range_bytes: int = FILE_BYTES_PER_TASK

    @classmethod
    def from_inventory(
        cls,
        inventory: DataFrame,
        root: str,
        prefix: str | None = None,
        names: InventoryColumns = InventoryColumns(),
    ) -> "FolderInbox":
        """Build an inbox from the storage inventory keys under `prefix` (by default, the path of the root URI)."""
        root = to_qualified_uri(inventory.sparkSession, str(root))
        prefix = unquote(urlsplit(root).path).lstrip("/") if prefix is None else prefix
        return cls(root, list_inventory_files(inventory, prefix, names))

    @classmethod
    def scan(cls, spark: SparkSession, root: str) -> "FolderInbox":
        """List the tree breadth-first, distributing each level's folders across the executors."""
        root = to_qualified_uri(spark, str(root))
        schema = "file_path string, received_at timestamp_ntz, size_bytes bigint, is_folder boolean"
        folders = constant_frame(spark, [("",)], "file_path string")
        levels = []
        while not folders.isEmpty():
            folders = folders.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            )
            levels.append(
                checkpoint(
                    flat_map(folders, list_folder, [F.lit(root), "file_path"], schema)
                )
            )
            folders = levels[-1].where("is_folder")
        return cls(root, union_all(levels).where("NOT is_folder").drop("is_folder"))

    def contents(self, predicate: Column) -> DataFrame:
        return self.with_bytes(self.listing.where(predicate).select("file_path"))

    def with_bytes(self, files: DataFrame) -> DataFrame:
        with_sizes = files.join(
            self.listing.select("file_path", "size_bytes"), "file_path", "left"
        )
        is_large_csv = is_csv() & F.coalesce(
            F.col("size_bytes") > self.range_bytes, F.lit(False)
        )
        total_bytes, has_large_csv = with_sizes.agg(
            F.sum("size_bytes"), F.bool_or(is_large_csv)
        ).first()
        num_tasks = max(
            (total_bytes or 0) // FILE_BYTES_PER_TASK,
            files.sparkSession.sparkContext.defaultParallelism,
        )
        if not has_large_csv:
            return with_file_bytes(files.repartition(num_tasks, "file_path"), self.root)
        whole_files = with_file_bytes(
            with_sizes.where(~is_large_csv).repartition(num_tasks, "file_path"),
            self.root,
        )
        csv_splits = read_in_ranges(
            with_sizes.where(is_large_csv), self.root, self.range_bytes, num_tasks
        )
        return union_all([whole_files, csv_splits]).drop("size_bytes")


def with_file_bytes(files: DataFrame, root_uri: str) -> DataFrame:
    """Add file_bytes by reading each file_path relative to the fully qualified `root_uri`."""
    args = [F.lit(root_uri), "file_path"]
    return flat_map(
        files, read_file, args, "file_bytes binary", keep=files.columns, batch_size=1
    )


def list_workbooks(inbox: Inbox) -> DataFrame:
    """List all workbooks recursively, including unreadable ones, and flag the latest in each folder."""
    workbooks = inbox.listing.where(is_workbook()).select(
        "file_path",
        parent_folder().alias("folder"),
        file_name().alias("file_name"),
        "size_bytes",
        "received_at",
    )
    sort_key = F.struct("received_at", "file_path")
    with_latest = with_group_aggregate(
        workbooks, ["folder"], bucket_by_hash("file_path"), "newest", F.max, sort_key
    )
    return with_latest.select(
        *workbooks.columns, (sort_key == F.col("newest")).alias("newest_in_folder")
    )
