"""Plan key ranges for sorting a large table's loads without a shuffle.

Loads are sequential in time and their files are sorted, so a narrow range of the sort key spans only a few folders and a
few pages in each. The task that writes a compacted file reads its key ranges in order, directly from those folders, and
sorts each in memory. The driver collects only each folder's key range and about one sampled key per page.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from schemewatch.storage.tables import ROWS_PER_PAGE

# Target input size of a single sort, in rows and in Parquet bytes.
ROWS_PER_SORT = 2**19
BYTES_PER_SORT = 16 * 2**20
# Estimated cost of reopening a sorted file, expressed as rows read.
_FILE_OPEN_COST_ROWS = 1024
_MAX_SORTS_PER_KEY = 16


class KeyRange(NamedTuple):
    """An inclusive key range from `first` to `last`, and the folders that may contain keys in it."""

    first: int
    last: int
    folders: list[str]


def estimate_sort_count(rows: int, size: int) -> int:
    return math.ceil(max(rows / ROWS_PER_SORT, size / BYTES_PER_SORT))


def collect_folder_stats(df: DataFrame, key: str) -> dict[str, list[Row]]:
    """Collect key statistics for each folder, grouped by table name.

    Each row has the min and max key (`first`, `last`), the null count (`nulls`), a `sample` of keys, and the estimated
    overhead in rows of each additional read (`wasted`).
    """
    keys_df = df.select(
        "table_name",
        "_metadata.file_path",
        "_metadata.row_index",
        F.col(key).alias("key"),
    )
    sampled_key = F.when(
        F.xxhash64("row_index", "key") % ROWS_PER_PAGE == 0,
        F.struct("row_index", "key"),
    )
    file_stats = keys_df.groupBy("table_name", "file_path").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("key")).alias("nulls"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sort_array(F.collect_list(sampled_key))["key"].alias("sample"),
    )
    folder_stats = file_stats.groupBy(
        "table_name", F.regexp_replace("file_path", "/[^/]*$", "").alias("address")
    ).agg(
        F.sum("nulls").alias("nulls"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.flatten(F.collect_list("sample")).alias("sample"),
        F.expr(
            f"sum(if(sample = sort_array(sample), {_FILE_OPEN_COST_ROWS}, rows)) AS wasted"
        ),
    )
    stats_by_table = defaultdict(list)
    for folder in folder_stats.collect():
        stats_by_table[folder.table_name].append(folder)
    return stats_by_table


def plan_key_ranges(
    folder_stats: Sequence[Row], rows: int, size: int, target_bytes: int
) -> list[list[KeyRange]]:
    """Return the ordered key ranges for each compacted file of a table.

    Returns an empty list when a shuffle is preferable: some keys are null, a key is too skewed for a single task, or the
    files overlap so much that the table would be read more than twice.
    """
    sample = sorted(key for folder in folder_stats for key in folder.sample)
    file_count = math.ceil(size / target_bytes)
    sorts_per_file = math.ceil(estimate_sort_count(rows, size) / file_count)
    sort_count = sorts_per_file * file_count
    if not sample or any(folder.nulls for folder in folder_stats):
        return []
    if max(Counter(sample).values()) * sort_count > _MAX_SORTS_PER_KEY * len(sample):
        return []
    file_index_by_start = {
        sample[i * len(sample) // sort_count]: i // sorts_per_file
        for i in range(1, sort_count)
    }
    file_index_by_start[min(folder.first for folder in folder_stats)] = 0
    starts = sorted(file_index_by_start)
    ends = [
        *(start - 1 for start in starts[1:]),
        max(folder.last for folder in folder_stats),
    ]
    key_ranges = [
        KeyRange(start, end, []) for start, end in zip(starts, ends, strict=True)
    ]
    overhead_rows = 0
    for folder in folder_stats:
        overlapping_ranges = key_ranges[
            bisect_right(starts, folder.first) - 1 : bisect_right(starts, folder.last)
        ]
        overhead_rows += (len(overlapping_ranges) - 1) * folder.wasted
        for key_range in overlapping_ranges:
            key_range.folders.append(unquote(folder.address))
    ranges_by_file = defaultdict(list)
    for key_range in key_ranges:
        ranges_by_file[file_index_by_start[key_range.first]].append(key_range)
    return list(ranges_by_file.values()) if overhead_rows <= rows else []
