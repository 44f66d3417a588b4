"""Splitting large WARC archives for parallel reads that give the same result as a sequential read.

A task cannot tell whether the first record it finds in a byte range is real, or part of another record's payload. Each
task therefore reads up to the first record beyond its range, and a window function checks that the next split starts
there. Misaligned splits are rescanned from the corrected offset until all splits are contiguous.
"""

from collections.abc import Iterator

from pyarrow import NativeFile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemewatch.llm.salvage import find_first_record
from schemewatch.operators.tasks import flat_map
from schemewatch.storage import files
from schemewatch.storage.scratch import checkpoint

# The conventional WARC file size. Larger archives take an extra read to find the split boundaries.
SPLIT_BYTES = 2**30
_SPAN_SCHEMA = "start bigint, end bigint"


def open_archive(address: str) -> NativeFile:
    file_system, path = files.resolve_arrow_path(address)
    return file_system.open_input_file(path)


def _find_span(
    address: str, size: int, low: int, high: int, start: int | None
) -> Iterator[dict]:
    """Yield the split for bytes `low` to `high`. If `start` is None, search for it and yield nothing if not found."""
    with open_archive(address) as file:
        if start is None:
            start = find_first_record(file, low, range(low, high))
        if start is not None:
            yield {
                "start": start,
                "end": find_first_record(file, start, range(high, size)) or size,
            }


def _with_spans(ranges: DataFrame, num_partitions: int) -> DataFrame:
    range_cols = ["archive", "size", "low", "high"]
    return flat_map(
        ranges.repartition(num_partitions),
        _find_span,
        [*range_cols, "start"],
        _SPAN_SCHEMA,
        keep=range_cols,
    )


def compute_archive_splits(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return splits (archive, start, end) covering `archives` (archive, size). No record or gap spans two splits."""
    whole_file_splits = archives.where(F.col("size") <= split_bytes).selectExpr(
        "archive", "0L AS start", "size AS end"
    )
    range_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    ranges = archives.where(F.col("size") > split_bytes).withColumn("low", range_starts)
    if not (num_ranges := ranges.count()):
        return whole_file_splits

    ranges = ranges.withColumns(
        {"high": F.col("low") + split_bytes, "start": F.when(F.col("low") == 0, 0)}
    )
    splits = checkpoint(_with_spans(ranges, num_ranges))
    previous_end = F.lag("end", default=0).over(
        Window.partitionBy("archive").orderBy("low")
    )
    while True:
        checked_splits = splits.withColumns(
            {"joins_up": F.col("start") == previous_end, "start": previous_end}
        )
        if not (num_misaligned := checked_splits.where("NOT joins_up").count()):
            return whole_file_splits.union(
                splits.select(whole_file_splits.columns).repartition(num_ranges)
            )
        realigned_splits = _with_spans(
            checked_splits.where("NOT joins_up"), num_misaligned
        )
        splits = checkpoint(
            checked_splits.where("joins_up")
            .drop("joins_up")
            .unionByName(realigned_splits)
        )
