"""Write many text files with custom file names, which Spark's built-in writers do not support."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemewatch.operators.tasks import Columns, map_batches
from schemewatch.storage.files import to_qualified_uri, open_atomic_writer


def write_text_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write rows of (path relative to `folder`, position, text) to their files, and return each file_path written.

    Files are distributed across tasks, and each is streamed. Recomputing the result rewrites the same files.
    """
    folder_uri = to_qualified_uri(lines.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_path, file_rows in groupby(rows, key=itemgetter(0)):
            with open_atomic_writer(folder_uri, file_path) as file:
                file.writelines(text for _, text in file_rows)
            yield {"file_path": [file_path]}

    partitioned = lines.toDF("file_path", "position", "text").repartition("file_path")
    sorted_lines = partitioned.sortWithinPartitions("file_path", "position").select(
        "file_path", F.col("text").cast("binary")
    )
    return map_batches(sorted_lines, write_partition, "file_path string")
