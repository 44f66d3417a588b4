"""Start streaming queries.

The streams keep their state in tables rather than in Spark's state store. Corrections can arrive for arbitrarily
old periods, so no watermark could ever expire that state, and a table also makes it queryable. Each micro-batch
writes under its batch id and committed writes are never repeated, so replaying a batch after a restart is
idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval `every`, such as '5 minutes'. If None, process the available data and stop."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    return writer.trigger(**trigger).start()
