"""Split the files awaiting ingestion into batches, in order of arrival."""

from dataclasses import replace

from pyspark.sql import functions as F

from schemewatch.operators.ranking import with_row_number
from schemewatch.sources.inbox import FolderInbox
from schemewatch.staging.pruning import to_epoch_micros
from schemewatch.storage.scratch import checkpoint
from schemewatch.storage.tables import ROWS_PER_PAGE

MAX_TIMESTAMP = 2**63 - 1


class Backlog:
    """An inbox's file listing, sorted by arrival time and written once to a new `folder`.

    Parquet statistics let each batch skip everything outside its time range, so processing the backlog takes a single
    pass over the listing instead of one per batch.
    """

    def __init__(self, inbox: FolderInbox, folder: str) -> None:
        listing = inbox.listing.withColumn(
            "tick", to_epoch_micros(F.col("received_at"))
        )
        listing.orderBy("tick").write.option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        ).parquet(folder)
        self._inbox = inbox
        self._stored = listing.sparkSession.read.schema(listing.schema).parquet(folder)
        self._taken_until = -MAX_TIMESTAMP

    def batch_ends(self, files_per_batch: int) -> list[int]:
        """Return each batch's last arrival time, in order. Empty and hidden files, mostly leftovers, are not counted."""
        arrival_times = self._stored.where(
            "size_bytes > 0 AND file_path NOT RLIKE '(^|/)[_.]'"
        ).select("tick")
        file_count, latest_arrival = arrival_times.agg(
            F.count("*"), F.max("tick")
        ).first()
        if file_count <= files_per_batch:
            return [] if latest_arrival is None else [latest_arrival]
        boundaries = with_row_number(arrival_times, ["tick"], "place").where(
            F.col("place") % files_per_batch == 0
        )
        return sorted({latest_arrival, *(row.tick for row in boundaries.collect())})

    def take(self, cutoff: int = MAX_TIMESTAMP) -> FolderInbox | None:
        """Dequeue the pending files that arrived by `cutoff` (epoch microseconds), or return None if there are none."""
        if cutoff <= self._taken_until:
            return None
        batch_files = checkpoint(
            self._stored.where(
                F.col("tick").between(self._taken_until + 1, cutoff)
            ).drop("tick")
        )
        self._taken_until = cutoff
        return (
            None if batch_files.isEmpty() else replace(self._inbox, listing=batch_files)
        )
