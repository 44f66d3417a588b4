"""Test that a backlog returns each file exactly once and that read cost scales with batch size."""

from schemewatch.sources.inbox import FolderInbox
from schemewatch.storage.tables import ROWS_PER_PAGE
from schemewatch.streaming.backlog import Backlog
from tests.support import collect_rows, count_rows_read


def make_inbox(spark, num_files: int, tick: str = "id") -> FolderInbox:
    received_at = (
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * ({tick}) AS received_at"
    )
    return FolderInbox(
        "",
        spark.range(num_files).selectExpr(
            "id || '.xlsx' AS file_path", received_at, "id AS size_bytes"
        ),
    )


def get_file_sizes(inbox: FolderInbox) -> list[int]:
    return [size for (size,) in collect_rows(inbox.listing, "size_bytes")]


def test_returns_each_file_once_and_batches_equal_timestamps_together(spark, tmp_path):
    backlog = Backlog(
        make_inbox(spark, 8, tick="(id div 2 - 1) * 10"), f"{tmp_path}/files"
    )
    assert backlog.take(-11) is None
    assert get_file_sizes(backlog.take(0)) == [0, 1, 2, 3]
    assert [backlog.take(cutoff) for cutoff in (0, -10, 9)] == [None] * 3
    assert get_file_sizes(backlog.take(10)) == [4, 5]
    assert get_file_sizes(backlog.take()) == [6, 7]
    assert backlog.take() is None


def test_batch_size_counts_only_non_empty_files(spark, tmp_path):
    backlog = Backlog(make_inbox(spark, 8), f"{tmp_path}/files")
    assert [backlog.batch_ends(batch_size) for batch_size in (3, 7)] == [[3, 6, 7], [7]]


def test_empty_inbox_has_no_backlog(spark, tmp_path):
    assert Backlog(make_inbox(spark, 0), f"{tmp_path}/files").take() is None


def test_batch_scans_only_its_range_of_the_listing(spark, tmp_path):
    backlog = Backlog(
        make_inbox(spark, 200_000, tick="id * 7919 % 200000"), f"{tmp_path}/files"
    )
    batches = []
    backlog.take(99_999)
    assert (
        count_rows_read(spark, lambda: batches.append(backlog.take(100_999)))
        <= 1000 + 2 * ROWS_PER_PAGE
    )
    assert batches[0].listing.count() == 1000
