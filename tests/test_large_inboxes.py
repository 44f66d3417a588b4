"""Tests that large CSV files and large flat folders are not processed by a single task."""

import os
import random
import tracemalloc
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import functions as F

from schemewatch.filings import Filings
from schemewatch.operators.frames import constant_frame
from schemewatch.sources.folder_tree import list_folder
from schemewatch.sources.inbox import FolderInbox
from schemewatch.sources.inventory import InventoryColumns, list_inventory_files
from schemewatch.warehouse import Warehouse
from tests.site import job
from tests.support import get_query_plan, collect_rows

INVENTORY_SCHEMA = "key string, size bigint, last_modified_date timestamp, is_latest boolean, is_delete_marker boolean"


def test_mounted_folder_listing_uses_bounded_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i:0100d}.xlsx").touch()
    tracemalloc.start()
    try:
        assert sum(1 for _ in list_folder(tmp_path.as_uri(), "")) == 5000
        assert tracemalloc.get_traced_memory()[1] < 200_000
    finally:
        tracemalloc.stop()


def test_inventory_listing_matches_folder_scan(spark, site):
    (site / "inbox/empty.xlsx").touch()
    modified_at = datetime(2024, 9, 28, 14, 30, tzinfo=timezone.utc)
    prefix = str(site / "inbox")[1:]
    entries = [
        (f"{prefix}/2024/", 0, modified_at, True, False),
        (f"{prefix}-old/a.xlsx", 1, modified_at, True, False),
    ]
    entries += [
        (f"{prefix}/gone.xlsx", None, modified_at, True, True),
        (f"{prefix}/gone.xlsx", 5, modified_at, False, False),
    ]
    for path in (site / "inbox").rglob("*.xlsx"):
        os.utime(path, (modified_at.timestamp(),) * 2)
        entries.append((str(path)[1:], path.stat().st_size, modified_at, True, None))
    inventory_df = constant_frame(spark, entries, INVENTORY_SCHEMA)
    scanned_df = FolderInbox.scan(spark, site / "inbox").listing
    assert collect_rows(
        FolderInbox.from_inventory(inventory_df, site / "inbox").listing
    ) == collect_rows(scanned_df)

    inventory_df.write.parquet(f"{site}/inventory")
    (site / "inbox/too new.xlsx").touch()
    job(
        site,
        "take-in",
        "a",
        "--inbox",
        f"{site}/inbox",
        "--inventory",
        f"{site}/inventory",
    )
    submissions_df = Filings.from_parts(
        Warehouse(spark, site / "root").opened.read()
    ).submissions
    read_statuses = collect_rows(
        submissions_df.selectExpr("file_path", "read_error IS NULL")
    )
    assert read_statuses == [
        ("2024/_may.xlsx", True),
        ("Dataset_0404-b.xlsx", True),
        ("empty.xlsx", False),
    ]


def test_flat_folder_inventory_is_split_across_partitions(spark, tmp_path):
    inventory_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "'in/' || id AS name", "id AS bytes", "now() AS updated"
    )
    inventory_df.write.parquet(f"{tmp_path}/inventory")
    columns = InventoryColumns("name", "bytes", "updated")
    listing_df = list_inventory_files(
        spark.read.parquet(f"{tmp_path}/inventory"), "in", columns
    )
    assert "Exchange" not in get_query_plan(
        listing_df
    ) and "StringStartsWith(name,in/)" in get_query_plan(listing_df)
    partition_sizes = [
        count
        for _, count in collect_rows(listing_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400_000 and len(partition_sizes) > 1
