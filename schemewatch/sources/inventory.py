"""List the drop folder from an object store inventory.

Object store listings are paginated, so a single task takes hours to list a flat folder with many millions of uploads.
An inventory exposes the same listing as a table, which tasks can scan in parallel without any one holding all of it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class InventoryColumns:
    """Inventory column names, defaulting to those of Amazon S3. The last two exist only in versioned inventories."""

    key: str = "key"
    size: str = "size"
    modified: str = "last_modified_date"
    is_latest: str = "is_latest"
    is_delete_marker: str = "is_delete_marker"


def list_inventory_files(
    inventory: DataFrame, prefix: str, names: InventoryColumns = InventoryColumns()
) -> DataFrame:
    """Return file_path, received_at (in UTC) and size_bytes for the files under a folder's key prefix.

    Excludes folder markers, noncurrent versions and deleted files, but keeps empty and hidden files. Requires no
    shuffle, and the prefix filter is pushed down to the scan.
    """
    prefix = prefix.rstrip("/") + "/" if prefix else ""
    key = F.col(names.key)
    modified = F.col(names.modified)
    predicate = (
        key.startswith(prefix)
        & ~key.endswith("/")
        & F.isnotnull(names.size)
        & modified.isNotNull()
    )
    for flag, excluded_value in (
        (names.is_latest, False),
        (names.is_delete_marker, True),
    ):
        if flag in inventory.columns:
            predicate &= ~F.col(flag).eqNullSafe(excluded_value)
    if dict(inventory.dtypes)[names.modified] != "timestamp_ntz":
        since_epoch = F.unix_micros(modified.cast("timestamp")) * F.expr(
            "INTERVAL 1 MICROSECOND"
        )
        modified = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return inventory.where(predicate).select(
        F.substr(key, F.lit(len(prefix) + 1)).alias("file_path"),
        modified.alias("received_at"),
        F.col(names.size).cast("bigint").alias("size_bytes"),
    )
