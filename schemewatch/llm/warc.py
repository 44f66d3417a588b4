"""Write web pages as WARC 1.1 archives, and recover readable records from corrupt archives.

Each task streams its archives, so it holds only a few records in memory. Archives can be on any file system
supported by both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
"""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schemewatch.llm.archive_pieces import (
    SPLIT_BYTES,
    open_archive,
    compute_archive_splits,
)
from schemewatch.llm.salvage import PART_TERMINATOR, compute_digest, salvage_records
from schemewatch.operators.frames import as_struct
from schemewatch.operators.ranking import first_row
from schemewatch.operators.skew import lookup_join, bucket_by_hash, skew_join
from schemewatch.operators.tasks import Columns, map_batches
from schemewatch.storage import files

PAGE_ID_FIELD = "WARC-Page-ID"
ENTRY_SCHEMA = """archive string, offset bigint, offset_in_member bigint, fields map<string, string>, payload binary,
    payload_digest string, gap_bytes bigint, fault string"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**22
_ENTRY_OVERHEAD_BYTES = 2**10


def _serialise_record(page: dict, date: str) -> bytes:
    """Serialise a page as a response record, or as a revisit record with the same HTTP header but no payload."""
    payload = page["payload"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if page["refers_to"] else payload
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or b"about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{compute_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join((header.encode(), PART_TERMINATOR, block, PART_TERMINATOR))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Derive each record id from its page alone, and link duplicates to the first page with the same payload."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        "page_id", F.col("url").cast("binary").alias("url"), payload.alias("payload")
    )
    records = records.withColumn("content", F.sha2("payload", 256))
    record_hash = F.md5(F.struct("page_id", "url", "content").cast("string"))
    record_uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records = records.withColumn("record_id", record_uuid)

    sort_key = F.struct(F.isnull("page_id"), "page_id", "record_id")
    payload_groups = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = payload_groups.agg(
        F.min(sort_key)["record_id"].alias("original"), F.count("*").alias("pages")
    )
    joined = lookup_join(
        records,
        originals.where("pages > 1").drop("pages"),
        ["content"],
        bucket_by_hash("record_id"),
        "left",
    )
    return joined.select(
        "page_id",
        "url",
        "payload",
        "record_id",
        F.nullif("original", "record_id").alias("refers_to"),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `pages` (page_id, url, html) to a new folder, with one archive per partition.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes the response and
    the others become revisit records. A null html is written as an empty payload and a null url as `about:blank`.
    Null ids sort last, and duplicate rows produce identical records. Archives are written atomically, so task retries
    are safe, and the Parquet table `_manifest` marks the folder as complete.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder_uri = files.to_qualified_uri(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        if (first_page := next(rows, None)) is None:
            return
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}.warc" + ".gz" * compress
        )
        record_count = 0
        with files.open_atomic_writer(folder_uri, file_name) as archive:
            for page in chain([first_page], rows):
                record = _serialise_record(page, date)
                archive.write(gzip.compress(record, 4, mtime=0) if compress else record)
                record_count += 1
        yield {"archive": [file_name], "records": [record_count]}

    planned_records = _plan_records(pages, min_revisit_bytes)
    map_batches(
        planned_records, write_partition, "archive string, records bigint"
    ).write.parquet(f"{folder}/_manifest")


def read_archives(
    spark: SparkSession, folder: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all valid records and corrupt byte ranges (gaps) from the `.warc` and `.warc.gz` files under a folder.

    Use `select_records` and `select_gaps` to separate them. `offset` is the byte offset in the file. For entries inside
    a valid gzip member it is the member's offset, and `offset_in_member` counts decompressed bytes. Archives larger
    than `piece_bytes` are split across tasks, which does not affect the result.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    archives = reader.load(folder).selectExpr(
        "_metadata.file_path AS archive", "length AS size"
    )
    columns = as_struct(ENTRY_SCHEMA).names

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            archive_uri, start, end = split.values()
            with open_archive(archive_uri) as file:
                yield from (
                    entry | {"archive": archive_uri}
                    for entry in salvage_records(file, start, end)
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for entry in read_entries(batches):
            buffer.append(entry)
            buffered_bytes += len(entry.get("payload", b"")) + _ENTRY_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield {name: [entry.get(name) for entry in buffer] for name in columns}
                buffer, buffered_bytes = [], 0
        yield {name: [entry.get(name) for entry in buffer] for name in columns}

    entries = map_batches(
        compute_archive_splits(archives, piece_bytes), read_partition, ENTRY_SCHEMA
    )
    return entries.withColumn("payload_bytes", F.length("payload").cast("bigint"))


def field(name: str) -> Column:
    """Return the named WARC header field, or null if it is absent."""
    return F.col("fields")[name.lower()]


def select_records(entries: DataFrame) -> DataFrame:
    return entries.where("fault IS NULL").drop("gap_bytes", "fault")


def select_gaps(entries: DataFrame) -> DataFrame:
    """Return the quarantine log: each corrupt byte range with the first check it failed."""
    return entries.where("fault IS NOT NULL").select(
        "archive", "offset", "offset_in_member", "gap_bytes", "fault"
    )


def with_originals(records: DataFrame, **columns: Column) -> DataFrame:
    """Add `original`, a struct of `columns` evaluated on the record that each revisit refers to.

    It is null for non-revisit records and for revisits whose response is missing. `records` is scanned several times.
    """
    location = F.struct("archive", "offset", "offset_in_member")
    with_refs = records.withColumn("refers_to", field("WARC-Refers-To"))
    revisits = with_refs.where("refers_to IS NOT NULL")
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    candidates = records.select(
        field("WARC-Record-ID").alias("refers_to"),
        location.alias("place"),
        values.alias("original"),
    )
    referenced = candidates.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    originals = first_row(referenced, ["refers_to"], ["place"]).drop("place")
    resolved = skew_join(
        revisits, originals, ["refers_to"], bucket_by_hash(location), "left"
    )
    return (
        with_refs.where("refers_to IS NULL")
        .unionByName(resolved, allowMissingColumns=True)
        .drop("refers_to")
    )
