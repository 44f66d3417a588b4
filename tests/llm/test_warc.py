"""Tests for WARC reading, writing and recovery, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schemewatch.llm import queries, warc
from schemewatch.llm.salvage import salvage_records
from schemewatch.operators.frames import constant_frame
from tests.llm.support import generate_text, table, add_conflicting_columns
from tests.support import sort_rows, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(number, block=None):
    block = generate_text(number).encode() if block is None else block
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{number}>\r\nX-Note: folded\r\n  line\r\n"
    header += f"WARC-Block-Digest: sha1:{digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read(archive):
    """Return the recovered record IDs and the gaps as (offset, gap_bytes, fault) tuples."""
    entries = list(salvage_records(pa.BufferReader(archive)))
    record_ids = [
        int(entry["fields"]["warc-record-id"][10:-1])
        for entry in entries
        if "fields" in entry
    ]
    return record_ids, [
        (entry["offset"], entry["gap_bytes"], entry["fault"])
        for entry in entries
        if "fault" in entry
    ]


def corrupt_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0x55]) + content[offset + 1 :]


@pytest.mark.parametrize(
    ("pack", "damaged", "fault"),
    [
        (bytes, corrupt_byte(make_warc_record(1), -20), "wrong block digest"),
        (bytes, make_warc_record(1)[:-50], "wrong length"),
        (bytes, make_warc_record(1)[:60], "malformed header"),
        (
            bytes,
            make_warc_record(1).replace(b"Length: ", b"Length: 99999999999"),
            "wrong length",
        ),
        (
            bytes,
            make_warc_record(1).replace(b"Content-Length", b"Other"),
            "missing field",
        ),
        (
            bytes,
            b"junk WARC/1.0\r\nnot a header \x1f\x8b\x08 " * 1000,
            "no version line",
        ),
        (
            gzip.compress,
            corrupt_byte(gzip.compress(make_warc_record(1)), -6),
            "corrupt gzip member",
        ),
        (gzip.compress, b"\0" * 8190, "no version line"),
    ],
)
def test_skips_only_corrupt_bytes(pack, damaged, fault):
    first = pack(make_warc_record(0))
    assert read(
        first + damaged + pack(make_warc_record(2)) + pack(make_warc_record(3))
    ) == ([0, 2, 3], [(len(first), len(damaged), fault)])


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_recovers_all_intact_records_after_random_corruption(pack):
    rng = random.Random(0)
    for _ in range(100):
        records = [pack(make_warc_record(record_id)) for record_id in range(12)]
        corrupt_ids = rng.sample(range(12), 4)
        for record_id in corrupt_ids:
            records[record_id] = records[record_id][
                : rng.randrange(1, len(records[record_id]) - 8)
            ] + rng.randbytes(5)
        record_ids, gaps = read(b"".join(records))
        assert record_ids == [
            record_id for record_id in range(12) if record_id not in corrupt_ids
        ]
        assert sum(size for _, size, _ in gaps) == sum(
            len(records[record_id]) for record_id in corrupt_ids
        )


def test_handles_truncated_and_empty_archives():
    member = gzip.compress(make_warc_record(0))
    assert read(member + member[:40]) == (
        [0],
        [(len(member), 40, "truncated gzip member")],
    )
    assert read(b"") == ([], [])


def test_ignores_records_nested_in_payload():
    assert read(
        make_warc_record(0, make_warc_record(7) + gzip.compress(make_warc_record(8)))
        + make_warc_record(1)
    ) == ([0, 1], [])


def test_recovers_records_within_single_gzip_member():
    large_payload = random.Random(1).randbytes(5_000_000)
    record_ids, gaps = read(
        gzip.compress(
            make_warc_record(0)
            + b"junk"
            + make_warc_record(1, large_payload)
            + make_warc_record(2),
            1,
        )
    )
    assert (record_ids, gaps) == ([0, 1, 2], [(0, 4, "no version line")])


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_member_yields_digest_verified_records_once(level):
    record_without_digest = make_warc_record(2).replace(
        b"WARC-Block-Digest", b"X-Other"
    )
    truncated = gzip.compress(
        make_warc_record(0)
        + make_warc_record(1)
        + record_without_digest
        + make_warc_record(3)
        + make_warc_record(4),
        level,
    )[:-100]
    assert read(truncated) == (
        [0, 1, 3],
        [(0, len(truncated), "truncated gzip member")],
    )


def test_corrupt_content_length_does_not_load_whole_member_into_memory():
    corrupt_record = make_warc_record(0).replace(b"Length: ", b"Length: 99999999999")
    archive = gzip.compress(
        corrupt_record + make_warc_record(1, generate_text(1, 2000).encode()) * 800, 1
    )
    tracemalloc.start()
    faults = [entry.get("fault") for entry in salvage_records(pa.BufferReader(archive))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert faults == ["wrong length", *[None] * 800]
    assert peak_bytes < 16 * 2**20


def expected_summary(pages):
    def summarize_page(page_id, _, html):
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        record_type, refers_to = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        return page_id, len(payload), digest(payload), record_type, refers_to

    return sort_rows(summarize_page(*page) for page in pages)


EDGE_CASE_PAGES = [
    (5, "http://a.example/é x\r\nWARC-Type: warcinfo", "<p>é\r\n\r\nWARC/1.1\r\n"),
    (2, None, "<p>é\r\n\r\nWARC/1.1\r\n"),
    *[(3, "", None), (4, "u", ""), (6, "u", generate_text(1, 100_000))],
    *[
        (7, "u", "twice"),
        (7, "u", "twice"),
        (8, "u", "twice"),
        (None, "u", "twice"),
        (None, "u", "alone"),
    ],
]


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_pages_round_trip(spark, tmp_path, pages):
    add_conflicting_columns(constant_frame(spark, pages, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == expected_summary(pages)


def test_corpus_pages_round_trip(spark, sample_extract):
    pages = [tuple(page.values()) for page in table(sample_extract, "pages")]
    assert collect_rows(
        queries.archived_pages(spark, sample_extract)
    ) == expected_summary(pages)


def test_recovers_written_archives_and_reports_gaps(spark, tmp_path):
    archive_dir = tmp_path / "odd name%20é"
    pages_df = constant_frame(
        spark,
        [(page_id, "u", generate_text(page_id % 8)) for page_id in range(10)],
        PAGE_SCHEMA,
    ).coalesce(1)
    warc.write_archives(pages_df, str(archive_dir), min_revisit_bytes=10_000)
    [archive] = archive_dir.glob("*.warc.gz")
    assert (
        gzip.decompress(archive.read_bytes()).count(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        == 10
    )
    offsets = [
        offset
        for (offset,) in collect_rows(
            warc.read_archives(spark, str(archive_dir)), "offset"
        )
    ]
    archive.write_bytes(corrupt_byte(archive.read_bytes(), offsets[4] - 6))

    entries_df = warc.read_archives(spark, str(archive_dir))
    expected_payloads = [
        generate_text(page_id % 8).encode() for page_id in range(10) if page_id != 3
    ]
    assert [
        payload
        for _, payload in collect_rows(
            warc.select_records(entries_df), "offset", "payload"
        )
    ] == expected_payloads
    assert collect_rows(warc.select_gaps(entries_df), "offset", "gap_bytes") == [
        (offsets[3], offsets[4] - offsets[3])
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))


def test_split_read_of_large_archives_matches_sequential_read(spark, tmp_path):
    def gzip_uncompressed(content):
        return gzip.compress(content, 0)

    nested = make_warc_record(
        50,
        b"".join(
            make_warc_record(90) + gzip_uncompressed(make_warc_record(91))
            for _ in range(3)
        ),
    )
    parts = [
        *map(make_warc_record, range(8)),
        nested,
        make_warc_record(8)[:-50],
        b"junk" * 1500,
        *map(make_warc_record, range(9, 16)),
    ]
    archives = {
        "plain.warc": b"junk" + b"".join(parts),
        "members.warc.gz": corrupt_byte(b"".join(map(gzip_uncompressed, parts)), 2100)[
            :-9
        ],
        "whole.warc.gz": gzip_uncompressed(b"".join(parts[:8])),
        "small.warc": make_warc_record(0),
    }
    expected = []
    columns = ("offset", "offset_in_member", "payload_digest", "gap_bytes", "fault")
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
        expected += [
            (name, *map(entry.get, columns))
            for entry in salvage_records(pa.BufferReader(content))
        ]

    entries_df = warc.read_archives(spark, str(tmp_path), piece_bytes=2000)
    actual = entries_df.select(
        F.spark_partition_id(), F.substring_index("archive", "/", -1), *columns
    ).collect()
    assert sort_rows(row[1:] for row in actual) == sort_rows(expected)
    assert len({row[0] for row in actual if row[1] == "plain.warc"}) > 1
