"""Fault-tolerant reader for one split of a WARC archive. Streams valid records and reports corrupt byte ranges as gaps.

A record is valid if its gzip member, version line, fields, length and block digest all pass validation. On failure, the
reader scans from the next byte for a gzip member or version line, so only the corrupt records are lost.
"""

import base64
import copy
import hashlib
import math
import re
import zlib
from collections.abc import Generator, Iterator

from pyarrow import NativeFile

PART_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_NO_VERSION_LINE = "no version line"
_PEEK_BYTES = 2**13
_BUFFER_BYTES = 2**21


class CorruptArchiveError(Exception):
    """Raised when the check named in the message fails. Bytes before `salvaged_until` are not rescanned."""

    def __init__(self, fault: str, salvaged_until: int = 0) -> None:
        super().__init__(fault)
        self.salvaged_until = salvaged_until


class _ArchiveReader:
    """Buffered random access to a file."""

    def __init__(self, file: NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        if size <= 0:
            return b""
        if not self._start <= offset <= self._start + len(self._buffer) - size:
            self._start, self._buffer = offset, self._file.read_at(
                max(size, _BUFFER_BYTES), offset
            )
        return self._buffer[offset - self._start : offset - self._start + size]

    peek = read

    def forget_before(self, offset: int) -> None:
        """No-op, as the buffer is already bounded."""


class _GzipMemberReader:
    """Reader that decompresses a single gzip member on demand.

    It reads ahead so that the member's checksum is verified before its last record is returned.
    If the member is corrupt, its content ends at the corruption and `fault` holds the reason.
    """

    def __init__(self, archive: _ArchiveReader, offset: int) -> None:
        self.end, self.fault = offset, None
        self._archive = archive
        self._inflater = zlib.decompressobj(31)
        self._start = 0
        self._buffer = bytearray()

    @property
    def _inflated(self) -> int:
        return self._start + len(self._buffer)

    def _lacks(self, offset: int) -> bool:
        return self._inflated < offset and not (self._inflater.eof or self.fault)

    def _inflate_more(self) -> None:
        if not (compressed := self._archive.read(self.end, _PEEK_BYTES)):
            self.fault = "truncated gzip member"
        try:
            self._buffer += self._inflater.decompress(compressed)
        except zlib.error:
            self.fault = "corrupt gzip member"
        self.end += len(compressed) - len(self._inflater.unused_data)

    def read(self, offset: int, size: int) -> bytes:
        while self._lacks(offset + size + _BUFFER_BYTES):
            self._inflate_more()
        return bytes(self._buffer[offset - self._start : offset - self._start + size])

    def peek(self, offset: int, size: int) -> bytes:
        """Like `read`, but without buffering everything before `offset`, since a corrupt length can point anywhere."""
        if not self._lacks(offset):
            return self.read(offset, size)
        lookahead = copy.copy(self)
        lookahead._inflater, lookahead._start, lookahead._buffer = (
            self._inflater.copy(),
            self._inflated,
            bytearray(),
        )
        while lookahead._lacks(offset):
            lookahead.forget_before(lookahead._inflated)
            lookahead._inflate_more()
        return lookahead.read(offset, size)

    def forget_before(self, offset: int) -> None:
        del self._buffer[: offset - self._start]
        self._start = offset


_Source = _ArchiveReader | _GzipMemberReader


def compute_digest(content: bytes, algorithm: str = "sha1") -> str:
    return (
        base64.b32encode(hashlib.new(algorithm, content).digest()).decode().rstrip("=")
    )


def _read_header_fields(source: _Source, offset: int) -> tuple[dict[str, str], int]:
    """Return a record's header fields, keyed by lowercase name, and the offset of its content block."""
    size = _PEEK_BYTES
    if not _VERSION_LINE.match(head := source.read(offset, size)):
        raise CorruptArchiveError(_NO_VERSION_LINE)
    while (end := head.find(PART_TERMINATOR)) < 0:
        if len(head) < size or b"\0" in head or _START_MARKER.search(head, 1):
            raise CorruptArchiveError("unterminated header")
        head = source.read(offset, size := 4 * size)
    unfolded = re.sub(
        r"\r\n[ \t]+", " ", head[_START_MARKER_BYTES:end].decode(errors="replace")
    )
    fields = {}
    for line in unfolded.split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon or (name.lower() in fields and name.lower() in _REQUIRED_FIELDS):
            raise CorruptArchiveError("malformed header")
        fields.setdefault(name.lower(), value.strip())
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptArchiveError("missing field")
    return fields, offset + end + len(PART_TERMINATOR)


def _parse_block_digest(fields: dict[str, str]) -> tuple[str | None, str]:
    """Return the block digest's algorithm (None if missing or unsupported) and value."""
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    return algorithm if algorithm in _DIGEST_ALGORITHMS else None, value


def _read_record(source: _Source, offset: int) -> Generator[dict, None, int]:
    fields, start = _read_header_fields(source, offset)
    length = int(fields["content-length"])
    if source.peek(start + length, len(PART_TERMINATOR)) != PART_TERMINATOR:
        raise CorruptArchiveError("wrong length")
    block = source.read(start, length)
    algorithm, expected_digest = _parse_block_digest(fields)
    if (
        algorithm
        and expected_digest.rstrip("=") != compute_digest(block, algorithm).lower()
    ):
        if expected_digest != hashlib.new(algorithm, block).hexdigest():
            raise CorruptArchiveError("wrong block digest")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(PART_TERMINATOR)[2] if is_http else block
    yield {
        "offset": offset,
        "fields": fields,
        "payload": payload,
        "payload_digest": compute_digest(payload),
    }
    return start + length + len(PART_TERMINATOR)


def _find_compressed_end(archive: _ArchiveReader, offset: int, n_bytes: int) -> int:
    """Return the archive offset after `n_bytes` decompressed bytes of the member at `offset`. They must be readable."""
    decompressor = zlib.decompressobj(31)
    while n_bytes:
        compressed = archive.read(offset, _PEEK_BYTES)
        n_bytes -= len(decompressor.decompress(compressed, n_bytes))
        offset += len(compressed) - len(decompressor.unconsumed_tail)
    return offset


def _read_gzip_member(
    archive: _ArchiveReader, offset: int
) -> Generator[dict, None, int]:
    """Yield a gzip member's entries and return its end offset.

    A corrupt member is quarantined in full, but records that have a verified digest and are followed by another
    record are still yielded.
    """
    member = _GzipMemberReader(archive, offset)
    pending = {}
    salvaged_bytes = 0
    for entry in _iter_entries(member):
        is_verified = (
            _parse_block_digest(pending.get("fields", {}))[0]
            and entry.get("fault") != _NO_VERSION_LINE
        )
        if pending and (is_verified or not member.fault):
            yield pending
            salvaged_bytes = entry["offset"] if "fields" in pending else salvaged_bytes
        pending = entry | {"offset": offset, "offset_in_member": entry["offset"]}
    if member.fault:
        raise CorruptArchiveError(
            member.fault, _find_compressed_end(archive, offset, salvaged_bytes)
        )
    if pending:
        yield pending
    return member.end


def _find_next_start(source: _Source, offset: int) -> int:
    """Return the offset of the next gzip member or version line, or the end of the source if there is none."""
    while len(window := source.read(offset, _PEEK_BYTES)) > 0:
        if match := _START_MARKER.search(window):
            return offset + match.start()
        offset += len(window) - (
            _START_MARKER_BYTES if len(window) == _PEEK_BYTES else 0
        )
        source.forget_before(offset)
    return offset


def _iter_entries(
    source: _Source, offset: int = 0, end: float = math.inf
) -> Iterator[dict]:
    while offset < end and (magic := source.read(offset, len(_GZIP_MAGIC))):
        source.forget_before(offset)
        reader = (
            _read_gzip_member
            if magic == _GZIP_MAGIC and isinstance(source, _ArchiveReader)
            else _read_record
        )
        try:
            offset = yield from reader(source, offset)
        except CorruptArchiveError as error:
            start, offset = offset, _find_next_start(
                source, max(offset + 1, error.salvaged_until)
            )
            yield {"offset": start, "gap_bytes": offset - start, "fault": str(error)}


def _continues_gap(gap: dict, entry: dict) -> bool:
    if "fault" not in entry or gap.keys() != entry.keys():
        return False
    return "offset_in_member" not in gap or gap["offset"] == entry["offset"]


def find_first_record(file: NativeFile, start: int, offset_range: range) -> int | None:
    """Scan from `start` and return the offset of the first valid record within `offset_range`, or None."""
    entries = (
        _iter_entries(_ArchiveReader(file), start, offset_range.stop)
        if offset_range
        else ()
    )
    return next(
        (
            entry["offset"]
            for entry in entries
            if "fault" not in entry and entry["offset"] in offset_range
        ),
        None,
    )


def salvage_records(
    file: NativeFile, start: int = 0, end: float = math.inf
) -> Iterator[dict]:
    """Yield the records and gaps that start within a split of a plain or gzipped archive.

    Gaps separated only by a false-positive start marker are merged.
    """
    gap = None
    for entry in _iter_entries(_ArchiveReader(file), start, end):
        if gap and _continues_gap(gap, entry):
            gap["gap_bytes"] += entry["gap_bytes"]
            continue
        if gap:
            yield gap
        gap = entry if "fault" in entry else None
        if not gap:
            yield entry
    if gap:
        yield gap
