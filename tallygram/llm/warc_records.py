"""The WARC 1.1 record format (ISO 28500), with a scanner that recovers records after corrupt data."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 30
REQUIRED_FIELDS = frozenset(
    ["warc-type", "warc-record-id", "warc-date", "content-length"]
)

# The only fields that can cause a record to fail validation.
_CHECKED_FIELDS = REQUIRED_FIELDS | {
    "content-type",
    "warc-block-digest",
    "warc-payload-digest",
    "warc-truncated",
}

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_TEXT_END = re.compile(b"\0|" + re.escape(GZIP_MAGIC))
_LONGEST_START = len(b"WARC/1.1\r\n")
_INFLATED_AT_ONCE = 1 << 14
_READ_AT_ONCE = 8 << 20

# Size of the fixed gzip header, and the flag bits for its optional fields (RFC 1952).
_FIXED_HEADER_BYTES = 10
_HAS_EXTRA, _HAS_NAME, _HAS_COMMENT = 4, 8, 16


class Record(NamedTuple):
    """A valid record and its byte range in the archive. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """A record or gzip member failed validation."""


class _TruncatedRecordError(_CorruptRecordError):
    """The buffered data ended before the record or gzip member was complete."""


class _ScanBuffer:
    """A sliding buffer over a stream. ``data`` begins at stream offset ``start``; ``at`` is the cursor within it.

    Version lines before stream offset ``hopeless_until`` are known not to start a valid record.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self.data = b""
        self.start = 0
        self.at = 0
        self.hopeless_until = 0
        self._stream = stream
        self._ended = False

    def widen(self) -> bool:
        """Discard consumed bytes and read enough to at least double the unread data. Return False at end of stream."""
        chunk = (
            b""
            if self._ended
            else self._stream.read(max(_READ_AT_ONCE, len(self.data) - self.at))
        )
        if chunk:
            self.data, self.start, self.at = (
                self.data[self.at :] + chunk,
                self.start + self.at,
                0,
            )
        self._ended = not chunk
        return bool(chunk)

    def has_more(self) -> bool:
        """Return whether unread bytes remain, after buffering enough to detect a record start at the cursor."""
        while len(self.data) - self.at < _LONGEST_START and self.widen():
            pass
        return self.at < len(self.data)

    def skip_to_next_start(self) -> None:
        self.at += 1
        if (resume_index := self.hopeless_until - self.start) > self.at:
            member_index = self.data.find(
                GZIP_MAGIC, self.at, resume_index + len(GZIP_MAGIC)
            )
            self.at = resume_index if member_index < 0 else member_index
        while not (candidate := _RECORD_START.search(self.data, self.at)):
            self.at = max(self.at, len(self.data) - _LONGEST_START)
            if not self.widen():
                self.at = len(self.data)
                return
        self.at = candidate.start()


def sha1_label(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the block's digest and length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": str(len(block)),
    }
    header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    return header.encode() + block + BLANK_LINE


def salvage_records(
    archive: BinaryIO, max_bytes: int = MAX_RECORD_BYTES, *, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the records of a plain or gzipped archive and the gaps between them, together covering every byte.

    A gzip member must decompress and match its checksum. A record must have a version line, a well-formed header with
    all required fields and a trailing blank line, and must match its declared length and digests. After a validation
    error, the scan resumes at the next gzip signature or version line that passes all checks. Memory use scales with
    the largest record, not the archive. Records that declare more than ``max_bytes``, and members that decompress to
    more, fail validation.
    """
    buffer, gap = _ScanBuffer(archive), None
    while buffer.has_more():
        offset = buffer.start + buffer.at
        try:
            entries, length = _read_at(buffer, max_bytes, inflate)
        except _CorruptRecordError as error:
            if not (isinstance(error, _TruncatedRecordError) and buffer.widen()):
                gap = gap or Gap(offset, 0, str(error))
                buffer.skip_to_next_start()
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        # Entries inside a gzip member have no file offset of their own, so use the member's byte range.
        yield from (entry._replace(offset=offset, length=length) for entry in entries)
        buffer.at, gap = buffer.at + length, None
    if gap:
        yield gap._replace(length=buffer.start + buffer.at - gap.offset)


def _read_at(
    buffer: _ScanBuffer, max_bytes: int, inflate: bool
) -> tuple[Iterator[Record | Gap], int]:
    if inflate and buffer.data.startswith(GZIP_MAGIC, buffer.at):
        member, end = _inflate(buffer.data, buffer.at, max_bytes)
        return (
            salvage_records(BytesIO(member), max_bytes, inflate=False),
            end - buffer.at,
        )
    record = _parse_record(buffer, max_bytes)
    return iter([record]), record.length


def _check_member_header(archive: bytes, start: int) -> None:
    """Reject a gzip header whose name or comment runs into a gzip signature, which means the text was truncated.

    Otherwise zlib would scan from every signature to the next zero byte, which takes quadratic time.
    """
    position = start + _FIXED_HEADER_BYTES
    if position > len(archive):
        raise _TruncatedRecordError("truncated member")
    flags = archive[start + len(GZIP_MAGIC)]
    if flags & _HAS_EXTRA:
        position += 2 + int.from_bytes(archive[position : position + 2], "little")
    for flag in (_HAS_NAME, _HAS_COMMENT):
        if flags & flag and (terminator := _TEXT_END.search(archive, position)):
            if terminator[0] == GZIP_MAGIC:
                raise _CorruptRecordError("corrupt member")
            position = terminator.end()


def _inflate(archive: bytes, start: int, max_bytes: int) -> tuple[bytes, int]:
    _check_member_header(archive, start)
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    size = 0
    position = start
    while not decompressor.eof:
        chunk = archive[position : position + _INFLATED_AT_ONCE]
        if not chunk:
            raise _TruncatedRecordError("truncated member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt member") from None
        position = position + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise _CorruptRecordError("oversized member")
    return b"".join(parts), position - len(decompressor.unused_data)


def _parse_header(buffer: _ScanBuffer, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse the header at the cursor and return its fields and their end position.

    A version line embedded in a header starts another header that is a suffix of this one. It gets the same validation
    result unless it omits a checked field, so record how far the buffer can safely skip to keep the scan linear.
    """
    archive = buffer.data
    if not (version := _VERSION_LINE.match(archive, buffer.at)):
        raise _CorruptRecordError("no version line")
    fields, offsets, position = {}, {}, version.end()
    while field := _FIELD.match(archive, position):
        name = field[1].decode().lower()
        # A duplicate required field indicates a truncated header running into the next record's header.
        if name in REQUIRED_FIELDS and name in fields:
            buffer.hopeless_until = offsets[name]
            raise _CorruptRecordError("malformed header")
        fields[name] = field[2].replace(b"\r\n", b"").strip().decode(errors="replace")
        offsets[name], position = buffer.start + position, field.end()
    buffer.hopeless_until = buffer.start + position
    if archive.find(b"\n", position) < 0 and len(archive) - buffer.at < max_bytes:
        raise _TruncatedRecordError("truncated record")
    if (
        not archive.startswith(b"\r\n", position)
        or not REQUIRED_FIELDS <= fields.keys()
    ):
        raise _CorruptRecordError("malformed header")
    buffer.hopeless_until = min(
        offsets[name] for name in _CHECKED_FIELDS & fields.keys()
    )
    return fields, position


def _parse_record(buffer: _ScanBuffer, max_bytes: int) -> Record:
    archive, start, (fields, position) = (
        buffer.data,
        buffer.at,
        _parse_header(buffer, max_bytes),
    )
    if (
        not re.fullmatch("[0-9]{1,18}", fields["content-length"])
        or int(fields["content-length"]) > max_bytes
    ):
        raise _CorruptRecordError("wrong length")
    end = position + 2 + int(fields["content-length"])
    if end + len(BLANK_LINE) > len(archive):
        raise _TruncatedRecordError("truncated record")
    if not archive.startswith(BLANK_LINE, end):
        raise _CorruptRecordError("wrong length")

    block = archive[position + 2 : end]
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _verify_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(start, end + len(BLANK_LINE) - start, fields, payload)


def _verify_digest(label: str, data: bytes) -> None:
    algorithm, _, expected = label.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise _CorruptRecordError("wrong digest")
