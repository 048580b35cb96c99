"""Locate and decompress the members of a gzip file (RFC 1952) from any offset, using bounded memory."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from io import BufferedReader
from typing import NamedTuple

from tallygram import task_files

GZIP_MAGIC = b"\x1f\x8b\x08"

# A header's file name is null-terminated, so trying every magic number in a run with no null byte would take
# quadratic time. Match only the last one, and only if the null byte is nearby. Any real member skipped this way is
# still reached from the preceding member.
_CANDIDATE_HEADER_PATTERN = re.compile(
    rb"%s(?:(?!%s)[^\0])*+\0" % (GZIP_MAGIC, GZIP_MAGIC)
)

_BUFFER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 32 << 10
_TEXT_CHUNK_BYTES = 1 << 20


class CorruptMemberError(ValueError):
    """Raised when a gzip member is corrupt or truncated."""


class GzipSegment(NamedTuple):
    """A run of consecutive gzip members.

    ``member_starts`` and ``end`` are offsets in the compressed file. The other fields describe the decompressed text.
    """

    member_starts: list[int]
    end: int
    size: int
    line_feeds: int
    ends_line: bool


class GzipFile(BufferedReader):
    """Buffered reader over the compressed bytes of a gzip file at a fully qualified path."""

    def __init__(self, path: str) -> None:
        super().__init__(task_files.open_at_offset(path), _BUFFER_BYTES)
        self.path = path

    def text_from(self, start: int) -> Iterator[bytes]:
        """Yield decompressed chunks from the member at offset ``start`` through the end of the file."""
        self.seek(start)
        while self.peek(1):
            yield from self._inflate()

    def stretch(self, start: int, stop: int) -> GzipSegment:
        """Return the segment of consecutive valid members from ``start`` that begin before offset ``stop``.

        A corrupt first member raises ``CorruptMemberError``; a later one ends the segment.
        """
        self.seek(start)
        segment = GzipSegment([], start, 0, 0, False)
        while segment.end < stop:
            member_starts, offset, size, line_feeds, ends_line = segment
            try:
                for text in self._inflate():
                    size, line_feeds, ends_line = (
                        size + len(text),
                        line_feeds + text.count(b"\n"),
                        text[-1:] == b"\n",
                    )
            except CorruptMemberError:
                if member_starts:
                    break
                raise
            member_starts.append(offset)
            segment = GzipSegment(
                member_starts, self.tell(), size, line_feeds, ends_line
            )
        return segment

    def stretches_within(self, start: int, stop: int) -> Iterator[GzipSegment]:
        """Yield candidate segments whose members begin in ``[start, stop)``.

        A gzip file stored uncompressed inside a member also matches, so false positives are possible.
        """
        while (start := self._find_magic(start, stop)) < stop:
            try:
                yield (segment := self.stretch(start, stop))
                start = segment.end
            except CorruptMemberError:
                start += 1

    def _find_magic(self, start: int, stop: int) -> int:
        for offset in range(start, stop, _READ_CHUNK_BYTES):
            self.seek(offset)
            if match := _CANDIDATE_HEADER_PATTERN.search(
                self.read(2 * _READ_CHUNK_BYTES)
            ):
                return offset + match.start()
        return stop

    def _inflate(self) -> Iterator[bytes]:
        """Decompress one member into non-empty chunks, verify its checksum and leave the file positioned at its end."""
        decompressor = zlib.decompressobj(wbits=31)
        location = f"{self.path}: the member at byte {self.tell()}"
        while not decompressor.eof:
            compressed = decompressor.unconsumed_tail or self.read(_READ_CHUNK_BYTES)
            try:
                text = decompressor.decompress(compressed, _TEXT_CHUNK_BYTES)
            except zlib.error as error:
                raise CorruptMemberError(f"{location} is damaged ({error})") from None
            if text:
                yield text
            elif not compressed:
                raise CorruptMemberError(f"{location} is cut short")
        self.seek(self.tell() - len(decompressor.unused_data))
