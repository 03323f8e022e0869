"""Encode WARC 1.1 records as individual gzip members and read them from arbitrary byte ranges."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "content-length")

# Deflate stores at most this many uncompressed bytes before it inserts a block header.
MAX_STORED_BLOCK_BYTES = 65_535
SCAN_BYTES = 1 << 16
INFLATE_BYTES = 1 << 12

# Reject gzip members whose WARC header, or data after the content block, exceeds these limits.
MAX_HEADER_BYTES = 64 << 20
MAX_TRAILER_BYTES = 1 << 10

_GZIP_WRAPPER = 16 + zlib.MAX_WBITS
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record at bytes ``[start, end)``, with lowercase field names. Corrupt ranges have no fields."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def http_head_and_payload(self) -> tuple[bytes | None, bytes]:
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        http_header, _, payload = self.block.partition(_BLANK_LINE)
        return http_header, payload


class _Header(NamedTuple):
    """Parsed header fields and the location of the content block in the decompressed member."""

    fields: dict[str, str]
    block: slice


def as_long(text: str) -> int | None:
    """Parse a decimal string as a signed 64-bit integer, or return None if invalid or out of range."""
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,40}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def base32_sha1(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode(fields: Mapping[str, object], block: bytes, compression_level: int) -> bytes:
    """Encode a record as one gzip member, omitting null fields and percent-encoding control characters in values."""

    def escape(value: object) -> str:
        return re.sub(
            r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value)
        )

    lines = [
        f"{name}: {escape(value)}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WRAPPER
    )


class Archive:
    """Reads WARC records from a seekable file of gzip members."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records starting in a byte range. Ranges that partition the file yield each exactly once."""
        position = self._first_record(start, end) if start else 0
        while position < end:
            record = self._record_or_damage(position)
            yield record
            position = record.end
            # Read past the end: the next split cannot tell a record just before corrupt data from a nested one.
            while end <= position < self._size and not self._starts_chain(position):
                record = self._record_or_damage(position)
                yield record
                position = record.end

    def _first_record(self, start: int, end: int) -> int:
        return next(filter(self._starts_chain, self._candidates(start, end)), end)

    def _starts_chain(self, start: int) -> bool:
        """Return whether consecutive valid members from ``start`` reach EOF or exceed the stored block limit.

        This rules out an archive nested in a payload, which is stored verbatim only up to the next block header.
        """
        position = start
        while position < self._size and position - start <= MAX_STORED_BLOCK_BYTES:
            if (record := self._decode(position)) is None:
                return False
            position = record.end
        return True

    def _record_or_damage(self, start: int) -> Record:
        if record := self._decode(start):
            return record
        end = next(
            filter(self._decode, self._candidates(start + 1, self._size)), self._size
        )
        return Record(start, end, {}, b"")

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        """Yield the offsets in ``[start, end)`` at which the gzip magic bytes begin."""
        for offset in range(start, end, SCAN_BYTES):
            chunk = self._read(
                offset, min(SCAN_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _decode(self, start: int) -> Record | None:
        """Decode the record at ``start``, or return None if it is malformed or fails the gzip checksum.

        The header is validated as soon as it is complete, and its declared length limits decompression.
        """
        decompressor = zlib.decompressobj(_GZIP_WRAPPER)
        content = bytearray()
        position = start
        header = None
        while not decompressor.eof:
            chunk = self._read(position, INFLATE_BYTES)
            search_start = max(len(content) - len(_BLANK_LINE), 0)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
            if (
                header is None
                and (header_end := content.find(_BLANK_LINE, search_start)) >= 0
            ):
                if (header := _parse_header(content[:header_end])) is None:
                    return None
            if len(content) > (
                header.block.stop + MAX_TRAILER_BYTES if header else MAX_HEADER_BYTES
            ):
                return None
            position += len(chunk) - len(decompressor.unused_data)

        if (
            header is None
            or len(content) < header.block.stop
            or content[header.block.stop :].strip(b"\r\n")
        ):
            return None
        return Record(
            start, position, header.fields, bytes(memoryview(content)[header.block])
        )

    def _read(self, position: int, n_bytes: int) -> bytes:
        self._file.seek(position)
        return self._file.read(n_bytes)


def _parse_header(raw_header: bytearray) -> _Header | None:
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = as_long(fields.get("content-length", ""))
    if (
        length is None
        or length < 0
        or not all(name in fields for name in REQUIRED_FIELDS)
    ):
        return None
    block_start = len(raw_header) + len(_BLANK_LINE)
    return _Header(fields, slice(block_start, block_start + length))
