"""Streaming conversion between chunk rows and the WARC file format (ISO 28500)."""

from __future__ import annotations

import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import count
from typing import Any, BinaryIO

_VERSION_LINE_PATTERN = re.compile(rb"WARC/[0-9.]+\r?\n")
_BLANK_LINES = (b"\r\n", b"\n")
_MAX_HEADER_BYTES = 1 << 24
# The ``wbits`` value that makes zlib write a gzip member.
_GZIP_WBITS = 31
_CORRUPTION_ERRORS = (EOFError, OSError, ValueError, zlib.error)


class ConcatenatedStream(io.RawIOBase):
    """A read-only, non-seekable stream over an iterable of byte blocks."""

    def __init__(self, blocks: Iterable[bytes]) -> None:
        self._blocks = filter(None, blocks)
        self._block = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        block = self._block or memoryview(next(self._blocks, b""))
        size = min(len(buffer), len(block))
        buffer[:size], self._block = block[:size], block[size:]
        return size


def deflate_records(
    chunks: Iterable[tuple[int, bytes, bool]], gzip_level: int
) -> Iterator[bytes]:
    """Compress ``(chunk_no, data, is_last)`` tuples into one gzip member per record.

    Every chunk is flushed, which also emits a null byte after it.
    """
    compressor, expected_chunk_no = None, 0
    for chunk_no, data, is_last in chunks:
        if chunk_no != expected_chunk_no:
            raise ValueError("the chunks of a record must be consecutive and in order")
        compressor = (
            compressor if chunk_no else zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
        )
        yield compressor.compress(data) + compressor.flush(
            zlib.Z_FINISH if is_last else zlib.Z_SYNC_FLUSH
        )
        expected_chunk_no = 0 if is_last else chunk_no + 1
    if expected_chunk_no:
        raise ValueError("the last chunk of a record is missing")


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield chunk rows for the records in ``stream``. On corruption, yield an error row and stop."""
    for record_no in count():
        try:
            while (line := stream.readline(_MAX_HEADER_BYTES)) in _BLANK_LINES:
                pass
            if not line:
                return
            if not _VERSION_LINE_PATTERN.fullmatch(line):
                raise ValueError("no record starts here")
            for chunk in _read_record_chunks(stream, chunk_bytes):
                yield chunk | {"record_no": record_no}
        except _CORRUPTION_ERRORS as error:
            yield {"record_no": record_no, "error": str(error)}
            return


def _read_record_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    header_text = _read_header_block(stream, _MAX_HEADER_BYTES).decode(errors="replace")
    fields = (
        line.partition(":")
        for line in re.sub(r"\r?\n[ \t]+", " ", header_text).split("\n")
    )
    headers = {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }
    remaining_bytes = _parse_unsigned_int(headers.get("content-length"))
    if remaining_bytes is None or remaining_bytes < 0:
        raise ValueError("the record has no length")
    if headers.get("content-type", "").lower().startswith("application/http"):
        remaining_bytes -= len(
            _read_header_block(stream, min(remaining_bytes, _MAX_HEADER_BYTES))
        )

    record = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": _parse_unsigned_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_id": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "payload_bytes": remaining_bytes,
    }
    digest = hashlib.sha256()
    for chunk_no in count():
        read_size = min(remaining_bytes, chunk_bytes)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError("the archive ends inside a record")
        digest.update(data)
        remaining_bytes -= read_size
        chunk_position = {"chunk_no": chunk_no, "is_last": not remaining_bytes}
        yield record | chunk_position | {
            "data": data,
            "digest_so_far": digest.hexdigest(),
        }
        if not remaining_bytes:
            return


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, consuming at most ``max_bytes``."""
    block = bytearray()
    while line := stream.readline(max_bytes - len(block)):
        block += line
        if line in _BLANK_LINES:
            break
    return bytes(block)


def _parse_unsigned_int(text: str | None) -> int | None:
    with suppress(TypeError, ValueError):
        return number if -(2**63) <= (number := int(text)) < 2**63 else None
    return None
