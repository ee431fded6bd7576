"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when an archive is unreadable from ``offset`` onward."""

    def __init__(self, problem: str, offset: int):
        super().__init__(problem)
        self.offset = offset


class Record(NamedTuple):
    """A parsed record with its gzip member offset and error, if any. Header names are lower-case."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    problem: str | None


def digest(data: bytes) -> str:
    """Return the base32 SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check ``data`` against a base32 or hex digest. Missing digests and unknown algorithms pass."""
    algorithm, _, value = (expected or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    value = value.upper().rstrip("=")
    return value == actual.hex().upper() or value == base64.b32encode(
        actual
    ).decode().rstrip("=")


def head(first_line: str, headers: dict[str, object]) -> bytes:
    """Serialize the start line and headers of a WARC record or HTTP message."""
    lines = [first_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def gzip_member(data: bytes) -> bytes:
    """Compress ``data`` into one gzip member, omitting the timestamp for deterministic output."""
    return zlib.compress(data, wbits=_GZIP_WBITS)


def write_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the content length and block digest headers."""
    block_headers = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    return gzip_member(head("WARC/1.1", headers | block_headers) + block + _BLANK_LINE)


def _fields(raw_head: bytes) -> dict[str, str]:
    lines = _HEADER_CONTINUATION.sub(" ", raw_head.decode(errors="replace")).split(
        "\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def _iter_gzip_members(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and contents of each gzip member, decompressing incrementally."""
    offset, chunk = 0, stream.read(CHUNK_BYTES)
    while chunk:
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        contents = bytearray()
        while not decompressor.eof:
            if not chunk:
                raise CorruptArchiveError(
                    "the archive ends inside a gzip member", start
                )
            try:
                contents += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptArchiveError(f"bad gzip member: {error}", start) from error
            if len(contents) > max_bytes:
                raise CorruptArchiveError(
                    f"a gzip member holds more than {max_bytes} bytes", start
                )
            offset += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data or stream.read(CHUNK_BYTES)
        yield start, bytes(contents)


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_headers, payload, problem = {}, block, None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, *body = _HTTP_HEADER_END.split(block, maxsplit=1)
        http_headers = _fields(http_head)
        payload = b"".join(body)
    # Revisit and truncated records omit bytes that their payload digest covers, so skip that check.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        problem = "wrong block digest"
    elif has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        problem = "wrong payload digest"
    return Record(offset, headers, http_headers, payload, problem)


def _parse_member_records(offset: int, contents: bytes) -> Iterator[Record]:
    """Parse the records in one gzip member. Blocks are delimited only by Content-Length."""
    start = 0
    while start < len(contents):
        head_end = contents.find(_BLANK_LINE, start)
        if not contents.startswith(b"WARC/", start) or head_end < 0:
            yield Record(offset, {}, {}, None, "no WARC header")
            return
        headers = _fields(contents[start:head_end])
        length = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        start = head_end + len(_BLANK_LINE)
        if not length or not contents.startswith(
            _BLANK_LINE, end := start + int(length[0])
        ):
            yield Record(offset, headers, {}, None, "wrong Content-Length")
            return
        yield _verify_record(offset, headers, contents[start:end])
        start = end + len(_BLANK_LINE)


def read_records(stream: BinaryIO, max_member_bytes: int) -> Iterator[Record]:
    """Yield an archive's records in order, holding one gzip member in memory at a time.

    A malformed record does not affect the next member. Corruption in the gzip layer stops the read
    and yields a final record containing only the offset and the error.
    """
    try:
        for offset, contents in _iter_gzip_members(stream, max_member_bytes):
            yield from _parse_member_records(offset, contents)
    except CorruptArchiveError as error:
        yield Record(error.offset, {}, {}, None, str(error))
