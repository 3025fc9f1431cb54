"""Serialize WARC 1.1 records as gzip members and read them sequentially from a stream."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 16
MAX_RECORD_BYTES = 1 << 30

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record and the byte offset of its gzip member. Header names are lowercase.

    ``status`` is ok, bad_gzip, truncated, too_large, bad_header, bad_length, bad_block_digest or
    bad_payload_digest.
    """

    offset: int
    status: str
    headers: Mapping[str, str] = {}
    payload: bytes | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest header into (algorithm, digest). Raise ValueError if invalid."""
    algorithm, _, value = digest_header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def build_gzip_member(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, adding length and block digest headers."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Decompress, parse and validate each gzip member, keeping only one in memory at a time.

    Each corrupt byte range yields one error record, and reading resumes at the next valid member.
    """
    offset, buffer, in_corrupt_range = 0, b"", False
    while buffer := buffer or stream.read(READ_BYTES):
        status, content, buffer = _inflate(stream, buffer, max_record_bytes)
        if status in ("bad_gzip", "truncated"):
            if not in_corrupt_range:
                yield Record(offset, status)
            offset = _seek_member(stream, offset + 1)
            in_corrupt_range = True
        else:
            yield (
                _parse_record(offset, content)
                if status == "ok"
                else Record(offset, status)
            )
            offset = stream.tell() - len(buffer)
            in_corrupt_range = False


def _inflate(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[str, bytes, bytes]:
    """Decompress the member at the start of ``buffer``; return (status, content, unused input)."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    size = 0
    while not decompressor.eof:
        buffer = buffer or stream.read(READ_BYTES)
        try:
            chunk = decompressor.decompress(buffer, 16 * READ_BYTES)
        except zlib.error:
            return "bad_gzip", b"", b""
        if not (buffer or chunk or decompressor.eof):
            return "truncated", b"", b""
        buffer = decompressor.unconsumed_tail
        size = size + len(chunk)
        if size <= max_bytes:
            chunks.append(chunk)
    return (
        "ok" if size <= max_bytes else "too_large",
        b"".join(chunks),
        decompressor.unused_data,
    )


def _seek_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number, or to EOF, and return the new offset."""
    while True:
        stream.seek(offset)
        data = stream.read(READ_BYTES)
        magic_index = data.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(data) < READ_BYTES:
            return stream.seek(
                offset + (magic_index if magic_index >= 0 else len(data))
            )
        offset += READ_BYTES - len(_GZIP_MAGIC)


def _parse_record(offset: int, content: bytes) -> Record:
    header_bytes, separator, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (
        separator
        and version.startswith("WARC/")
        and re.fullmatch("[0-9]{1,18}", length)
    ):
        return Record(offset, "bad_header")
    block = body[: int(length)]
    trailer = body[int(length) :]
    if trailer != _BLANK_LINE:
        return Record(offset, "bad_length", headers)
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(headers.get("warc-block-digest"), block):
        return Record(offset, "bad_block_digest", headers, payload)
    # A revisit's digest refers to the omitted payload, so it cannot be verified here.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    if has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        return Record(offset, "bad_payload_digest", headers, payload)
    return Record(offset, "ok", headers, payload)


def _digest_matches(digest_header: str | None, data: bytes) -> bool:
    if digest_header is None:
        return True
    try:
        algorithm, expected_digest = parse_digest(digest_header)
    except ValueError:
        return False
    return hashlib.new(algorithm, data).digest() == expected_digest
