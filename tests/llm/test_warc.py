import gzip
import hashlib
import io
import random

import pytest
from gapwise.llm.warc_format import build_gzip_member, format_digest, read_records

PAGE_SCHEMA = "page_id long, url string, html string"
VALID_MEMBER = build_gzip_member({"WARC-Type": "resource"}, b"sound")


def make_modified_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_MEMBER).replace(old, new))


# Deliberately corrupted synthetic records, keyed by expected status.
CORRUPT_MEMBERS = {
    "bad_gzip": VALID_MEMBER[:30] + b"\xff\x00" + VALID_MEMBER[32:],
    "bad_header": make_modified_member(b"WARC/1.1", b"HTML"),
    "bad_length": make_modified_member(b"Length: 5", b"Length: 4"),
    "bad_block_digest": make_modified_member(b"sound", b"found"),
    "bad_payload_digest": build_gzip_member(
        {"WARC-Payload-Digest": format_digest(bytes(20))}, b"x"
    ),
    "too_large": build_gzip_member({}, bytes(5_000_000)),
}


@pytest.mark.parametrize("status", CORRUPT_MEMBERS)
def test_reader_reports_corrupt_records_and_continues(status):
    records = list(
        read_records(
            io.BytesIO(
                VALID_MEMBER
                + CORRUPT_MEMBERS[status]
                + VALID_MEMBER
                + VALID_MEMBER[:-3]
            ),
            10_000,
        )
    )
    assert [record.status for record in records] == ["ok", status, "ok", "truncated"]
    assert (
        records[2].offset == len(VALID_MEMBER + CORRUPT_MEMBERS[status])
        and records[2].payload == b"sound"
    )


def test_reader_handles_multi_chunk_members_and_third_party_headers():
    payload = random.Random(1).randbytes(300_000) + bytes(3_000_000)
    digest = hashlib.sha256(b"abc").hexdigest()
    header = "WARC/1.0\r\ncontent-length:3\r\nX-Note: a\r\n\tb\r\n"
    header += f"WARC-Block-Digest: SHA-256:{digest}"
    external_member = gzip.compress(f"{header}\r\n\r\nabc\r\n\r\n".encode())
    large_record, external_record = read_records(
        io.BytesIO(build_gzip_member({}, payload) + external_member)
    )
    assert (large_record.status, large_record.payload) == ("ok", payload)
    assert (
        external_record.status,
        external_record.payload,
        external_record.headers["x-note"],
    ) == ("ok", b"abc", "a b")
