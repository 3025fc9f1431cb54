"""Write pages to WARC archives and read archives back as one row per record.

Tasks open archives directly, so the folder must be accessible to all executors and on a filesystem
that Arrow supports: a shared mount, HDFS, S3, GCS or Azure. For any other filesystem that Spark
supports, Spark loads each archive and passes its full contents to the reader.

Pages have ``page_id``, ``url`` and ``html`` columns. A null html is written as an empty payload,
and a null or empty url defaults to the record ID. Rows are deduplicated by ``page_id``, keeping
the greatest (payload digest, url). Rows with a null ``page_id`` are dropped.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, length, sha1, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from gapwise.llm.warc_format import (
    MAX_RECORD_BYTES,
    Record,
    build_gzip_member,
    format_digest,
    parse_digest,
    read_records,
)
from gapwise.plans.cluster import look_up, pin
from gapwise.sources.folders import Folder

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

_ARROW_SCHEMES = {"file", "hdfs", "s3", "gs", "abfs", "abfss"}
_BATCH_BYTES = 4 << 20
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "status": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    capture_time: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per page to an empty folder and return one row per ``archive``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest ``page_id`` gets the response record and the others get revisit records. Each archive
    is named after its first page and moved into place once complete, so a retried task overwrites
    its own output.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.create()
    payloads = pages.dropna(subset="page_id").selectExpr(
        "bigint(page_id)", "nvl(url, '') AS url", "binary(nvl(html, '')) AS payload"
    )
    payloads = payloads.withColumns(
        {"digest": unhex(sha1("payload")), "size": length("payload")}
    )
    records = (
        payloads.repartition("page_id")
        .join(_find_revisits(payloads, min_revisit_bytes), "page_id", "left")
        .sortWithinPartitions("page_id", desc("digest"), desc("url"))
    )
    date = f"{capture_time.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write, output_dir.uri(), date, archive_bytes)
    return pin(
        records.mapInArrow(
            write_partition, "archive string, n_records bigint, n_bytes bigint"
        )
    )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files in a folder as one row per record, without splitting files.

    Corrupt records are returned with an error ``status`` instead of being silently dropped.
    ``payload_digest`` is the header value in hex, verified against the payload for ``ok``
    responses.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    is_arrow_readable = (
        urlsplit(_to_arrow_uri(Folder(spark, path).uri())).scheme in _ARROW_SCHEMES
    )
    inputs = (
        files.select("path") if is_arrow_readable else files.select("path", "content")
    )
    return inputs.mapInArrow(
        partial(_read_archive_batches, max_record_bytes),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a per-page index of records written by ``write_archives``, resolving revisits.

    ``payload_bytes`` is the full payload size, even for a revisit. The job fails on a corrupt
    record or a revisit with no matching response.
    """

    def extract_page_id_sql(id_column: str) -> str:
        return f"bigint(regexp_substr({id_column}, '-?[0-9]+'))"

    error_message_sql = "concat(status, ' at byte ', offset, ' of ', archive)"
    valid_records = records.where(
        f"assert_true(status = 'ok', {error_message_sql}) IS NULL"
    )
    pages = pin(
        valid_records.selectExpr(
            f"{extract_page_id_sql('record_id')} AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            f"{extract_page_id_sql('refers_to')} AS refers_to",
        )
    )
    responses = pages.where("record_type = 'response'")
    response_sizes = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload_bytes AS full"
    )
    revisits = pages.where("record_type = 'revisit'")
    resolved = look_up(
        revisits, response_sizes, ["refers_to", "payload_digest"], "left"
    ).withColumn(
        "payload_bytes",
        expr("nvl(full, raise_error('no response for page ' || page_id))"),
    )
    return responses.unionByName(resolved.drop("full"))


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to the ``original`` page that stores it."""
    deduplicated = payloads.groupBy("page_id").agg(
        F.max(struct("digest", "url", "size")).alias("page")
    )
    candidates = pin(
        deduplicated.select("page_id", "page.*").where(col("size") >= min_bytes)
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n_pages")
    )
    duplicates = look_up(candidates, digest_groups.where("n_pages > 1"), ["digest"])
    return duplicates.where("page_id != original.page_id").select("page_id", "original")


def _to_arrow_uri(uri: str) -> str:
    return re.sub("^s3a:", "s3:", quote(uri, safe=":/@"))


def _sanitize_url(page: dict) -> str:
    """Return the page URL, percent-encoding spaces and control characters that break headers."""
    url = page["url"] or f"urn:page:{page['page_id']}"
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _encode_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE.format(page["size"]).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_url(page),
        "WARC-Payload-Digest": format_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return build_gzip_member(headers, http_header + page["payload"])
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original['page_id']}>",
        "WARC-Refers-To-Target-URI": _sanitize_url(original),
        "WARC-Refers-To-Date": date,
    }
    return build_gzip_member(headers, http_header)


def _write(
    folder: str, date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(_to_arrow_uri(folder))
    chunks = (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    )
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    pages = (next(versions) for _, versions in groupby(rows, itemgetter("page_id")))
    for first_page in pages:
        filename = f"pages-{first_page['page_id']:020d}.warc.gz"
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        n_records = n_bytes = 0
        with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            for page in chain([first_page], pages):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(
                    _encode_page_record(page, date)
                )
                if n_bytes >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{filename}")
        archive_stats = {
            "archive": f"{folder}/{filename}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([archive_stats])


def _open_input_file(file_row: dict) -> BinaryIO:
    if "content" in file_row:
        return pa.BufferReader(file_row["content"])
    fs, path = FileSystem.from_uri(_to_arrow_uri(file_row["path"]))
    return fs.open_input_file(path)


def _read_archive_batches(
    max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_input_file(file_row) as stream:
            for record in read_records(stream, max_record_bytes):
                rows.append(_record_to_row(file_row["path"], record))
                buffered_bytes += len(record.payload or b"") + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(archive_path: str, record: Record) -> dict:
    get_header, digest = record.headers.get, None
    with suppress(ValueError):
        digest = parse_digest(get_header("warc-payload-digest", ""))[1].hex()
    return {
        "archive": archive_path,
        "offset": record.offset,
        "status": record.status,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_digest": digest,
        "payload": record.payload,
    }
