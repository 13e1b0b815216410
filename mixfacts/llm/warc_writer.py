"""Write a DataFrame of web pages to WARC files, deduplicating identical payloads."""

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    md5,
    min_by,
    sha2,
    struct,
    to_json,
    zeroifnull,
)

from mixfacts.errors import StorageError
from mixfacts.llm.file_systems import open_location
from mixfacts.llm.groups import join_groups, aggregate_groups
from mixfacts.llm.warc_format import compress_record
from mixfacts.sources.files import Folder
from mixfacts.sources.scratch import stage

PAGE_ID_FIELD = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUEST, _RESPONSE, _METADATA = range(3)


class _Page(NamedTuple):
    """A page to archive. For a revisit, ``original`` identifies the referenced capture."""

    page_id: str | None
    url: bytes
    payload: bytes
    digest: str
    capture: str
    original: str | None


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compression_level: int = 1,
) -> int:
    """Write ``page_id``, ``url`` and ``html`` to a new directory and return the capture count.

    A capture consists of a request, a response with the UTF-8 page, and a metadata record with the
    page ID, linked by ``WARC-Concurrent-To``. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest ID (nulls last, ties broken by URL) is written as the
    response and the others as revisits that reference it. Null HTML becomes an empty payload, a
    null URL becomes ``about:blank``, and invalid URL characters are percent-encoded. Duplicate rows
    get the same record IDs and are read back as one capture. Pages may be of any length. Empty
    input produces a directory with no archives. Other columns are ignored.

    Each task writes a hidden temporary file and renames it to its partition's ``.warc.gz`` file,
    so failed or retried tasks leave no partial or duplicate archives.
    """
    output_dir = Folder(pages.sparkSession, path)
    if output_dir.names("*"):
        raise StorageError(f"{path} is not empty")
    output_dir.create()
    location = output_dir.uri
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(_iter_pages, batches))
        if (first_page := next(rows, None)) is None:
            return
        fs, root = open_location(location)
        temp_path = f"{root}/.{uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            for num_captures, page in enumerate(chain([first_page], rows), 1):
                for headers, block in _build_capture_records(page, date):
                    archive.write(compress_record(headers, block, compression_level))
        fs.move(temp_path, f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz")
        yield pa.record_batch({"captures": [num_captures]})

    output = _with_originals(_build_captures(pages, date), min_revisit_bytes)
    output = output.withColumn("page_id", col("page_id").cast("string")).select(
        *_Page._fields
    )
    partition_counts = output.mapInArrow(write_partition, "captures long")
    total_captures = partition_counts.agg(zeroifnull(F.sum("captures"))).first()[0]
    output_dir.create_text("_SUCCESS", "")
    return total_captures


def _build_captures(pages: DataFrame, date: str) -> DataFrame:
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = coalesce(col("url").cast("string"), lit("about:blank")).cast("binary")
    df = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))
    capture_key = to_json(struct("page_id", "url", "digest", lit(date)))
    return df.withColumn("capture", md5(capture_key))


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add each revisit's ``original`` capture, grouping by digest rather than by full payload."""
    digests = stage(captures.filter(length("payload") >= min_bytes).drop("payload"))
    canonical = min_by("capture", struct(isnull("page_id"), "page_id", "url"))
    dupes = aggregate_groups(digests, "digest", original=canonical).filter(
        col("group_size") > 1
    )
    members = join_groups(digests, dupes, "digest", digests.count()).select(
        "capture", "original"
    )
    revisits = stage(members.filter(col("capture") != col("original")).distinct())
    return captures.join(revisits, "capture", "left")


def _iter_pages(batch: pa.RecordBatch) -> Iterator[_Page]:
    return map(
        _Page, *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
    )


def _build_capture_records(page: _Page, date: str) -> Iterator[tuple[str, bytes]]:
    """Yield the header lines and block of a page's request, response (or revisit) and metadata."""
    uri = quote(page.url, safe=string.punctuation)
    host, _, resource = uri.partition("#")[0].split("//", 1)[-1].partition("/")
    id_prefix = _record_id_prefix(page.capture)
    link = f"WARC-Concurrent-To: <{id_prefix}{_RESPONSE}>\r\n"

    def format_headers(index: int, record_type: str, content_type: str) -> str:
        return (
            f"WARC-Type: {record_type}\r\n"
            f"WARC-Record-ID: <{id_prefix}{index}>\r\n"
            f"WARC-Date: {date}\r\n"
            f"WARC-Target-URI: {uri}\r\n"
            f"Content-Type: {content_type}\r\n"
        )

    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield format_headers(
        _REQUEST, "request", "application/http;msgtype=request"
    ) + link, request

    head = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    record_type = "response" if page.original is None else "revisit"
    headers = format_headers(
        _RESPONSE, record_type, "application/http;msgtype=response"
    )
    headers += f"WARC-Payload-Digest: sha256:{page.digest}\r\n"
    if page.original is None:
        yield headers, head + page.payload
    else:
        refers_to = f"<{_record_id_prefix(page.original)}{_RESPONSE}>"
        yield f"{headers}WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: {refers_to}\r\n", head

    fields = (
        "" if page.page_id is None else f"{PAGE_ID_FIELD}: {quote(page.page_id)}\r\n"
    )
    yield format_headers(
        _METADATA, "metadata", "application/warc-fields"
    ) + link, fields.encode()


def _record_id_prefix(digest: str) -> str:
    """Format a capture's hex digest as a UUIDv8 URN, omitting the last digit (the record index)."""
    groups = (
        digest[:8],
        digest[8:12],
        f"8{digest[12:15]}",
        f"8{digest[15:18]}",
        digest[18:29],
    )
    return f"urn:uuid:{'-'.join(groups)}"
