import gzip
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from mixfacts.errors import StorageError
from mixfacts.llm import queries
from mixfacts.llm.file_systems import open_location
from mixfacts.llm.warc_reader import assemble_captures, read_warc
from mixfacts.llm.warc_writer import write_warc
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table


def expected_rows(pages):
    first_id_by_payload = {}
    for page_id, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields


def make_warc_record(record_type, record_id, block=b"", *headers):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
    ]
    header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header_text.encode() + block + b"\r\n\r\n"


def test_all_pages_round_trip_through_warc(spark, usual_folder):
    pages = collect_sorted_rows(
        pq.read_table(f"{usual_folder}/pages.parquet"), "page_id", "html"
    )
    assert collect_sorted_rows(queries.archived_pages(spark, usual_folder)) == list(
        expected_rows(pages)
    )


def test_edge_case_pages_and_revisits_round_trip(shuffling_spark, tmp_path):
    # Synthetic pages and URLs that mimic WARC delimiters and headers.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    html = [
        *EDGE_CASE_TEXTS,
        fake_record,
        *["é" * 50, "y" * 99, EDGE_CASE_TEXTS[-1]] * 3,
        *["hot " * 99] * 300,
    ]
    urls = [None, "", "http://a.example/ü x\r\nWARC-Type: warcinfo"] * len(html)
    ids = range(len(html), 0, -1)
    pages = table(shuffling_spark, page_id=ids, url=urls[: len(html)], html=html)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.archived_pages(shuffling_spark, str(tmp_path))
    assert collect_sorted_rows(actual) == list(expected_rows(zip(ids, html)))


def test_write_warc_handles_null_ids_and_duplicates_and_writes_valid_files(
    spark, tmp_path
):
    output_dir = tmp_path / "odd name %41"
    html = "made-up page " * 10
    pages = table(
        spark, page_id=[None, 3, 3], url=["http://a.example/"] * 3, html=[html] * 3
    )
    assert write_warc(pages.coalesce(1), str(output_dir)) == 3
    captures = assemble_captures(read_warc(spark, str(output_dir))).collect()
    response, revisit = sorted(
        captures, key=lambda capture: capture.response.record_type
    )
    assert (response.metadata[0].fields, revisit.metadata[0].fields) == (
        {"page-id": "3"},
        {},
    )
    assert len(response.requests) == 1 and response.original is None
    assert (
        revisit.response.payload == b""
        and revisit.original.response.payload == html.encode()
    )

    (archive,) = output_dir.glob("*.warc.gz")
    first_member = zlib.decompressobj(31).decompress(archive.read_bytes())
    assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
    assert first_member.endswith(b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n\r\n\r\n")
    with pytest.raises(StorageError, match="not empty"):
        write_warc(pages, str(output_dir))


def test_captures_are_assembled_across_files_and_link_directions(spark, tmp_path):
    content_type = "Content-Type: application/http; msgtype=response"
    concurrent_to = "WARC-Concurrent-To:"
    responses = [
        make_warc_record("warcinfo", "info", b"software: made-up"),
        make_warc_record(
            "response",
            "r1",
            b"HTTP/1.1 404 No\r\n\r\n\xff\r\n\r\n",
            content_type,
            f"{concurrent_to}\r\n <q1>",
        ),
        make_warc_record("response", "r2", b"HTTP/1.1 200 OK\r\n\r\n", content_type),
        make_warc_record("revisit", "r3", b"", "WARC-Refers-To: <elsewhere>"),
    ]
    related_records = [
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m1", b"", f"{concurrent_to} <q1>"),
        make_warc_record(
            "metadata", "m3", b"", f"{concurrent_to} <r2>", f"{concurrent_to} <q2>"
        ),
        make_warc_record("request", "q2", b"", f"{concurrent_to} <r2>"),
        make_warc_record("metadata", "m2", b"", f"{concurrent_to} <r2>"),
        make_warc_record("request", "q4"),
        make_warc_record("metadata", "m4", b"", f"{concurrent_to} <q4>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(responses))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(related_records)))
    captures = assemble_captures(read_warc(spark, str(tmp_path))).selectExpr(
        "capture_id",
        "response.http_status",
        "response.payload",
        "requests.record_id AS requests",
        "metadata.record_id AS metadata",
        "original IS NULL AS alone",
    )
    assert collect_sorted_rows(captures) == [
        ("<q4>", None, None, ["<q4>"], ["<m4>"], True),
        ("<r1>", 404, b"\xff\r\n\r\n", ["<q1>"], ["<m1>"], True),
        ("<r2>", 200, b"", ["<q2>"], ["<m2>", "<m3>"], True),
        ("<r3>", None, b"", [], [], True),
    ]


def test_shared_metadata_is_assigned_to_first_capture_and_keeps_repeated_fields(
    spark, tmp_path
):
    concurrent_to = "WARC-Concurrent-To:"
    content_type = "Content-Type: application/warc-fields"
    outlinks = b"outlink: http://a.example/1\r\nOutlink: http://a.example/2\r\n"
    records = [
        make_warc_record("response", "r1", b"", f"{concurrent_to} <m>"),
        make_warc_record("response", "r2"),
        make_warc_record(
            "metadata", "m", outlinks, f"{concurrent_to} <r2>", content_type
        ),
        make_warc_record("revisit", "r3", b"", "WARC-Refers-To: <r1>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures = assemble_captures(read_warc(spark, str(tmp_path))).selectExpr(
        "capture_id",
        "get(metadata, 0).fields['outlink'] AS own",
        "get(original.metadata, 0).fields['outlink'] AS inherited",
    )
    merged_links = "http://a.example/1\nhttp://a.example/2"
    assert collect_sorted_rows(captures) == [
        ("<r1>", merged_links, None),
        ("<r2>", None, None),
        ("<r3>", None, merged_links),
    ]


def test_non_utf8_url_is_percent_encoded(spark, tmp_path):
    # Synthetic URL, deliberately encoded as Latin-1.
    url = lit(b"http://a.example/caf\xe9").cast("string")
    pages = table(spark, page_id=[1], html=["made-up page"]).withColumn("url", url)
    write_warc(pages, str(tmp_path))
    uris = {row.target_uri for row in read_warc(spark, str(tmp_path)).collect()}
    assert uris == {"http://a.example/caf%E9"}


def test_open_location_accepts_hadoop_s3a_uri():
    # The bucket is fake; specifying its region avoids a network lookup.
    filesystem, path = open_location(
        "s3a://made-up/crawl%201/a.warc.gz?region=us-east-1"
    )
    assert (filesystem.type_name, path) == ("s3", "made-up/crawl 1/a.warc.gz")


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    # Synthetic record, deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("resource", "r", b"0123456789")[:-8]
    )
    with pytest.raises(
        PythonException, match="cut.warc: the archive ends inside a record"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, page_id=[], url=[], html=[]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
