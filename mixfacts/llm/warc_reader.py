"""Read WARC files and assemble their records into one nested row per capture."""

import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mixfacts.llm.arrays import SLICE_BYTES
from mixfacts.llm.file_systems import open_location
from mixfacts.llm.warc_format import Fields, parse_fields, split_http, split_records
from mixfacts.operators.joins import join_lookup
from mixfacts.sources.scratch import stage

# A capture has one primary record from CAPTURE_TYPES, plus any companion records.
CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

# WARC headers that are extracted into their own columns.
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-date": "date",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "declared_digest",
    "content-type": "content_type",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_TO_COLUMN.values(), pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "other_headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_HTTP_STATUS_PATTERN = re.compile(r"HTTP/\S+ (\d{3})\b")
_BYTES_PER_ROW = 2048


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path``, returning one row per record.

    Files are streamed, so a task holds little more than one record in memory. The payload is the
    raw body for HTTP messages and the whole block otherwise. Its size and, except for companion
    records, its SHA-256 are computed from the bytes, which are then dropped if ``payloads`` is
    false. Values of a repeated header or field are joined with newlines. A record without an ID
    gets one from its file path and index. A corrupt file fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in (uri for batch in batches for uri in batch["file"].to_pylist()):
            try:
                yield from _read_file(location, payloads)
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {location}: {error}") from error

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(path, "binaryFile", **options)
    files = files.select(col("_metadata.file_path").alias("file"))
    return files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each transaction, across files, on their ``WARC-Concurrent-To`` links.

    Each row has ``capture_id``, the ``response`` (or revisit or resource), and ``requests`` and
    ``metadata`` arrays sorted by record ID. For a revisit, ``original`` holds the response and
    metadata of the referenced capture, if it is in the input. Links are followed in both directions
    for up to two hops. A companion linked to several captures is assigned to the nearest, with ties
    broken by lowest ID; unmatched companions form a capture with a null response. Records are
    deduplicated by ID.

    Duplicate detection and link resolution use only the IDs, so full records are usually shuffled
    just once, by ``capture_id``.
    """
    records = _deduplicate_records(stage(records))
    record_type = col("record_type")
    record = struct(*records.columns)
    companions = _with_capture_ids(records).select("capture_id", record.alias("record"))
    primary = records.where(record_type.isin(*CAPTURE_TYPES)).select(
        col("record_id").alias("capture_id"),
        record.alias("response"),
        when(record_type == "revisit", col("refers_to")).alias("refers_to"),
    )
    captures = _join_companions(
        _with_originals(primary, companions), companions, "full"
    )
    return captures.select("capture_id", "response", "requests", "metadata", "original")


def _deduplicate_records(records: DataFrame) -> DataFrame:
    if records.groupBy("record_id").count().where(col("count") > 1).isEmpty():
        return records
    return stage(records.dropDuplicates(["record_id"]))


def _with_capture_ids(records: DataFrame) -> DataFrame:
    """Return the companion records with a ``capture_id`` column.

    It defaults to the lowest record ID the companion links to. Links are traversed only if that ID
    is not a capture, or if a capture itself links to the companion.
    """
    primary = records.where(col("record_type").isin(*CAPTURE_TYPES))
    captures = primary.select(col("record_id").alias("capture_id"))
    default_capture_id = coalesce(array_min("concurrent_to"), "record_id")
    companions = records.where(col("record_type").isin(*COMPANION_TYPES))
    companions = companions.withColumn("capture_id", default_capture_id)

    unmatched = companions.join(captures, "capture_id", "anti").select("record_id")
    unresolved = stage(unmatched.union(primary.select(explode("concurrent_to"))))
    if unresolved.isEmpty():
        return companions
    nearest = stage(
        _find_nearest_captures(records, captures).join(unresolved, "record_id", "semi")
    )
    companions = companions.join(nearest, "record_id", "left")
    return companions.withColumn("capture_id", coalesce("nearest", "capture_id"))


def _find_nearest_captures(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Find the ``nearest`` capture within two hops of each linked ``record_id``."""
    edges = records.select("record_id", explode("concurrent_to").alias("other"))
    edges = edges.union(edges.select("other", "record_id"))
    one_hop = edges.join(captures, col("other") == col("capture_id"), "semi")
    one_hop = one_hop.groupBy("record_id").agg(F.min("other").alias("near"))
    two_hop = edges.join(one_hop.toDF("other", "far"), "other")
    two_hop = two_hop.groupBy("record_id").agg(F.min("far").alias("far"))
    reachable = one_hop.join(two_hop, "record_id", "full")
    return reachable.select("record_id", coalesce("near", "far").alias("nearest"))


def _with_originals(primary: DataFrame, companions: DataFrame) -> DataFrame:
    """Add each revisit's ``original``, salting heavily referenced join keys to avoid skew."""
    refers_to = col("refers_to")
    revisits = primary.where(refers_to.isNotNull())
    original_ids = stage(revisits.select(refers_to.alias("capture_id")).distinct())
    filtered_dfs = (
        df.join(original_ids, "capture_id", "semi") for df in (primary, companions)
    )
    originals = _join_companions(*filtered_dfs, "left").select(
        col("capture_id").alias("refers_to"),
        struct("response", "metadata").alias("original"),
    )
    resolved = join_lookup(revisits, stage(originals), ["refers_to"])
    return resolved.unionByName(
        primary.where(refers_to.isNull()), allowMissingColumns=True
    )


def _join_companions(primary: DataFrame, companions: DataFrame, how: str) -> DataFrame:
    """Join each capture's ``requests`` and ``metadata`` arrays to its primary record."""
    grouped = companions.groupBy("capture_id").agg(
        collect_list("record").alias("companions")
    )

    def filter_by_type(record_type: str) -> Column:
        records = coalesce("companions", array())
        return array_sort(
            F.filter(records, lambda record: record["record_type"] == record_type),
            lambda left, right: when(
                left["record_id"] < right["record_id"], -1
            ).otherwise(1),
        )

    array_cols = {
        "requests": filter_by_type("request"),
        "metadata": filter_by_type("metadata"),
    }
    return primary.join(grouped, "capture_id", how).withColumns(array_cols)


def _read_file(location: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    fs, path = open_location(location)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(fs.open_input_stream(path), 2**20) as stream:
        for index, (headers, block) in enumerate(split_records(stream)):
            if "warc-record-id" not in headers:
                headers["warc-record-id"] = f"<{location}#{index}>"
            rows.append((*_parse_record(headers, block, payloads), location))
            buffered_bytes += len(block) + _BYTES_PER_ROW
            if buffered_bytes > SLICE_BYTES:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _parse_record(headers: Fields, block: bytes, payloads: bool) -> tuple:
    """Return a record's values for all `_RECORD_SCHEMA` fields except ``file``.

    Mutates ``headers`` by removing the entries that have their own columns.
    """
    content_type = headers.get("content-type", "").lower()
    status = http_head = fields = digest = None
    if content_type.startswith("application/http"):
        http_head, block = split_http(block)
        if status_match := _HTTP_STATUS_PATTERN.match(http_head):
            status = int(status_match[1])
    elif content_type.startswith("application/warc-fields"):
        fields = parse_fields(block)
    if headers.get("warc-type") not in COMPANION_TYPES:
        digest = hashlib.sha256(block).hexdigest()
    header_values = [headers.pop(name, None) for name in _HEADER_TO_COLUMN]
    links = headers.pop("warc-concurrent-to", "").splitlines()
    payload = block if payloads else None
    return (
        *header_values,
        links,
        headers,
        status,
        http_head,
        fields,
        len(block),
        digest,
        payload,
    )
