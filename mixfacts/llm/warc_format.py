"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

import re
import zlib
from collections.abc import Iterator
from itertools import takewhile
from operator import methodcaller
from typing import BinaryIO

Fields = dict[str, str]

_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LARGE_GZIP_WINDOW, _SMALL_GZIP_WINDOW = 31, 25
# Below this size, deflating takes 7x as long as storing uncompressed and saves only about a third.
_MIN_DEFLATE_BYTES = 512

_strip_line_ending = methodcaller("rstrip", b"\r\n")


def compress_record(header_lines: str, block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to any record."""
    header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n"
    record = b"".join((header.encode(), block, b"\r\n\r\n"))
    if len(record) < _MIN_DEFLATE_BYTES:
        return zlib.compress(record, zlib.Z_NO_COMPRESSION, _SMALL_GZIP_WINDOW)
    return zlib.compress(record, level, _LARGE_GZIP_WINDOW)


def split_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield the headers and content block of each record.

    Blocks are delimited by ``Content-Length``, so they may contain arbitrary bytes.
    """
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should start here: {line[:40]!r}")
        headers = parse_fields(b"".join(takewhile(_strip_line_ending, stream)))
        length = headers.pop("content-length", "")
        if not length.isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the archive ends inside a record")
        yield headers, block


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and its raw body."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    return head.decode("latin-1"), b"".join(body)


def parse_fields(lines: bytes) -> Fields:
    """Parse ``name: value`` lines into a dict keyed by lowercase name.

    Indented continuation lines are unfolded. Values of a repeated name are joined with newlines.
    """
    text = lines.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _LINE_CONTINUATION.sub(" ", text)
    fields = {}
    for line in text.split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields
