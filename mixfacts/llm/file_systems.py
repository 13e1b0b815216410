"""Resolve Hadoop URIs to PyArrow file systems for file access inside Spark tasks."""

from pyarrow.fs import FileSystem

# Hadoop URI schemes identify the connector, while PyArrow schemes identify the storage service.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a percent-encoded URI."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
