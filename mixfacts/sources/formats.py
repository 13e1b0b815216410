"""Supported file formats and their reader and writer options for a lossless round trip.

In CSV, an unquoted empty field is null and a quoted one is an empty string. Spark reads both as
null unless ``nullValue`` is set to a sentinel that never occurs in the data.
"""

from uuid import uuid4

from mixfacts.errors import ConfigurationError

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": uuid4().hex,
    },
}
_WRITE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {**_TIMESTAMP_OPTIONS, **_CSV_DIALECT},
}

FORMATS = tuple(_READ_OPTIONS)


def read_options(file_format: str) -> dict[str, str]:
    """Return ``load`` keyword arguments for a lossless read that fails on malformed records."""
    return {"format": file_format, **_READ_OPTIONS[require_format(file_format)]}


def write_options(file_format: str) -> dict[str, str]:
    """Return ``save`` keyword arguments for a lossless write."""
    return {"format": file_format, **_WRITE_OPTIONS[require_format(file_format)]}


def require_format(file_format: str) -> str:
    """Validate that the format is supported and return its name."""
    if file_format not in FORMATS:
        raise ConfigurationError(
            f"unknown format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    return file_format
