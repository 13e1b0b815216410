"""Helpers for running vectorized Arrow kernels over text columns in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 4 * 2**20

# Token ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")

Kernel = Callable[[pa.Array], pa.Array]


def whole_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_arrays(kernel: Kernel, values: Column | str, result_type: str) -> Column:
    """Apply a kernel that returns one result per value to a string or array column.

    The kernel receives up to about `SLICE_BYTES` at a time, or a single larger value. Each task
    has its own copy of the kernel, so it can safely keep a cache.
    """

    @arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield kernel(batch[row_slice])

    return apply(values)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices that each cover at most ``max_bytes`` or a single value."""

    def split_range(start: int, stop: int) -> Iterator[slice]:
        if stop - start > 1 and values[start:stop].nbytes > max_bytes:
            middle = (start + stop) // 2
            yield from split_range(start, middle)
            yield from split_range(middle, stop)
        elif stop > start:
            yield slice(start, stop)

    return split_range(0, len(values))


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and a zero-copy view of the bytes of a string or binary array."""
    values = values.cast(pa.binary())
    if len(values) == 0:
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the elements of ``data`` between consecutive offsets."""
    bounds = pa.array(offsets.astype(np.int64) * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def concat_binary_ranges(parts: pa.Array, bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate the binary values between each pair of consecutive bounds."""
    offsets, data = to_buffers(parts)
    return from_buffers(offsets[bounds], data)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def pack_ids(ids: pa.Array) -> pa.BinaryArray:
    """Pack each list of token ids into one binary value."""
    return from_buffers(list_offsets(ids), ids.flatten().to_numpy().astype(TOKEN_ID))


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack each binary value into a list of token ids. Inverse of `pack_ids`."""
    offsets, data = to_buffers(packed)
    return pa.ListArray.from_arrays(offsets // TOKEN_ID.itemsize, data.view("<i4"))
