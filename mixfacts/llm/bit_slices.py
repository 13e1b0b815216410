"""Bit-sliced search for 64-bit values within a Hamming radius of each other.

Values are transposed into bit planes: word ``w`` of plane ``b`` holds bit ``b`` of the block of
values ``64 * w`` to ``64 * w + 63``. One XOR compares a query bit with a whole block, and
carry-save adders accumulate the block's 64 distances in one word per binary digit. The counters are
biased to overflow just above the radius, and a block is pruned once all its lanes have overflowed.
"""

from collections.abc import Iterator

import numpy as np

from mixfacts.llm.arrays import lengths_to_offsets

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 2**14


def find_close_pairs(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``(i, j)`` whose values are within the Hamming radius.

    Only candidates with ``starts[i] <= j < stops[i]`` are considered.
    """
    planes = _to_bit_planes(values)
    block_counts = np.where(stops > starts, (stops - 1) // 64 - starts // 64 + 1, 0)
    block_offsets = lengths_to_offsets(block_counts)
    for batch_start in range(0, block_offsets[-1], _BLOCKS_PER_BATCH):
        batch = np.arange(
            batch_start, min(batch_start + _BLOCKS_PER_BATCH, block_offsets[-1])
        )
        query = np.searchsorted(block_offsets, batch, "right") - 1
        block = starts[query] // 64 + batch - block_offsets[query]
        skip_low = np.maximum(starts[query] - 64 * block, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (block + 1) - stops[query], 0).astype(np.uint64)
        lanes = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matched, lanes = _compare_blocks(planes, values[query], block, lanes, radius)
        row, lane = np.nonzero(_unpack_bits(lanes))
        yield query[matched][row], 64 * block[matched][row] + lane


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the query-block pairs with a match within the radius."""
    indices = np.arange(len(queries))
    num_digits = radius.bit_length()
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full_like(lanes, _ALL_LANES * (bias >> d & 1)) for d in range(num_digits)
    ]
    for start in range(0, 64, _PLANES_BETWEEN_CHECKS):
        carries = [
            planes[bit][block] ^ (queries >> bit & 1) * _ALL_LANES
            for bit in range(start, start + _PLANES_BETWEEN_CHECKS)
        ]
        for counter in counters:
            carries = _carry_save_add(counter, carries)
        lanes = lanes & ~np.bitwise_or.reduce(carries)
        if not lanes.all():
            live = np.flatnonzero(lanes)
            indices, queries, block, lanes = (
                indices[live],
                queries[live],
                block[live],
                lanes[live],
            )
            counters = [counter[live] for counter in counters]
        if len(indices) == 0:
            break
    return indices, lanes


def _carry_save_add(digit: np.ndarray, addends: list[np.ndarray]) -> list[np.ndarray]:
    """Add words to ``digit`` in place, two at a time, and return the carries for the next digit."""
    carries = []
    for left, right in zip(addends[::2], addends[1::2]):
        partial_sum = digit ^ left
        carries.append(digit & left | partial_sum & right)
        digit[:] = partial_sum ^ right
    if len(addends) % 2:
        carries.append(digit & addends[-1])
        digit ^= addends[-1]
    return carries


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    bit_matrix = np.ascontiguousarray(
        _unpack_bits(np.pad(values, (0, -len(values) % 64))).T
    )
    return np.packbits(bit_matrix, axis=1, bitorder="little").view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
