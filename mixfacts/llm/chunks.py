"""Chunk-level caching to avoid tokenizing the same word repeatedly.

Tokenizers never merge certain adjacent bytes, such as a letter and the space after it. Splitting at
those boundaries yields short chunks that recur across a corpus and can be tokenized independently.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mixfacts.llm.arrays import Kernel, from_buffers, to_buffers

# The split pattern of GPT-2 and of the byte-level vocabularies modelled on it.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 32 * 2**20
CACHE_SLOTS = 2**22

_MAX_WHITESPACE_CODE_POINT = 0x3000


def build_empty_split_table() -> np.ndarray:
    """Return a split table with no split points, indexed by (previous byte, next byte)."""
    return np.zeros((256, 256), bool)


def build_word_split_table() -> np.ndarray:
    """Return a split table marking byte pairs that are always a `WORD_PATTERN` match boundary."""
    split_table = build_empty_split_table()
    letters = list(string.ascii_letters.encode())
    split_table[letters, :128] = True
    split_table[np.ix_(letters, letters)] = False
    whitespace = filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
    split_table[:, ord(" ")] = True
    split_table[[character.encode()[-1] for character in whitespace], ord(" ")] = False
    return split_table


class ChunkCache:
    """Splits texts into chunks and calls ``compute`` only on cache misses.

    Each hash slot points to its most recent entry, whose bytes are compared to confirm a hit, so
    lookup cost is independent of cache size. The cache is cleared once it exceeds `CACHE_BYTES`.
    """

    def __init__(
        self, compute: Kernel, result_type: pa.DataType, split_table: np.ndarray
    ) -> None:
        self._compute = compute
        self._cuts = split_table.ravel()
        # Unused slots point to this sentinel entry, which never matches a chunk.
        self._chunks = pa.array([b""])
        self._results = pa.nulls(1, result_type)
        self._entry_at: np.ndarray | None = None

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for all chunks in order, and each text's offsets into them."""
        offsets, data = to_buffers(texts)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        starts[offsets] = True
        starts = np.flatnonzero(starts)

        encoded_chunks = from_buffers(starts, data).dictionary_encode()
        results = self._results_of(encoded_chunks.dictionary)
        return results.take(encoded_chunks.indices), np.searchsorted(starts, offsets)

    def _results_of(self, distinct: pa.Array) -> pa.Array:
        if (
            self._entry_at is None
            or self._chunks.nbytes + self._results.nbytes > CACHE_BYTES
        ):
            self._chunks, self._results = self._chunks[:1], self._results[:1]
            self._entry_at = np.zeros(CACHE_SLOTS, np.int32)
        hashes = map(hash, distinct.to_numpy(zero_copy_only=False))
        slots = np.fromiter(hashes, np.int64, len(distinct)) % len(self._entry_at)
        entries = self._entry_at[slots]
        is_miss = pc.not_equal(self._chunks.take(entries), distinct).to_numpy(
            zero_copy_only=False
        )

        misses = distinct.filter(is_miss)
        results = pa.concat_arrays(
            [self._results, self._compute(misses.cast(pa.string()))]
        )
        entries[is_miss] = np.arange(len(self._chunks), len(results))
        self._chunks, self._results = pa.concat_arrays([self._chunks, misses]), results
        self._entry_at[slots] = entries
        return results.take(entries)
