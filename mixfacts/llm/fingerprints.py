"""Order MinHash: fingerprints that reflect edit distance as well as shared vocabulary.

Implements Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance" (2019). Each k-mer is tagged with its occurrence number, so that repeats are counted. Each
hash function selects the few tagged k-mers with the smallest hashes, which are then hashed together
in text order. Two fingerprints match on an entry only if the same k-mers were selected and appear
in the same order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, substring, transform, unhex

from mixfacts.llm.arrays import list_offsets, map_arrays, whole_text

_ENTRY_BYTES = 4
_KMERS_AT_ONCE = 2048

# Odd multipliers with good bit mixing, from the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash family. Fingerprints are only comparable if built with the same parameters.

    A fingerprint has ``entries`` hashes, each over ``tuple_length`` k-mers of ``kmer_bytes`` bytes.
    More entries reduce the variance of the similarity estimate; longer tuples make it more
    sensitive to edits.
    """

    kmer_bytes: int = 8
    tuple_length: int = 2
    entries: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.kmer_bytes <= 8 or self.tuple_length < 1 or self.entries < 1:
            raise ValueError(
                "k-mers have 1 to 8 bytes; tuples and fingerprints cannot be empty"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, regardless of length, as lowercase hex.

        Null is treated as empty. Both ends are padded, so empty and very short texts still get
        distinct fingerprints. Equal texts have equal fingerprints, regardless of other columns.
        """
        return map_arrays(self._sketch_all, whole_text(text), "string")

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array of the texts' fingerprints, hashing each distinct text once per slice."""

        def sketch_lists(lists: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                list_offsets(lists), self._sketch_all(lists.flatten())
            )

        return map_arrays(sketch_lists, array(*map(whole_text, texts)), "array<string>")

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching entries, 0 to 1."""
        starts = lit(list(range(1, self.entries * _ENTRY_BYTES, _ENTRY_BYTES)))

        def count_matches(pair: Column) -> Column:
            def entry_matches(start: Column) -> Column:
                left, right = (
                    substring(pair[side], start, _ENTRY_BYTES) for side in (0, 1)
                )
                return left == right

            return F.size(F.filter(starts, entry_matches))

        # Wrapping the pair in an array decodes each fingerprint once instead of once per entry.
        decoded = array(array(unhex(first), unhex(second)))
        return transform(decoded, count_matches)[0] / self.entries

    def _sketch_all(self, texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).dictionary_encode()
        sketches = map(self._sketcher(), encoded_texts.dictionary.to_pylist())
        return pa.array(sketches, pa.string()).take(encoded_texts.indices)

    def _sketcher(self) -> Callable[[bytes], str]:
        # Multiplying by an odd number permutes the 32-bit values: one permutation per entry.
        random_bytes = shake_128(str(self.seed).encode()).digest(4 * self.entries)
        multipliers = np.frombuffer(random_bytes, "<u4")[:, None] | 1
        entry = np.arange(self.entries)[:, None]

        def sketch(text: bytes) -> str:
            kmers, tagged_kmers = _hash_kmers(text, self.kmer_bytes, self.tuple_length)
            candidates = []
            for start in range(0, len(tagged_kmers), _KMERS_AT_ONCE):
                block = multipliers * tagged_kmers[start : start + _KMERS_AT_ONCE]
                candidates.append(start + _argmin_k(block, self.tuple_length))
            indices = np.concatenate(candidates, axis=1)
            if len(candidates) > 1:
                indices = indices[
                    entry,
                    _argmin_k(multipliers * tagged_kmers[indices], self.tuple_length),
                ]
            indices.sort(axis=1)
            digest = multipliers[:, 0]
            for kmer in kmers[indices].T:
                digest = _hash_to_32_bits(digest * _GOLDEN + kmer)
            return digest.astype(">u4").tobytes().hex()

        return sketch


def _hash_kmers(
    text: bytes, size: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit k-mer hashes in text order, both plain and tagged with occurrence numbers."""
    count = max(len(text) + size - 1, min_count)
    padded = b"\xff" * (size - 1) + text + b"\xff" * (min_count + 7)
    windows = np.ndarray(count, "<u8", padded, strides=1)
    kmers = _hash_to_32_bits(windows & np.uint64(256**size - 1))

    # Sort by hash, then position, so that the occurrences of each k-mer are contiguous.
    index = np.arange(count, dtype=np.uint64)
    sorted_keys = np.sort(kmers << 32 | index)
    hashes = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    run_start = index.copy()
    run_start[1:] *= hashes[1:] != hashes[:-1]
    occurrence = index - np.maximum.accumulate(run_start)
    tagged_kmers = np.empty(count, np.uint32)
    tagged_kmers[positions.view(np.int64)] = _hash_to_32_bits(occurrence << 32 | hashes)
    return kmers, tagged_kmers


def _argmin_k(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values. Mutates ``values``."""
    rows = np.arange(len(values))
    columns = np.empty((len(values), min(k, values.shape[1])), np.int64)
    for column in columns.T:
        column[:] = values.argmin(axis=1)
        values[rows, column] = 0xFFFFFFFF
    return columns


def _hash_to_32_bits(values: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each 64-bit value."""
    values = (values + _GOLDEN) * _MIX_1
    values ^= values >> 32
    values *= _MIX_2
    values >>= 32
    return values
