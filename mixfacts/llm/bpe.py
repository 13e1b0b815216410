"""Byte-level BPE encoding and decoding as column functions.

Token ids match tiktoken's ``encode_ordinary``: each match of the split pattern is encoded
independently, and special tokens are treated as ordinary text. Null and empty texts produce no ids,
and long texts are never truncated. Rows are encoded independently, so duplicate rows and other
columns do not affect the result.
"""

import base64
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from mixfacts.llm.arrays import (
    TOKEN_ID,
    Kernel,
    from_buffers,
    concat_binary_ranges,
    list_offsets,
    map_arrays,
    lengths_to_offsets,
    pack_ids,
    to_buffers,
    unpack_ids,
    whole_text,
)
from mixfacts.llm.chunks import (
    WORD_PATTERN,
    ChunkCache,
    build_empty_split_table,
    build_word_split_table,
)
from mixfacts.llm.merge_trees import merge_piece_batch, merge_piece

# Pieces are merged in groups of this many padded bytes, vectorized if a group has enough pieces.
_GROUP_BYTES = 2**16
_MIN_GROUP_SIZE = 16


class BytePairVocabulary:
    """A BPE vocabulary: tokens indexed by rank, plus the merge table for token pairs."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = WORD_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = pattern
        self._blank = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(self._blank)), pa.binary())
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[self._blank << 32 | self._blank] = self._blank
        self._merges = merges
        self._pairs, self._merged = np.array(sorted(merges.items())).T.copy()
        self._byte_ids = np.array(
            [*(ranks[bytes([byte])] for byte in range(256)), self._blank]
        )
        self._byte_pair_ranks = self._ranks_of(self._byte_ids[:, None], self._byte_ids)

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = WORD_PATTERN
    ) -> "BytePairVocabulary":
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed token ids. Pieces already in the vocabulary skip merging."""
        ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        rows = [np.flatnonzero(ids >= 0)]
        results = [
            from_buffers(np.arange(len(rows[0]) + 1), ids[rows[0]].astype(TOKEN_ID))
        ]
        widths = 1 << np.frexp(pc.binary_length(pieces).to_numpy())[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            bucket_rows = np.flatnonzero((widths == width) & (ids < 0))
            group_size = max(1, _GROUP_BYTES // width)
            for start in range(0, len(bucket_rows), group_size):
                rows.append(bucket_rows[start : start + group_size])
                results.append(self._merge_group(pieces.take(rows[-1]), width))
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(rows)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        return concat_binary_ranges(tokens, list_offsets(ids))

    def _merge_group(self, pieces: pa.Array, width: int) -> pa.Array:
        if len(pieces) < _MIN_GROUP_SIZE:
            unmerged = (
                self._byte_ids[list(piece)].tolist() for piece in pieces.to_pylist()
            )
            merged = [
                merge_piece(tokens, self._rank_of, self._blank) for tokens in unmerged
            ]
            return pack_ids(pa.array(merged, pa.list_(pa.int32())))
        offsets, data = to_buffers(pieces)
        padded = np.full((len(pieces), width), 256)
        padded[np.arange(width) < np.diff(offsets)[:, None]] = data
        pair_ranks = self._byte_pair_ranks[padded[:, :-1], padded[:, 1:]]
        tokens = merge_piece_batch(
            self._byte_ids[padded], pair_ranks, self._ranks_of, self._blank
        )
        valid = tokens != self._blank
        return from_buffers(
            lengths_to_offsets(valid.sum(axis=1)), tokens[valid].astype(TOKEN_ID)
        )

    def _rank_of(self, left: int, right: int) -> int:
        return self._merges.get(left << 32 | right, self._blank)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._merged[indices], self._blank
        )


def encode(text: Column | str, vocabulary: BytePairVocabulary) -> Column:
    """Encode text as an ``array<int>`` of token ids."""
    encoder = _make_encoder(vocabulary)
    return map_arrays(
        lambda texts: unpack_ids(encoder(texts)), whole_text(text), "array<int>"
    )


def decode(ids: Column | str, vocabulary: BytePairVocabulary) -> Column:
    """Decode token ids to bytes. A null array yields empty bytes; an unknown id fails the job."""
    return map_arrays(vocabulary.decode, ids, "binary")


def encode_and_decode(text: Column | str, vocabulary: BytePairVocabulary) -> Column:
    """Encode and decode text in one pass, so callers can verify that the round trip is lossless.

    Returns a struct of ``packed_ids``, as little-endian unsigned 32-bit integers, and the
    ``decoded`` bytes.
    """
    encoder = _make_encoder(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        packed = encoder(texts)
        decoded = vocabulary.decode(unpack_ids(packed))
        return pa.StructArray.from_arrays([packed, decoded], ["packed_ids", "decoded"])

    return map_arrays(round_trip, whole_text(text), "packed_ids binary, decoded binary")


def _make_encoder(vocabulary: BytePairVocabulary) -> Kernel:
    """Build a kernel that encodes texts as packed token ids."""

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        # `regex` is faster, but `tokenizers` uses the same Unicode version as tiktoken.
        split_ascii = regex.compile(vocabulary.pattern).findall
        split_unicode = Split(
            Regex(vocabulary.pattern), "removed", invert=True
        ).pre_tokenize_str
        matches = [
            (
                split_ascii(chunk)
                if is_default_pattern and chunk.isascii()
                else [m for m, _ in split_unicode(chunk)]
            )
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids = vocabulary.merge(pieces.dictionary).take(pieces.indices)
        return concat_binary_ranges(ids, lengths_to_offsets(list(map(len, matches))))

    is_default_pattern = vocabulary.pattern == WORD_PATTERN
    cache = ChunkCache(
        encode_chunks,
        pa.binary(),
        build_word_split_table() if is_default_pattern else build_empty_split_table(),
    )
    return lambda texts: concat_binary_ranges(*cache.look_up(texts))
