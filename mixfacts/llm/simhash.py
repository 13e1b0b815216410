"""SimHash near-duplicate detection. Finds every match within the Hamming distance, at any scale.

1. Each text gets a 64-bit fingerprint, and the fingerprints are deduplicated.
2. The bits are split into bands. Fingerprints that differ in ``d`` bits differ in at most ``d``
   bands, so each combination of matching bands defines a hash table, and every close pair shares a
   bucket in at least one table (Manku, Jain and Das Sarma, 2007).
3. Large buckets are split into parts, and each pair of parts is compared in its own tile.
4. Tasks compare tiles using bit slicing and return a spanning forest instead of all close pairs.
5. The connected components of the forests are the near-duplicate clusters.

A text that is null or has no words has fingerprint zero and is matched like any other. Texts are
never truncated. Empty input gives an empty result.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from mixfacts.llm.arrays import list_offsets, map_arrays, iter_slices, whole_text
from mixfacts.llm.bit_slices import find_close_pairs
from mixfacts.llm.components import find_connected_components
from mixfacts.llm.groups import join_groups, aggregate_groups
from mixfacts.sources.scratch import stage

SHINGLE_SEED = 42

# Shuffling a fingerprint to a bucket costs about as much as this many bit-sliced comparisons.
_COMPARISONS_PER_SHUFFLE = 1000
_TILE_BATCH_BYTES = 2**20


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the fingerprint as a long, with each bit set if over half the shingle hashes set it.

    Words are split on ASCII whitespace, with A to Z lower-cased. A shingle is consecutive words
    joined by spaces, or the whole text if shorter. Duplicate shingles count, and the hash is XXH64.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(fingerprint_text, texts.cast(pa.binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_arrays(fingerprint_batch, whole_text(text), "long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    The component id is the smallest id in the connected component. Duplicate rows are preserved.
    Rows with null ids are matched like any other, but a component id is null only if all its
    members have null ids. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep rows whose id is a component id. Rows sharing an id are kept or dropped together."""
    clustered = find_near_duplicates(docs, shingle_words, max_distance)
    is_canonical = bool_or(equal_null("doc_id", "component_id")).alias("leads")
    drop_ids = stage(
        clustered.groupBy("doc_id")
        .agg(is_canonical)
        .filter(~col("leads"))
        .select("doc_id")
    )
    return docs.join(drop_ids, docs["doc_id"].eqNullSafe(drop_ids["doc_id"]), "anti")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, part_size: int = 4096
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and a non-null ``fingerprint``.

    A tile holds about twice ``part_size`` fingerprints; the result does not depend on it.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("fingerprints can link at 0 to 63 differing bits")
    fingerprints = stage(fingerprints.select("doc_id", "fingerprint"))
    n_rows = fingerprints.count()
    deduplicated = stage(
        aggregate_groups(fingerprints, "fingerprint", first_id=F.min("doc_id"))
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["members"], _TILE_BATCH_BYTES):
                yield _find_spanning_edges(batch[rows], max_distance)

    tiles = _build_tiles(deduplicated, n_rows, max_distance, part_size)
    roots = find_connected_components(
        tiles.mapInArrow(find_tile_edges, "one long, other long")
    )
    nodes = deduplicated.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = stage(nodes.withColumn("root", coalesce("root", "fingerprint")))

    components = aggregate_groups(nodes, "root", component_id=F.min("first_id"))
    lookup = join_groups(
        nodes.withColumnRenamed("group_size", "copies"), components, "root", n_rows
    )
    lookup = lookup.select(
        "fingerprint", col("copies").alias("group_size"), "component_id"
    )
    clustered = join_groups(fingerprints, lookup, "fingerprint", n_rows)
    return clustered.select("doc_id", "fingerprint", "component_id")


def choose_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two close fingerprints match under at least one.

    More bands mean more tables with smaller buckets; the band count minimizes the estimated cost.
    """

    def estimate_cost(n_bands: int) -> float:
        bucket_size = n_fingerprints / 2 ** (64 * (n_bands - max_distance) / n_bands)
        return comb(n_bands, max_distance) * (
            _COMPARISONS_PER_SHUFFLE + bucket_size / 2
        )

    best_n_bands = min(range(max_distance + 1, 65), key=estimate_cost)
    # Interleaved bands leave differing bits in the first bit planes, so blocks are pruned early.
    bands = [
        sum(1 << bit for bit in range(band, 64, best_n_bands))
        for band in range(best_n_bands)
    ]
    return [
        sum(matching) for matching in combinations(bands, best_n_bands - max_distance)
    ]


def _build_tiles(
    deduplicated: DataFrame, n_rows: int, max_distance: int, part_size: int
) -> DataFrame:
    """Collect ``members`` from one or two bucket parts; the last ``guests`` are from the second."""
    masks = (
        np.array(choose_bucket_masks(n_rows, max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprint = col("fingerprint")
    tables = deduplicated.select(fingerprint, explode(lit(masks)).alias("mask"))
    bucket = xxhash64("mask", fingerprint.bitwiseAND(col("mask"))).alias("bucket")
    entries = tables.select(fingerprint, bucket)
    candidate_buckets = aggregate_groups(entries, "bucket").filter(
        col("group_size") > 1
    )

    n_parts = ceil(col("group_size") / part_size)
    replicated = join_groups(
        entries, candidate_buckets, "bucket", n_rows * len(masks)
    ).select(
        "bucket",
        fingerprint,
        pmod(xxhash64(fingerprint), n_parts).alias("part"),
        explode(sequence(lit(0), n_parts - 1)).alias("partner"),
    )
    is_right = col("part") > col("partner")
    left = collect_list(when(~is_right, fingerprint))
    right = collect_list(when(is_right, fingerprint))
    tiles = replicated.groupBy(
        "bucket", least("part", "partner"), greatest("part", "partner")
    )
    tiles = tiles.agg(concat(left, right).alias("members"), size(right).alias("guests"))
    return tiles.select("members", "guests")


def _find_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the close pairs, emitting at most one edge per fingerprint."""
    values = tiles["members"].flatten().to_numpy()
    offsets = list_offsets(tiles["members"])
    stop = np.repeat(offsets[1:], np.diff(offsets))
    n_right = np.repeat(tiles["guests"].to_numpy(), np.diff(offsets))
    # Compare the left part to the right. With no right part, compare each member to those after it.
    position = np.arange(len(values))
    start = np.select(
        [n_right == 0, position < stop - n_right], [position + 1, stop - n_right], stop
    )

    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(
        values.view(np.uint64), start, stop, max_distance
    ):
        roots = _union_pairs(roots, node_indices[left], node_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"one": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the pairs. Each node points to its root on entry and exit."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
