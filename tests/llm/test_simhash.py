import random
import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from mixfacts.llm import groups, queries
from mixfacts.llm.bit_slices import find_close_pairs
from mixfacts.llm.components import find_connected_components
from mixfacts.llm.simhash import (
    choose_bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    starts = range(max(len(words) - 3, 1)) if words else ()
    shingles = (" ".join(words[start : start + 4]).encode() for start in starts)
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Label each fingerprint with its component's lowest index, using all-pairs Hamming distance."""
    hashes = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    labels = np.arange(len(hashes))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(hashes)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_near_duplicate_fingerprints(rng, count):
    """Generate clusters of fingerprints by flipping a few bits of earlier ones."""
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return rng.sample(fingerprints, count)


def test_corpus_clusters_match_brute_force(spark, usual_folder, documents):
    doc_ids = sorted(documents)
    fingerprints = [plain_fingerprint(documents[doc_id]["text"]) for doc_id in doc_ids]
    components = [doc_ids[index] for index in reference_components(fingerprints, 4)]
    expected = zip(
        doc_ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), components
    )
    assert collect_sorted_rows(queries.near_copies(spark, usual_folder)) == list(
        expected
    )


def test_edge_case_fingerprints_match_reference_and_blank_texts_cluster(spark):
    fingerprints = list(map(plain_fingerprint, EDGE_CASE_TEXTS))
    actual = collect_sorted_rows(
        find_near_duplicates(make_corpus(spark, EDGE_CASE_TEXTS))
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == fingerprints
    assert [component for *_, component in actual] == reference_components(
        fingerprints, 4
    )
    assert fingerprints[:4] == [0] * 4


def test_splitting_buckets_preserves_components(shuffling_spark, monkeypatch):
    monkeypatch.setattr(groups, "LARGE_GROUPS", 100)
    fingerprints = generate_near_duplicate_fingerprints(random.Random(0), 800)
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    df = shuffling_spark.createDataFrame(
        pa.table({"doc_id": range(800), "fingerprint": signed})
    )
    actual = collect_sorted_rows(
        cluster_fingerprints(df, 4, part_size=6), "doc_id", "component_id"
    )
    assert actual == list(enumerate(reference_components(fingerprints, 4)))


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 10**6), st.integers(5, 300), st.integers(0, 9) | st.integers(0, 63)
)
def test_bit_sliced_search_matches_popcount(seed, count, radius):
    hashes = np.array(
        generate_near_duplicate_fingerprints(random.Random(seed), count), np.uint64
    )
    starts, stops = np.random.default_rng(seed).integers(0, count + 1, (2, count))
    in_range = (starts[:, None] <= np.arange(count)) & (
        np.arange(count) < stops[:, None]
    )
    expected = np.argwhere(
        in_range & (np.bitwise_count(hashes[:, None] ^ hashes) <= radius)
    )
    actual = [
        list(pair)
        for batch in find_close_pairs(hashes, starts, stops, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == expected.tolist()


@given(
    st.sampled_from([0, 10**3, 10**8, 10**11]), st.sets(st.integers(0, 63), max_size=4)
)
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(size, flipped_bits):
    flip_mask = sum(1 << bit for bit in flipped_bits)
    assert any(mask & flip_mask == 0 for mask in choose_bucket_masks(size, 4))


def test_buckets_stay_small_as_the_corpus_grows():
    for size in (10**6, 10**9, 10**11):
        assert size / 2 ** min(map(int.bit_count, choose_bucket_masks(size, 4))) < 5000


def test_connected_components_of_path_and_star_graphs(spark):
    path = [(node, node + 1) for node in range(12)]
    star = [(500, node) for node in range(100, 400)]
    edges = spark.createDataFrame(
        [*path, *star, (3, 2), (77, 77), (88, None)], "a long, b long"
    )
    expected = [(node, 0) for node in range(1, 13)] + [
        (n, 100) for n in [*range(101, 400), 500]
    ]
    assert collect_sorted_rows(find_connected_components(edges)) == expected


def test_drop_near_duplicates_preserves_columns_and_handles_null_and_duplicate_ids(
    spark,
):
    texts = ["one two", "ONE\ttwo", "one  two", "three", "three", None]
    docs = make_corpus(spark, texts, doc_id=[4, 2, None, 7, 7, 9])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted_rows(deduped, "doc_id", "text") == [
        (2, texts[1]),
        (7, "three"),
        (7, "three"),
        (9, None),
    ]
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
