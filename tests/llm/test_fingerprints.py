import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from mixfacts.llm import fingerprints
from mixfacts.llm.fingerprints import OrderMinHash
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, values


def compute_similarities(spark, hasher, text, other_texts):
    df = make_corpus(spark, other_texts).withColumn(
        "prints", hasher.fingerprints(lit(text), "text")
    )
    return values(df, hasher.likeness(col("prints")[0], col("prints")[1]))


def collision_probability(left, right, k):
    """Return the fraction of occurrence-indexed k-mer pairs found in both texts in the same order."""

    def get_kmer_positions(text):
        padded = "$" * (k - 1) + text + "$" * (k - 1)
        counts = Counter()
        positions = {}
        for start in range(len(padded) - k + 1):
            kmer = padded[start : start + k]
            counts[kmer] += 1
            positions[kmer, counts[kmer]] = start
        return positions

    def sort_by_position(pair, positions):
        return [kmer for kmer, _ in sorted(pair, key=positions.get)]

    left, right = get_kmer_positions(left), get_kmer_positions(right)
    shared = left.keys() & right.keys()
    union_size = len(left | right)
    matches = sum(
        sort_by_position(pair, left) == sort_by_position(pair, right)
        for pair in combinations(shared, 2)
    )
    return matches / (union_size * (union_size - 1) / 2)


def test_similarity_estimates_collision_probability(spark):
    text = "".join(random.Random(0).choices("abcdefghijklmnop", k=120))
    other_texts = [
        text,
        text[:80],
        text[:50] + "xyz" + text[53:],
        text[60:] + text[:60],
        text * 2,
        "q",
    ]
    actual = compute_similarities(
        spark, OrderMinHash(kmer_bytes=4, entries=1024), text, other_texts
    )
    expected = [collision_probability(text, other, 4) for other in other_texts]
    assert actual == pytest.approx(expected, abs=0.05)


def test_kmer_tuples_detect_reordering_that_single_kmers_miss(spark, documents):
    text = max((row["text"] for row in documents.values()), key=len)
    blocks = [text[start : start + 1000] for start in range(0, len(text), 1000)]
    reordered = ["".join(reversed(blocks))]
    assert (
        compute_similarities(spark, OrderMinHash(tuple_length=1), text, reordered)[0]
        > 0.9
    )
    assert compute_similarities(spark, OrderMinHash(), text, reordered)[0] < 0.5


def test_edge_case_fingerprints_match_only_for_equal_texts(spark):
    actual = values(
        make_corpus(spark, EDGE_CASE_TEXTS), OrderMinHash().fingerprint("text")
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert list(map(actual.index, actual)) == list(map(texts.index, texts))
    assert {len(fingerprint) for fingerprint in actual} == {512}
    assert values(make_corpus(spark, []), OrderMinHash().fingerprint("text")) == []


def test_long_text_fingerprints_are_independent_of_block_size(spark, monkeypatch):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    hasher = OrderMinHash(kmer_bytes=1, tuple_length=3, entries=8)
    expected = values(docs, hasher.fingerprint("text"))
    monkeypatch.setattr(fingerprints, "_KMERS_AT_ONCE", 14)
    assert values(docs, hasher.fingerprint("text")) == expected


def test_kmers_must_fit_a_machine_word():
    with pytest.raises(ValueError, match="1 to 8 bytes"):
        OrderMinHash(kmer_bytes=9)
