import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mixfacts.llm import chunks, queries
from mixfacts.llm.arrays import concat_binary_ranges, iter_slices, unpack_ids
from mixfacts.llm.bpe import BytePairVocabulary, decode, encode
from mixfacts.llm.chunks import WORD_PATTERN, ChunkCache, build_word_split_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, values

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    lines = (tokenizer_dir / "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_reference_encoder(ranks, pattern=WORD_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_corpus_encoding_matches_tiktoken(spark, usual_folder, documents, ranks):
    reference_encode = make_reference_encoder(ranks)
    actual = queries.byte_pair_round_trip(spark, usual_folder).collect()
    assert len(actual) == len(documents)
    for doc_id, n_tokens, ids_sha256, decoded_sha256 in actual:
        text = documents[doc_id]["text"]
        ids = np.array(reference_encode(text), "<u4")
        assert (n_tokens, ids_sha256) == (len(ids), hashlib.sha256(ids).hexdigest())
        assert decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("pattern", [WORD_PATTERN, r"\p{N}{1,3}|(\P{N})+"])
def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(
    spark, ranks, pattern
):
    rng = random.Random(0)
    alphabet = "aest' \n\t  é語😀1٣.<"
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)
    ]
    vocabulary = BytePairVocabulary(ranks, pattern)
    reference_encode = make_reference_encoder(ranks, pattern)
    encoded_df = (
        make_corpus(spark, texts)
        .coalesce(1)
        .withColumn("ids", encode("text", vocabulary))
    )
    assert values(encoded_df, "ids") == [reference_encode(text or "") for text in texts]
    assert values(encoded_df, decode("ids", vocabulary)) == [
        (text or "").encode() for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=5),
    st.sampled_from([1, 20]),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, pieces, repeats):
    """Cover both the sequential path (few pieces) and the vectorized path (many pieces)."""
    ranks = BYTE_RANKS | {
        token.encode(): 256 + 2 * rank for rank, token in enumerate(tokens)
    }
    merged = BytePairVocabulary(ranks).merge(pa.array(pieces * repeats, pa.binary()))
    assert unpack_ids(merged).to_pylist() == list(
        map(make_reference_encoder(ranks), pieces * repeats)
    )


def test_decode_returns_empty_for_null_and_rejects_unknown_id():
    vocabulary = BytePairVocabulary(BYTE_RANKS | {b"ab": 300})
    assert vocabulary.decode(pa.array([None, [300, 99], []])).to_pylist() == [
        b"",
        b"abc",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([[299]]))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairVocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark):
    assert queries.encode_documents(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(("cache_bytes", "computed"), [(1000, 3), (0, 5)])
def test_chunk_cache_reuses_results_and_evicts_when_full(
    monkeypatch, cache_bytes, computed
):
    monkeypatch.setattr(chunks, "CACHE_BYTES", cache_bytes)
    misses = []
    cache = ChunkCache(
        lambda uncached: misses.extend(uncached) or uncached,
        pa.string(),
        build_word_split_table(),
    )
    for texts in (["a b b", ""], ["a b c"]):
        assert (
            concat_binary_ranges(*cache.look_up(pa.array(texts)))
            .cast(pa.string())
            .to_pylist()
            == texts
        )
    assert len(misses) == computed


def test_slices_cover_all_values_within_byte_limit():
    texts = pa.array(["ab", "c" * 500, "", "d" * 30, "e" * 30, "f" * 60])
    parts = [texts[row_slice] for row_slice in iter_slices(texts, 80)]
    assert pa.concat_arrays(parts) == texts
    assert all(part.nbytes <= 80 or len(part) == 1 for part in parts)
