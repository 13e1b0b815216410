import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from mixfacts.llm import queries
from mixfacts.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, values

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def make_unigram_model(scores, byte_fallback):
    """Build a serialized SentencePiece unigram model that preserves all whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [encode_piece("<unk>", 0, UNKNOWN)]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return b"".join(pieces) + trainer_spec + encode_field(3, b"\x20\x00")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return UnigramVocabulary.from_sentencepiece(
        tokenizer_dir / "piece_bpe_32k.model", ranked=True
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(
        model_proto=make_unigram_model(vocabulary.scores, True)
    )


def test_corpus_counts_match_sentencepiece(spark, usual_folder, documents, library):
    actual = dict(queries.token_counts(spark, usual_folder).collect())
    assert actual == {
        doc_id: len(library.encode(row["text"])) for doc_id, row in documents.items()
    }


def test_rank_based_counts_approximate_bpe_counts(tokenizer_dir, documents, library):
    bpe_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    texts = [row["text"] for row in documents.values()]
    unigram_count, bpe_count = (
        sum(map(len, model.encode(texts))) for model in (library, bpe_tokenizer)
    )
    assert unigram_count == pytest.approx(bpe_count, rel=0.03)


def test_counts_handle_edge_case_texts_and_empty_corpus(spark, vocabulary, library):
    count_col = count_tokens("text", vocabulary)
    expected = [len(library.encode(text or "")) for text in EDGE_CASE_TEXTS]
    assert (
        values(make_corpus(spark, EDGE_CASE_TEXTS).coalesce(1), count_col) == expected
    )
    assert expected[:2] == [0, 0]
    assert values(make_corpus(spark, []), count_col) == []


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", [0, 1])
@pytest.mark.parametrize("step", [1.0, 1.1])
def test_ties_and_unknown_tokens_match_sentencepiece(
    spark, tmp_path, step, seed, byte_fallback
):
    """Integer scores often tie segmentations; with multiples of 1.1, float rounding breaks ties."""
    rng = random.Random(seed)
    multichar_pieces = (
        "".join(rng.choices("abcé▁", k=rng.randint(2, 4))) for _ in range(120)
    )
    scores = {
        piece: -step * rng.randint(1, 4) for piece in ["a", "b", "▁", *multichar_pieces]
    }
    (path := tmp_path / "unigram.model").write_bytes(
        make_unigram_model(scores, byte_fallback)
    )
    texts = [
        "".join(rng.choices("aabbcé 語x", k=rng.randrange(30))) for _ in range(1500)
    ]
    texts += [
        "".join(rng.choices("aabbcé 語x", k=length))
        for length in (2_000, 50_000, 150_000)
    ]
    count_col = count_tokens("text", UnigramVocabulary.from_sentencepiece(path))
    expected = map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    assert values(make_corpus(spark, texts).coalesce(1), count_col) == list(expected)
