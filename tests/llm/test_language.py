import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mixfacts.llm import queries
from mixfacts.llm.language import filter_by_language, train_language_model
from tests.compare import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, values

# Synthetic training data.
TRAINING_TEXTS = {
    "en": "the cat sat on the mat, and then the other cat thought that this was the thing",
    "de": "die Katze saß auf der Matte, und dann dachte die andere Katze, daß es schön sei",
}
ORDER = 3


@pytest.fixture(scope="module")
def model(spark):
    texts = [*TRAINING_TEXTS.values(), "nobody labelled this", None, ""]
    return train_language_model(
        make_corpus(spark, texts, lang=[*TRAINING_TEXTS, None, "fr", "es"]), ORDER
    )


def iter_contexts_and_bytes(text):
    data = b" " * ORDER + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")
    for end in range(ORDER, len(data)):
        yield [data[start:end] for start in range(end - ORDER, end + 1)], data[end]


def reference_bits_per_byte(training_text, text):
    """Compute mean bits per byte using PPM with method C and exclusion, one byte at a time."""
    next_byte_counts = defaultdict(Counter)
    for contexts, byte in iter_contexts_and_bytes(training_text):
        for context in contexts:
            next_byte_counts[context][byte] += 1

    def probability(contexts, byte):
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            counts = {
                b: n for b, n in next_byte_counts[context].items() if b not in excluded
            }
            total = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob *= len(counts) / total if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return np.mean(
        [-math.log2(probability(*step)) for step in iter_contexts_and_bytes(text)]
    )


def test_code_lengths_match_reference_ppm(spark, model):
    texts = [
        "That cat",
        "x",
        "  SCHÖNE Katzen!",
        "quiz 日本 thing",
        "a",
        "dann saß sie",
    ]
    for text, prediction in zip(
        texts, values(make_corpus(spark, texts).coalesce(1), model.identify("text"))
    ):
        bits, language = min(
            (reference_bits_per_byte(TRAINING_TEXTS[name], text), name)
            for name in TRAINING_TEXTS
        )
        assert (prediction["language"], prediction["bits_per_byte"]) == (
            language,
            pytest.approx(bits),
        )


@pytest.mark.parametrize(("order", "max_grams"), [(0, 1000), (6, 1000), (3, 60)])
def test_probabilities_sum_to_one_even_when_pruned(spark, order, max_grams):
    docs = make_corpus(spark, TRAINING_TEXTS.values(), lang=list(TRAINING_TEXTS))
    tree = train_language_model(docs, order, max_grams).trees["en"]
    for context in (b"and th", b"zzzzzz", b"zzzzat"):
        ngrams = (int.from_bytes(context[6 - order :]) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, usual_folder, documents):
    predictions = queries.document_languages(spark, usual_folder).collect()
    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = values(make_corpus(spark, EDGE_CASE_TEXTS), model.identify("text"))
    for text, prediction in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction["language"] in TRAINING_TEXTS
                and 0 <= prediction["score"] <= 1
            )
        else:
            assert prediction == {"language": "und", "score": 0, "bits_per_byte": None}


def test_ties_are_broken_alphabetically(spark):
    docs = make_corpus(spark, [TRAINING_TEXTS["en"]] * 2, lang=["zz", "aa"])
    prediction = values(docs, train_language_model(docs).identify("text"))[0]
    assert (prediction["language"], prediction["score"]) == ("aa", pytest.approx(0.5))


def test_untrained_model_predicts_undetermined(spark):
    untrained = train_language_model(make_corpus(spark, [], lang=[]))
    assert values(
        make_corpus(spark, ["words"]), untrained.identify("text")["language"]
    ) == ["und"]
    assert filter_by_language(make_corpus(spark, ["words"]), untrained).collect() == []


def test_filter_drops_unknown_and_excluded_languages(spark, model):
    docs = make_corpus(
        spark, ["the other thing", "die andere Katze", "совсем другой язык", "42", None]
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=("de",)).collect()
    ] == [1]
