import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from mixfacts.llm import queries
from mixfacts.llm.additive_model import BoostingSettings, fit_additive_model
from mixfacts.llm.quality import (
    TextFeatures,
    extract_text_features,
    train_quality_classifier,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, table, values


def test_predicts_held_out_labels(spark, usual_folder, documents):
    labels = pq.read_table(f"{usual_folder}/labels.parquet").to_pylist()
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, usual_folder).collect()
    }
    assert predictions.keys() == documents.keys()
    for row in predictions.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
    held_out = [label for label in labels if predictions[label["doc_id"]].held_out]
    is_correct = [
        predictions[label["doc_id"]].predicted == label["quality"] for label in held_out
    ]
    assert (
        np.mean(is_correct) > 0.93 > np.mean([label["quality"] for label in held_out])
    )


def test_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingSettings(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert (
        (1, 3) in model.tables and baseline_accuracy < 0.6 and pairwise_accuracy > 0.93
    )


def test_recovers_known_shape_function():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (8000, 2))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1.5))
    model = fit_additive_model(features, (rng.random(8000) < true_probs).astype(float))
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.04


def test_text_features_match_hand_computed_values(spark):
    docs = make_corpus(spark, ["Buy now.\nBuy now.\n\n$ 42"])
    features = TextFeatures(*values(docs, extract_text_features("text"))[0])
    assert (
        features.words_per_line,
        features.longest_word_bytes,
        features.top_word_share,
    ) == (2, 4, 2 / 6)
    assert (features.capital_share, features.digit_share, features.symbol_share) == (
        2 / 23,
        2 / 23,
        1 / 23,
    )
    assert (features.repeated_line_share, features.finished_line_share) == (
        1 / 3,
        2 / 3,
    )


def test_edge_case_texts_and_labels_produce_valid_scores(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    doc_ids = [0, 1, 4, 4, 5, 13, None, 999]
    labels = table(spark, doc_id=doc_ids, quality=[0, None, 0, 1, 1, 0, 1, 1])
    classifier = train_quality_classifier(docs, labels)
    assert classifier.model.intercept == pytest.approx(np.log((1.5 + 1) / (2.5 + 1)))
    scores = values(docs, classifier.score("text"))
    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and scores[5] == scores[6]


def test_training_respects_max_rows_with_duplicate_rows(spark):
    docs = make_corpus(spark, ["fine"] * 300, doc_id=list(range(100)) * 3)
    labels = table(spark, doc_id=range(100), quality=[1] * 100)
    model = train_quality_classifier(docs, labels, max_rows=20).model
    assert model.intercept == pytest.approx(np.log(21))


def test_scores_default_to_one_half_without_labels(spark):
    classifier = train_quality_classifier(
        make_corpus(spark, []), table(spark, doc_id=[], quality=[])
    )
    assert values(make_corpus(spark, ["any", None]), classifier.score("text")) == [
        0.5,
        0.5,
    ]
    assert values(make_corpus(spark, []), classifier.score("text")) == []
