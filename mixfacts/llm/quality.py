"""An interpretable document quality classifier with one shape function per text feature."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from mixfacts.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from mixfacts.llm.arrays import map_arrays, whole_text
from mixfacts.sources.scratch import stage

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION)))
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            _PROSE_PUNCTUATION,
            _SYMBOLS,
        )
    ],
    float,
)


class TextFeatures(NamedTuple):
    """The classifier's input features. None requires a language-specific word list."""

    log_words: float
    log_lines: float
    mean_word_bytes: float
    longest_word_bytes: float
    words_per_line: float
    capital_share: float
    digit_share: float
    prose_mark_share: float
    symbol_share: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    distinct_trigram_share: float
    repeated_line_share: float
    repeated_line_byte_share: float
    finished_line_share: float
    short_line_share: float


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model whose features are the fields of `TextFeatures`, in order."""

    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text is of good quality.

        Texts of any length are scored in full. Null is treated as empty, and empty texts are scored
        like any other. The score depends only on the text, so identical texts get identical scores.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(_featurize_batch(texts)))

        return map_arrays(score_texts, whole_text(text), "double")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    settings: BoostingSettings = BoostingSettings(),
) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` (1 good, 0 poor) from ``text``.

    Labels are joined on ``doc_id``. At most ``max_rows`` labelled documents are sampled by id hash
    and featurized on the executors, and the model is fitted on the driver. Null labels, null ids
    and unmatched labels are skipped, and conflicting labels for a document are averaged. With no
    usable labels, all scores are 0.5. Other columns are ignored.
    """
    quality = col("quality").cast("double")
    doc_labels = (
        labels.filter(quality.between(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    doc_labels = stage(doc_labels.join(docs.select("doc_id"), "doc_id", "semi"))

    # Pre-filter by hash to limit the sort to about 2 * max_rows, however many labels there are.
    sample_key = pmod(xxhash64("doc_id"), lit(max(doc_labels.count(), 1)))
    sample = (
        doc_labels.filter(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    train_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    featurized = stage(
        train_docs.select(
            "doc_id", "label", extract_text_features("text").alias("measures")
        )
    )
    table = featurized.orderBy("doc_id", "measures").limit(max_rows).toArrow()

    features = table["measures"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(TextFeatures._fields))
    return QualityClassifier(
        fit_additive_model(features, table["label"].to_numpy(), settings)
    )


def extract_text_features(text: Column | str) -> Column:
    """Return the `TextFeatures` of a text as an array of doubles."""

    def to_feature_arrays(texts: pa.Array) -> pa.Array:
        matrix = _featurize_batch(texts)
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1])
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    return map_arrays(to_feature_arrays, whole_text(text), "array<double>")


def _featurize_batch(texts: pa.Array) -> np.ndarray:
    return np.array(
        [_featurize_text(text) for text in texts.cast(pa.binary()).to_pylist()]
    )


def _featurize_text(text: bytes) -> TextFeatures:
    words = text.split()
    counts = Counter(words)
    frequencies = np.fromiter(counts.values(), np.int64, len(counts))
    lengths = np.fromiter(map(len, counts), np.int64, len(counts))
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    distinct_lines = set(lines)
    repeated_bytes = sum(map(len, lines)) - sum(map(len, distinct_lines))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    uppercase, digits, punctuation, symbols = _BYTE_CLASSES @ byte_counts / n_bytes
    return TextFeatures(
        log_words=math.log1p(len(words)),
        log_lines=math.log1p(len(lines)),
        mean_word_bytes=lengths @ frequencies / n_words,
        longest_word_bytes=lengths.max(initial=0),
        words_per_line=len(words) / n_lines,
        capital_share=uppercase,
        digit_share=digits,
        prose_mark_share=punctuation,
        symbol_share=symbols,
        short_word_share=(lengths <= 3) @ frequencies / n_words,
        distinct_word_share=len(counts) / n_words,
        top_word_share=frequencies.max(initial=1) / n_words,
        distinct_trigram_share=len(set(zip(words, words[1:], words[2:])))
        / max(n_words - 2, 1),
        repeated_line_share=(len(lines) - len(distinct_lines)) / n_lines,
        repeated_line_byte_share=repeated_bytes / n_bytes,
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
        short_line_share=sum(len(line) < 30 for line in lines) / n_lines,
    )
