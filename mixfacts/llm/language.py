"""Language identification: assign each text the language whose PPM model compresses it best.

Texts are lower-cased and each run of non-letter ASCII characters is replaced with one space, so
that case, numbers and markup do not affect the prediction. The remaining text is scored in full.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, exists, explode, floor, log2

from mixfacts.llm.arrays import map_arrays, iter_slices, to_buffers, whole_text
from mixfacts.llm.context_tree import ContextTree, suffix_keys
from mixfacts.operators.joins import join_lookup
from mixfacts.sources.scratch import stage

UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one immutable context tree per language."""

    trees: Mapping[str, ContextTree]
    order: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language``, its ``score`` and its ``bits_per_byte``.

        The score, from 0 to 1, is the language's probability, normalized over all languages and an
        unknown-language baseline of eight bits per byte. Ties go to the first language by code
        point. Null texts and texts without letters get ``und``, score 0 and a null code length, as
        do all texts if the model has no languages. Rows are independent and may be of any length.
        """
        result_type = "language string, score double, bits_per_byte double"
        return map_arrays(self._identify, whole_text(text), result_type)

    def _identify(self, texts: pa.Array) -> pa.Array:
        offsets, ngrams = _extract_ngrams(texts, self.order)
        sizes = np.diff(offsets)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy().astype(np.int64)
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)

        # The last column is the unknown-language baseline.
        bits = np.repeat(8.0 * sizes[:, None], len(self.trees) + 1, axis=1)
        non_empty = np.flatnonzero(sizes)
        for column, tree in enumerate(self.trees.values()):
            code_lengths = tree.code_lengths(unique_ngrams).take(ngram_indices)
            bits[non_empty, column] = np.add.reduceat(code_lengths, offsets[non_empty])

        best = bits[:, : max(len(self.trees), 1)].argmin(axis=1)
        min_bits = bits[np.arange(len(bits)), best]
        score = np.exp2(-np.logaddexp2.reduce(min_bits[:, None] - bits, axis=1))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_identified = has_letters & bool(self.trees)
        labels = pa.array([*self.trees, UNDETERMINED])
        fields = {
            "language": labels.take(np.where(is_identified, best, len(self.trees))),
            "score": pa.array(score * is_identified),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(sizes, 1), mask=~is_identified
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_language_model(
    docs: DataFrame, order: int = 3, max_ngrams: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in ``text`` for each ``lang``.

    Rows without a language or text are skipped, duplicate rows are counted, and other columns are
    ignored. The model is sent to every executor, so it is capped at ``max_ngrams`` counts, split
    evenly across languages. Above the cap, a language's rarest n-grams fall back to PPM escapes.
    """
    if not 0 <= order <= 6:
        raise ValueError("contexts can have 0 to 6 bytes")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in iter_slices(texts):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts[rows], order)[1], return_counts=True
                    )
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    labelled = docs.select(col("lang").cast("string"), whole_text("text").alias("text"))
    max_order_counts = labelled.dropna().mapInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    max_order_counts = max_order_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    suffixes = array(
        *(suffix_keys(col("gram"), length) for length in range(1, order + 2))
    )
    counts = max_order_counts.select("lang", explode(suffixes).alias("key"), "n")
    counts = stage(counts.groupBy("lang", "key").agg(F.sum("n").alias("n")))

    table = _top_ngrams(counts, max_ngrams).toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            lang_counts["key"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: tuple[str, ...] = (),
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: any) with at least ``min_score``."""

    def is_accepted(prediction: Column) -> Column:
        is_allowed = prediction["language"].isin(*(languages or model.trees))
        return (
            is_allowed
            & (prediction["language"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    # Wrap the prediction in an array so that it is evaluated once for all three conditions.
    return docs.filter(exists(array(model.identify("text")), is_accepted))


def _top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Keep up to ``limit`` top n-grams. Their suffixes are never rarer, so they are kept too."""
    counts = counts.withColumn("magnitude", floor(4 * log2("n")))
    buckets = counts.groupBy("lang", "magnitude").count()
    running_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("magnitude"))
    )
    buckets = stage(buckets.select("lang", "magnitude", running_count.alias("so_far")))
    limit_per_lang = limit // max(buckets.select("lang").distinct().count(), 1)
    top_buckets = buckets.filter(col("so_far") <= limit_per_lang)
    return join_lookup(counts, top_buckets, ["lang", "magnitude"], "semi").select(
        "lang", "key", "n"
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the normalized texts, and each byte packed with its context."""
    offsets, data = to_buffers(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    is_extra_space = (data == _SPACE) & (_previous_bytes(data, offsets) == _SPACE)
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    data = data[~is_extra_space]

    ngrams = data.astype(np.uint32 if order < 4 else np.uint64)
    for lag in range(1, order + 1):
        data = _previous_bytes(data, offsets)
        ngrams |= data.astype(ngrams.dtype) << (8 * lag)
    return offsets, ngrams


def _previous_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the previous byte at each position, padding the start of each text with a space."""
    shifted = np.empty(len(data) + 1, np.uint8)
    shifted[1:] = data
    shifted[offsets] = _SPACE
    return shifted[:-1]
