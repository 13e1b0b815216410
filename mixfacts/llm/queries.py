"""Corpus processing jobs over a directory of ``documents``, ``labels`` and ``pages`` tables.

Jobs that tokenize take a directory of vocabulary files, which defaults to ``$TOKENIZER_DIR``.
"""

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, get, length, lower, lpad, sha2

from mixfacts.errors import ConfigurationError
from mixfacts.llm.arrays import map_arrays, pack_ids
from mixfacts.llm.bpe import BytePairVocabulary, encode_and_decode
from mixfacts.llm.exact_dedup import find_exact_duplicates
from mixfacts.llm.language import train_language_model
from mixfacts.llm.mixing import Mixture, mix_sources, assign_weights_round_robin
from mixfacts.llm.quality import train_quality_classifier
from mixfacts.llm.simhash import find_near_duplicates
from mixfacts.llm.token_counts import UnigramVocabulary, count_tokens
from mixfacts.llm.token_store import write_token_store
from mixfacts.llm.warc_reader import assemble_captures, read_warc
from mixfacts.llm.warc_writer import PAGE_ID_FIELD, write_warc
from mixfacts.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
END_OF_DOCUMENT = 0

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("packed_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    score = train_quality_classifier(docs, labels).score("text")
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Store the corpus as token ids, and read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = _vocabulary_file(tokenizer_dir, "byte_bpe_50k.json")
    store = write_token_store(
        docs, new_scratch_path(spark), tokenizer_path, END_OF_DOCUMENT
    )

    def compute_checksums(ids: pa.Array) -> pa.Array:
        return pa.array(map(zlib.crc32, pack_ids(ids).to_pylist()), pa.int64())

    checksum = map_arrays(compute_checksums, "token_ids", "long").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC, and read back payload sizes and digests, resolving revisits."""
    archive_path = new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), archive_path)
    captures = assemble_captures(read_warc(spark, archive_path, payloads=False))

    def get_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast("long")

    def resolve_payload_field(name: str) -> Column:
        return coalesce(f"original.response.{name}", f"response.{name}")

    return captures.select(
        get_page_id("metadata").alias("page_id"),
        resolve_payload_field("payload_bytes").alias("payload_bytes"),
        resolve_payload_field("payload_sha256").alias("payload_digest"),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    prediction = train_language_model(docs.filter(~held_out)).identify("text")
    scored = docs.select("doc_id", prediction.alias("guess"))
    flattened = scored.select("doc_id", held_out.alias("held_out"), "guess.*")
    return flattened.withColumnRenamed("language", "lang_pred")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's group of exact duplicates."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    clustered = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count each document's unigram tokens using a 32,000-piece vocabulary."""
    model_path = _vocabulary_file(tokenizer_dir, "piece_bpe_32k.model")
    n_tokens = count_tokens(
        "text", UnigramVocabulary.from_sentencepiece(model_path, ranked=True)
    )
    return read_table(spark, data_dir, "documents").select(
        "doc_id", n_tokens.alias("n_tokens")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = weighted_mixture(read_table(spark, data_dir, "documents")).plan()
    detail_cols = "source", "rate", "copies"
    return plan.select("doc_id", "size", "source_size", "target", "taken", *detail_cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def weighted_mixture(docs: DataFrame) -> Mixture:
    """Build a mix the size of the corpus, assigning `SOURCE_WEIGHTS` to sources round-robin."""
    return mix_sources(
        docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS), max_repeats=MAX_REPEATS
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Encode rows with the multilingual vocabulary, adding digests of the ids and decoded bytes."""
    vocab_path = _vocabulary_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    round_trip = encode_and_decode("text", BytePairVocabulary.from_file(vocab_path))
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        (length("coded.packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("coded.packed_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.packed_ids",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _vocabulary_file(tokenizer_dir: str, name: str) -> Path:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR", "")):
        raise ConfigurationError(
            "name the folder of vocabulary files, or set TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, name)
