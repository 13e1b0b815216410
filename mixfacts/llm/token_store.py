"""Parquet storage for a tokenized corpus, optimized for selective reads.

::

    <path>/tokens   doc_id, shard, offset, n_tokens, token_ids   one file per shard, in doc_id order
    <path>/shards   shard, shard_start, shard_tokens, documents  written last

Documents form a single token stream in ascending ``doc_id`` order. ``offset`` is a document's
position in its shard and ``shard_start`` is the shard's position in the stream. ``doc_id`` and
``offset`` ascend within a file, so row-group statistics and page indexes let readers skip to a
range of documents or token positions. Queries that only need lengths never read ``token_ids``.
"""

import codecs
import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from mixfacts.llm.arrays import (
    TOKEN_ID,
    Kernel,
    from_buffers,
    concat_binary_ranges,
    pack_ids,
    iter_slices,
    unpack_ids,
    whole_text,
)
from mixfacts.llm.chunks import ChunkCache, build_word_split_table
from mixfacts.operators.joins import join_lookup

# Byte-level vocabularies map each byte to its Latin-1 character. The space and non-printable bytes
# map to consecutive code points starting at U+0100 instead.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, sizing and compression settings for the token files.

    ``dictionary`` encoding suits the non-sequential token IDs of natural text; ``delta`` avoids
    reading a dictionary page first. Smaller pages give cheaper selective reads but slightly larger
    files.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
            "compression": self.compression,
        }


class TokenStore:
    """Reader for `write_token_store` output. Fails on an incomplete store (no shard table)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.shards = spark.read.parquet(f"{path}/shards")
        self._tokens = spark.read.parquet(f"{path}/tokens")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document.

        Filters on ``doc_id`` are pushed down to the Parquet page level.
        """
        return self._placed(self._tokens)

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the documents overlapping the token range ``[start, stop)``, trimmed to it."""
        shard = col("shard")
        shard_start = col("shard_start")
        overlaps = (shard_start < stop) & (shard_start + col("shard_tokens") > start)
        position = struct(shard, shard_start)
        first, last = (
            self.shards.filter(overlaps).agg(F.min(position), F.max(position)).first()
        )
        if first is None or stop <= start:
            return self.documents().limit(0)

        offset = col("offset")
        head_df = self._tokens.filter(
            (shard == first.shard) & (offset <= start - first.shard_start)
        )
        first_offset = head_df.agg(F.max(offset)).first()[0]
        range_df = self._tokens.filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (offset >= first_offset))
            & ((shard < last.shard) | (offset < stop - last.shard_start))
        )
        begin = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - begin
        ids = F.slice(
            "token_ids", (begin - col("start") + 1).cast("int"), length.cast("int")
        )
        trimmed_cols = {"start": begin, "n_tokens": length, "token_ids": ids}
        return self._placed(range_df).withColumns(trimmed_cols)

    def _placed(self, df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            df, self.shards.select("shard", "shard_start"), ["shard"]
        )
        start = (col("shard_start") + col("offset")).alias("start")
        return joined_df.select("doc_id", start, "n_tokens", "token_ids")


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> TokenStore:
    """Tokenize ``text``, append ``end_id`` to each document, and write the store to a new path.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. No special tokens are added, special-token
    strings in the input are treated as plain text, and nothing is truncated. Null or empty text
    yields only ``end_id``. Every row is stored: null IDs sort first, and rows with the same
    ``doc_id`` are ordered by text. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = _make_encoder(spark, Path(tokenizer_file).read_text(encoding="utf-8"))
    eos_bytes = np.array(end_id, TOKEN_ID).tobytes()

    def tokenize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for rows in (
            batch[span] for batch in batches for span in iter_slices(batch["text"])
        ):
            ids = unpack_ids(
                pc.binary_join_element_wise(encoder(rows["text"]), eos_bytes, b"")
            )
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            columns = {
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": ids,
            }
            yield pa.record_batch({"doc_id": rows["doc_id"], **columns})

    # Shuffle and sort before tokenizing, because the text is smaller than its token IDs.
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, offset long, n_tokens long, token_ids array<int>"
    tokens = ordered.mapInArrow(tokenize_shard, schema).withColumn(
        "shard", spark_partition_id()
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    size_aggs = F.sum("n_tokens").alias("shard_tokens"), count("*").alias("documents")
    shards = spark.read.parquet(f"{path}/tokens").groupBy("shard").agg(*size_aggs)
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")
    return TokenStore(spark, path)


def _make_encoder(spark: SparkSession, tokenizer_json: str) -> Kernel:
    """Build a kernel that encodes texts as packed token IDs.

    Broadcast variables are loaded once per worker, so its tasks share the tokenizer and word cache.
    """
    driver_tokenizer = Tokenizer.from_str(tokenizer_json)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    if _splits_by_word_pattern(json.loads(tokenizer_json)):
        cache = ChunkCache(
            partial(_encode_chunks, driver_tokenizer),
            pa.binary(),
            build_word_split_table(),
        )
        broadcast_cache = spark.sparkContext.broadcast(cache)
        return lambda texts: concat_binary_ranges(*broadcast_cache.value.look_up(texts))
    broadcast_tokenizer = spark.sparkContext.broadcast(driver_tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        tokenizer = broadcast_tokenizer.value
        tokenizer.encode_special_tokens = True
        ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pack_ids(pa.array(ids, pa.list_(pa.int32())))

    return encode_texts


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> pa.Array:
    """Run the pre-tokenizer and model directly, avoiding the overhead of a full ``encode``."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    ids, offsets = array("I"), array("I", [0])
    for chunk in chunks.to_numpy(zero_copy_only=False):
        if chunk.removeprefix(" ").isalpha():
            tokens = tokenize(
                codecs.charmap_decode(chunk.encode(), "strict", _BYTE_TO_UNICODE)[0]
            )
        else:
            tokens = [
                token for word, _ in pre_tokenize(chunk) for token in tokenize(word)
            ]
        ids.extend([token.id for token in tokens])
        offsets.append(len(ids))
    return from_buffers(np.asarray(offsets), np.asarray(ids, TOKEN_ID))


def _splits_by_word_pattern(config: dict) -> bool:
    """Return whether each match of the standard ByteLevel regex can be encoded independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config["added_tokens"])
    )
