import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from mixfacts.llm import queries
from mixfacts.llm.token_store import StorageLayout, write_token_store
from mixfacts.session import temporary_settings
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus

MULTI_SHARD_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def byte_level(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


def reference_token_ids(tokenizer_file, texts, end_id=0):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def test_corpus_round_trips_through_token_store(
    spark, usual_folder, documents, byte_level
):
    doc_ids = sorted(documents)
    token_ids = reference_token_ids(
        byte_level, [documents[doc_id]["text"] for doc_id in doc_ids]
    )
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    with temporary_settings(spark, MULTI_SHARD_SETTINGS):
        assert collect_sorted_rows(queries.token_files(spark, usual_folder)) == list(
            expected
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_are_all_stored_in_order(spark, tmp_path, tokenizer_dir, name):
    texts = ["no id", "first of a tie", "second of a tie", *EDGE_CASE_TEXTS]
    doc_ids = [None, -5, -5, *range(0, 2**40 * len(EDGE_CASE_TEXTS), 2**40)]
    docs = make_corpus(spark, texts[::-1], doc_id=doc_ids[::-1])
    store = write_token_store(
        docs, str(tmp_path / "store"), tokenizer_dir / name, end_id=7
    )
    token_ids = reference_token_ids(tokenizer_dir / name, texts, end_id=7)
    expected = zip(accumulate(map(len, token_ids), initial=0), doc_ids, token_ids)
    assert collect_sorted_rows(
        store.documents(), "start", "doc_id", "token_ids"
    ) == list(expected)


@pytest.mark.parametrize(
    ("encoding", "in_file"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_requested_layout(
    spark, tmp_path, documents, byte_level, encoding, in_file
):
    docs = make_corpus(spark, [documents[doc_id]["text"] for doc_id in range(100)])
    layout = StorageLayout(encoding, row_group_bytes=2**15, page_bytes=2**12)
    write_token_store(docs, str(tmp_path / "store"), byte_level, 0, layout)
    footer = pq.read_metadata(min((tmp_path / "store/tokens").glob("*.parquet")))
    assert footer.num_row_groups > 1
    columns = list(map(footer.row_group(0).column, range(footer.num_columns)))
    assert all(
        column.has_offset_index and column.has_column_index for column in columns
    )
    token_column = next(
        column for column in columns if column.path_in_schema.startswith("token_ids")
    )
    assert in_file in token_column.encodings


def test_reads_support_token_ranges_predicate_pushdown_and_column_pruning(
    spark, tmp_path, byte_level
):
    texts = [f"text number {number} " * (number % 5) for number in range(60)]
    with temporary_settings(spark, MULTI_SHARD_SETTINGS):
        store = write_token_store(
            make_corpus(spark, texts), str(tmp_path / "store"), byte_level, 0
        )
    assert store.shards.count() > 1
    all_tokens = list(chain(*reference_token_ids(byte_level, texts)))
    for start, stop in [
        (0, 1),
        (7, 300),
        (len(all_tokens) - 3, 10**9),
        (9, 9),
        (10**6, 10**7),
    ]:
        chunks = collect_sorted_rows(
            store.token_range(start, stop), "start", "token_ids"
        )
        assert [token for _, token_ids in chunks for token in token_ids] == all_tokens[
            start:stop
        ]

    plan = get_physical_plan(
        store.documents().filter("doc_id = 3").select("start"), "formatted"
    )
    assert "EqualTo(doc_id,3)" in plan and "token_ids" not in plan


def test_empty_store_is_readable_and_overwrite_is_rejected(spark, tmp_path, byte_level):
    path = str(tmp_path / "store")
    assert (
        write_token_store(make_corpus(spark, []), path, byte_level, 0)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(make_corpus(spark, ["more"]), path, byte_level, 0)
