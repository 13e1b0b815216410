import hashlib

import duckdb
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from mixfacts.llm import groups, queries
from mixfacts.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from mixfacts.llm.groups import join_groups, aggregate_groups
from mixfacts.session import temporary_settings
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus

# A published pair of different texts with the same MD5 hash.
MD5_COLLISION_TEXTS = [
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
]


def test_corpus_duplicates_match_reference_sql(spark, usual_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{usual_folder}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
    assert_same_table(queries.exact_copies(spark, usual_folder), expected)


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_duplicates_require_identical_bytes_despite_hash_collisions(spark, keep, pick):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *MD5_COLLISION_TEXTS,
        *MD5_COLLISION_TEXTS,
        "twice the same.",
        "é",
        "é",
        EDGE_CASE_TEXTS[-1],
    ]
    docs, expected = make_corpus(spark, texts), []
    for doc_id, text in enumerate(texts):
        duplicate_ids = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (
                doc_id,
                pick(duplicate_ids),
                len(duplicate_ids),
                doc_id == pick(duplicate_ids),
                digest,
            )
        )
    assert collect_sorted_rows(find_exact_duplicates(docs, keep)) == expected
    expected_df = docs.filter(col("doc_id").isin([row[1] for row in expected]))
    assert_same_table(drop_exact_duplicates(docs, keep), expected_df)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_handles_null_ids_and_duplicate_rows(spark, keep):
    docs = make_corpus(spark, ["a", "a", "b", "c", "c"], doc_id=[None, 1, None, 2, 2])
    assert collect_sorted_rows(
        find_exact_duplicates(docs, keep), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (2, 2, 2, True),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_exact_duplicates(docs, keep), "doc_id", "text"
    )
    assert deduplicated_rows == [(None, "b"), (1, "a"), (2, "c")]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []
    assert drop_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_join_groups_spreads_skewed_key_across_partitions(shuffling_spark, monkeypatch):
    monkeypatch.setattr(groups, "LARGE_GROUPS", 10)
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = shuffling_spark.range(0, 6000, 1, 8).withColumn("key", key)
    with temporary_settings(shuffling_spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_groups(df, aggregate_groups(df, "key"), "key", 6000)
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1200
