import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from mixfacts.sources.scratch import stage
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus


@pytest.fixture(scope="module")
def clean(documents):
    """Return up to 40 long documents with distinct prefixes and suffixes."""
    long_docs = (row for row in documents.values() if len(row["text"]) > 2000)
    by_prefix = {row["text"][:12].lower(): row for row in long_docs}
    return list(
        {row["text"][-12:].lower(): row for row in by_prefix.values()}.values()
    )[:40]


def test_each_stage_processes_previous_stage_output(spark, clean):
    longest = max(clean, key=lambda row: len(row["text"]))
    dirty_texts = [None, "", "12 34 !!", "это другой язык", longest["text"] + " more"]
    rows = [
        *clean,
        *({"text": text, "lang": None, "source": None} for text in dirty_texts),
        clean[1],
    ]
    columns = {name: [row[name] for row in rows] for name in ("lang", "source")}
    input_df = make_corpus(spark, [row["text"] for row in rows], **columns)

    docs, id_counts_by_stage = input_df, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = stage(transform(spark, docs, ""))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    language_filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage

    near_duplicate_id = len(rows) - 2
    exact_duplicate_id = len(rows) - 1
    assert language_filtered == Counter(
        [*range(len(clean)), near_duplicate_id, exact_duplicate_id]
    )
    assert language_filtered - exact_deduped == Counter([1])
    assert exact_deduped - near_deduped == Counter([near_duplicate_id])
    assert set(mixed) < set(near_deduped) and 1 < max(mixed.values()) <= 3
    assert encoded == mixed
    for row in docs.collect():
        assert (
            row.decoded_sha256
            == hashlib.sha256(rows[row.doc_id]["text"].encode()).hexdigest()
        )
        assert len(row.packed_ids) == 4 * row.n_tokens


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, texts):
    def cycle_values(*choices):
        return [choices[i % len(choices)] for i in range(len(texts))]

    doc_ids = cycle_values(*range(len(EDGE_CASE_TEXTS) - 1), None)
    docs = make_corpus(
        spark,
        texts,
        doc_id=doc_ids,
        lang=cycle_values(None, "en"),
        source=cycle_values("a", None),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {
        row.decoded_sha256
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert digests <= {
        hashlib.sha256(text.encode()).hexdigest() for text in texts if text
    }
    assert bool(digests) == bool(texts)
