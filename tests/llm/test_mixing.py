import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mixfacts.llm import mixing, queries
from mixfacts.llm.mixing import mix_sources, assign_weights_round_robin
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus


def size_of(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    """Allocate by round-robin weights 1, 2, 3, redistributing any excess over 3x a source's size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped_targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                s for s in weights if weights[s] * size_per_weight > 3 * sizes[s]
            ]
        ):
            break
        capped_targets |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
    return capped_targets | {
        source: weight * size_per_weight for source, weight in weights.items()
    }


def assert_valid_plan(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = by_source[source]
        sizes, rates, copies = np.array(
            [(row.size, row.rate, row.copies) for row in source_rows]
        ).T
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sizes @ rates == pytest.approx(target, abs=0.3)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= sizes.max() / 2 + 1e-6
        )
        assert (np.abs(copies - rates) < 1).all() and copies.max() <= 3
        # At the entropy balancing optimum, all rates below the cap share one exponential tilt.
        is_uncapped = (0 < rates) & (rates < 3)
        tilts = np.log(rates[is_uncapped]) / sizes[is_uncapped]
        assert np.allclose(tilts, tilts[:1])


def test_corpus_mix_meets_source_targets(spark, usual_folder, documents):
    plan = queries.source_mix(spark, usual_folder)
    rows = plan.collect()
    sizes = {doc_id: size_of(row["text"]) for doc_id, row in documents.items()}
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    assert_valid_plan(rows)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(plan))


def test_plan_is_independent_of_partitioning_and_band_count(
    spark, shuffling_spark, monkeypatch
):
    rng = np.random.default_rng(0)
    texts = ["w " * int(size) for size in rng.lognormal(3, 1.5, 1500)]
    names = ["hot", "Z", "é", "nearly full", "tiny", None]
    sources = rng.choice(names, 1500, p=[0.6, 0.1, 0.1, 0.11, 0.01, 0.08]).tolist()
    baseline_rows = (
        queries.weighted_mixture(make_corpus(spark, texts, source=sources))
        .plan()
        .collect()
    )
    assert_valid_plan(baseline_rows)
    monkeypatch.setattr(mixing, "_QUEUE_BANDS", 2)
    rerun_mixture = queries.weighted_mixture(
        make_corpus(shuffling_spark, texts, source=sources).repartition(7)
    )
    assert sorted(rerun_mixture.plan().collect()) == sorted(baseline_rows)


def test_edge_case_rows_are_planned_and_sampled_unchanged(spark):
    sources = ["wordless"] * 4 + [
        "b",
        "b",
        "b",
        None,
        None,
        "",
        "",
        "c",
        "c",
        "c",
        "c",
        "long",
    ]
    docs = make_corpus(
        spark,
        EDGE_CASE_TEXTS,
        source=sources,
        doc_id=[*range(6), 5, None, *range(8, 16)],
    )
    mixture = queries.weighted_mixture(docs)
    rows = mixture.plan().collect()
    assert sorted(row.size for row in rows) == sorted(map(size_of, EDGE_CASE_TEXTS))
    assert_valid_plan(rows)
    mixed_rows = mixture.apply(docs).collect()
    assert set(mixed_rows) <= set(docs.collect())
    planned_counts = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == planned_counts


def test_unweighted_sources_are_excluded_and_repeats_are_capped(spark):
    docs = make_corpus(
        spark, ["a b"] * 4, source=["wanted", "zero", "unset", "unlisted"]
    )
    weight_rows = [("wanted", 0.5), ("zero", 0.0), ("unset", None), ("absent", 9.0)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    plan = mix_sources(docs, weights_df, max_repeats=2).plan()
    expected = [(0, 4, 4), (1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert collect_sorted_rows(plan, "doc_id", "target", "taken") == expected


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(spark, "abcdef", source=["b", None, "B", "😀", "￿", "b"])
    expected = {"B": 1, "b": 2, "￿": 3, "😀": 1, None: 2}
    assert dict(assign_weights_round_robin(docs, (1, 2, 3)).collect()) == expected


def test_empty_input_returns_empty_mix(spark):
    docs = make_corpus(spark, [], source=[])
    mixture = queries.weighted_mixture(docs)
    assert mixture.plan().collect() == mixture.apply(docs).collect() == []
