import statistics
from collections import Counter, defaultdict

import pytest

from streamtally.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from streamtally.llm.plans import source_mix
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_dataset,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["big"] * 9 + ["Zed", "é", "é", None, ""]
DOCS = [
    *((n, text, "big") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((100 + n, "word " * (1 + n % 17), SOURCES[n % 14]) for n in range(700)),
    (900, "so few words", "tiny"),
    (901, None, "wordless"),
    (None, "no id", "big"),
    (902, "said twice", "Zed"),
    (902, "said twice", "Zed"),
]


def reference_mix_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: 1 + i % 3 for i, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, w in weights.items()
            if w * words_per_weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(mix, docs):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in docs:
        sizes[source] += len((text or "").encode().split())
    for row in mix:
        rows_by_source[row["source"]].append(row)
    assert Counter(row["doc_id"] for row in mix) == Counter(doc[0] for doc in docs)
    for source, target in reference_mix_targets(sizes).items():
        rows = rows_by_source[source]
        assert (
            sum(row["size"] for row in rows) == sizes[source] == rows[0]["source_size"]
        )
        assert rows[0]["target"] == pytest.approx(target)
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )
        assert all(
            abs(row["copies"] - target / max(sizes[source], 1)) < 1 for row in rows
        )
        assert all(row["taken"] <= 3 * row["size"] for row in rows)


def test_edge_case_sources_are_within_one_document_of_targets(spark, tmp_path):
    data_dir = write_dataset(tmp_path, documents=create_df(spark, DOCS, SCHEMA))
    assert_meets_targets(collect_dicts(source_mix(spark, data_dir)), DOCS)


def test_stored_documents_meet_mix_targets(spark, corpus_dir, stored):
    docs = stored("documents", "doc_id", "text", "source")
    assert_meets_targets(collect_dicts(source_mix(spark, corpus_dir)), docs)


def test_deep_tree_samples_short_and_long_documents_with_equal_probability(spark):
    docs = [(n, "word " * (1, 40)[n % 2], "only") for n in range(6000)] + [
        (-1, "a", "unweighted")
    ]
    weights_df = create_df(spark, [("only", 1.0)], "source string, weight double")
    mix = collect_dicts(
        plan_mix(
            create_df(spark, docs, SCHEMA), weights_df, MixSettings(share=0.3, fan_in=8)
        )
    )
    assert [row["copies"] for row in mix if row["source"] == "unweighted"] == [0]
    assert abs(sum(row["size"] * row["copies"] for row in mix) - 0.3 * 123_001) <= 40
    for size in (1, 40):
        sampling_rate = statistics.mean(
            row["copies"] for row in mix if row["size"] == size
        )
        assert sampling_rate == pytest.approx(0.3, abs=0.03)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCS, SCHEMA), "size", "copies", "text_hash"
    )
    weights_df = assign_cyclic_weights(docs_df, (1, 2, 3))
    plan = collect_dicts(plan_mix(docs_df, weights_df))
    mixed_df = mix_sources(docs_df.repartition(5), weights_df)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter(
        {(row["doc_id"],): row["copies"] * row["n_rows"] for row in plan}
    )
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id")) == expected_counts


def test_empty_input(spark):
    docs_df = create_df(spark, [], SCHEMA)
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))).isEmpty()
