import itertools

import numpy as np
import pytest
import xxhash

from streamtally.llm.plans import near_duplicates, read_corpus_table
from streamtally.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from streamtally.llm.vantage import (
    ShardTree,
    find_pairs_within_radius,
    find_component_roots,
)
from tests.frames import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_dataset,
)

ORIGINAL = generate_text(1, 3000)
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((20 + n, f"{ORIGINAL} {generate_text(n, n)}") for n in range(12)),
    (40, ORIGINAL.upper().replace(" ", "\n ")),
    (41, "two words"),
    (42, "same " * 1000),
    (43, "said twice over"),
    (43, "said twice over"),
    (43, "same id, other text"),
    (None, "one"),
    (None, "nameless and alone"),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def build_adjacency_matrix(fingerprints, radius):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def brute_force_components(fingerprints, radius=2):
    """Return the lowest index in each fingerprint's connected component, by label propagation."""
    adjacency = build_adjacency_matrix(fingerprints, radius)
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        < labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def brute_force_groups(docs):
    fingerprints = np.array([reference_simhash(text) for _, text in docs], np.uint64)
    groups = brute_force_components(fingerprints)
    for (doc_id, _), fingerprint, group in zip(docs, fingerprints, groups, strict=True):
        member_ids = {docs[i][0] for i in np.flatnonzero(groups == group)} - {None}
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def make_test_fingerprints():
    rng = np.random.default_rng(7)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (12, 80), np.uint64)
    chains = np.bitwise_xor.accumulate(bit_flips, axis=1)[:, ::2]
    chain_starts = rng.integers(0, 1 << 64, (12, 1), np.uint64)
    dense = rng.integers(0, 1 << 17, 1200, np.uint64) ^ chain_starts[0]
    uniform = rng.integers(0, 1 << 64, 1500, np.uint64)
    return np.unique(np.concatenate([(chains ^ chain_starts).ravel(), dense, uniform]))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_sharded_search_finds_all_pairs_within_radius(radius):
    fingerprints = make_test_fingerprints()
    shards = list(
        ShardTree.fit(fingerprints[::10], radius, per_shard=120).route(fingerprints)
    )
    blocks = itertools.chain.from_iterable(
        find_pairs_within_radius(shard, radius) for _, shard in shards
    )
    actual = {tuple(sorted(pair)) for block in blocks for pair in block.T.tolist()}
    expected = fingerprints[
        np.argwhere(np.triu(build_adjacency_matrix(fingerprints, radius), 1))
    ]
    assert len(shards) > 2
    assert actual == set(map(tuple, expected.tolist()))
    assert (
        find_component_roots(fingerprints, radius)
        == fingerprints[brute_force_components(fingerprints, radius)]
    ).all()


def test_clustering_is_transitive_across_shards(spark):
    fingerprints = np.sort(make_test_fingerprints().view(np.int64))
    fingerprints_df = create_df(spark, zip(fingerprints.tolist()), "fingerprint long")
    clusters_df = cluster_fingerprints(
        fingerprints_df, SimHashSettings(shard_rows=(128, 128))
    )
    roots = fingerprints[brute_force_components(fingerprints.view(np.uint64))]
    expected = np.stack([fingerprints, roots], axis=1)[fingerprints != roots].tolist()
    assert set(collect_sorted_tuples(clusters_df, "fingerprint", "root")) == set(
        map(tuple, expected)
    )


def test_edge_case_documents_match_brute_force(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_texts_df(spark, DOCS), "fingerprint", "root"
    )
    result_df = near_duplicates(spark, write_dataset(tmp_path, documents=docs_df))
    assert collect_sorted_tuples(result_df, *result_df.columns) == sorted(
        brute_force_groups(DOCS), key=repr
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        create_texts_df(spark, DOCS), "fingerprint", "key", "repeat"
    )
    deduped_df = drop_near_duplicates(docs_df)
    root_indices = brute_force_components(
        np.array([reference_simhash(text) for _, text in DOCS], np.uint64)
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sorted(
        (DOCS[i] for i in set(root_indices)), key=repr
    )


def test_deduplication_shuffles_text_once(spark, corpus_dir, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_near_duplicates(read_corpus_table(spark, corpus_dir)).explain()
    plan_above_text_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert plan_above_text_scan.count("Exchange") == 1


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_texts_df(spark, [])).isEmpty()


def test_stored_documents_match_brute_force(spark, corpus_dir, stored):
    expected = sorted(
        brute_force_groups(stored("documents", "doc_id", "text")), key=repr
    )
    result_df = near_duplicates(spark, corpus_dir)
    assert collect_sorted_tuples(result_df, *result_df.columns) == expected
