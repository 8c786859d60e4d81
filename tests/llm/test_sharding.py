import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from streamtally.llm.plans import document_shards
from streamtally.llm.sharding import Topology, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_texts_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)

EVEN_TOPOLOGY = Topology.even(regions=3, racks=2, shards=2)
N_KEYS = 60_000


def make_weighted_topology(weights):
    return Topology(
        tuple(
            replace(s, weight=weights.get(s.number, 1.0)) for s in EVEN_TOPOLOGY.shards
        )
    )


def count_moved_keys(spark, new_topology):
    """Assert new shard sizes match their weights, then count moved keys per (old, new) shard."""
    shard_columns = [
        topology.place(col("id"))["shard"] for topology in (EVEN_TOPOLOGY, new_topology)
    ]
    counts = spark.range(N_KEYS).groupBy(*shard_columns).count().collect()
    for shard in new_topology.shards:
        expected_share = shard.weight / sum(
            other.weight for other in new_topology.shards
        )
        n_assigned = sum(n for _, new, n in counts if new == shard.number)
        assert n_assigned == pytest.approx(expected_share * N_KEYS, rel=0.08)
    return {(old, new): n for old, new, n in counts if old != new}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_is_independent_of_shard_order(spark):
    assert not count_moved_keys(spark, Topology(EVEN_TOPOLOGY.shards[::-1]))


def test_adding_shards_moves_keys_only_to_new_shards(spark):
    expanded_topology = EVEN_TOPOLOGY.grown("region-0", "rack-0").grown(
        "elsewhere", "rack-0", count=2, weight=2.0
    )
    assert {new for _, new in count_moved_keys(spark, expanded_topology)} == {
        12,
        13,
        14,
    }


def test_reweighting_moves_keys_only_within_affected_subtree(spark):
    assert set(count_moved_keys(spark, make_weighted_topology({0: 0.0, 1: 2.0}))) == {
        (0, 1)
    }
    cross_rack_moves = count_moved_keys(
        spark, make_weighted_topology({0: 0.5, 1: 0.5, 2: 1.5, 3: 1.5})
    )
    assert set(cross_rack_moves) == {(0, 2), (0, 3), (1, 2), (1, 3)}


def test_increasing_shard_weight_moves_keys_only_into_its_region(spark):
    assert {
        new for _, new in count_moved_keys(spark, make_weighted_topology({0: 3.0}))
    } == {0, 1, 2, 3}


def test_edge_case_rows_and_skewed_key_get_contiguous_slots(
    spark, tmp_path, tiny_slices
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 40),
        *[(7, "copy")] * 300,
        (None, "a"),
        (None, "b"),
    ]
    docs_df = with_conflicting_columns(
        create_texts_df(spark, rows), "shard", "key", "_slice"
    )
    written_rows = collect_dicts(
        write_shards(docs_df, str(tmp_path / "shards"), EVEN_TOPOLOGY)
    )
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert len({(row["doc_id"], row["shard"]) for row in written_rows}) == len(
        dict(rows)
    )
    assert all(
        row["key"] == row["_slice"] == row["a.b`c"] == "mine" for row in written_rows
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 12
    assert_contiguous_slots(written_rows)


def test_empty_input(spark, tmp_path):
    assert write_shards(
        create_texts_df(spark, []), str(tmp_path / "shards"), EVEN_TOPOLOGY
    ).isEmpty()


def test_shards_stored_documents(spark, corpus_dir, stored):
    result_df = document_shards(spark, corpus_dir)
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in stored("documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "size", "text_crc32") == sorted(
        expected, key=repr
    )
    rows = collect_dicts(result_df)
    assert {row["grown_shard"] for row in rows} == set(range(25))
    assert all(
        row["shard"] < 24 and row["grown_shard"] in (row["shard"], 24) for row in rows
    )
    assert_contiguous_slots(rows)
