import random

import pytest

from streamtally.operators import spelling
from streamtally.operators.components import find_connected_components
from streamtally.operators.spelling import merge_misspellings
from streamtally.plans.leaderboards import merge_misspelled_labels
from tests import datasets
from tests.brute_force import leaderboards as brute_force
from tests.comparing import assert_rows
from tests.frames import create_df


def test_long_shuffled_chains_each_form_one_connected_component(spark):
    nodes = random.Random(0).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(
        find_connected_components(create_df(spark, edges, "high bigint, low bigint")),
        expected,
    )


@pytest.mark.parametrize("block_length", [1, 3])
def test_blocking_finds_edits_at_any_position(
    spark, tmp_path, monkeypatch, block_length
):
    monkeypatch.setattr(spelling, "BLOCK_LENGTH", block_length)
    rng = random.Random(0)
    words = ["".join(rng.choices("123", k=rng.randint(5, 8))) for _ in range(250)]
    attempts = [
        (attempt_id, datasets.START, 1, "evolution_attempt", None, word, *[None] * 6)
        for attempt_id, word in enumerate(words)
    ]
    data_dir = datasets.write_tables(tmp_path, attempts=attempts)
    expected = list(brute_force.merge_misspelled_labels(datasets.load(data_dir)))
    assert 20 < len({row[2] for row in expected}) < 200
    assert_rows(merge_misspelled_labels(spark, data_dir), expected)


def test_labels_merge_on_single_edit_but_not_transposition(spark):
    long_label = "zy" * 20_000
    labels = [
        ("abcd", 9),
        ("abdc", 5),
        ("abdcx", 5),
        ("", 1),
        ("🦊", 2),
        (long_label, 1),
        (long_label + "y", 3),
    ]
    tallies_df = create_df(
        spark, [(*row, 0) for row in labels], "k string, attempts long, successes long"
    )
    families = ["abcd", "abdc", "abdc", "🦊", "🦊", long_label + "y", long_label + "y"]
    expected = [(label, family) for (label, _), family in zip(labels, families)]
    assert_rows(merge_misspellings(tallies_df, "k").select("k", "family"), expected)
