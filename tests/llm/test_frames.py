import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamtally.llm import frames
from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns

N_ROWS = 4000


@pytest.fixture
def rows(spark):
    """Return a DataFrame with each join key up to twice and a null key in a third of the rows."""
    join_key = when(col("id") % 3 > 0, col("id") % (N_ROWS // 2))
    return with_conflicting_columns(
        spark.range(N_ROWS).withColumn("key", join_key), "word", "mask", "bits"
    )


@pytest.fixture
def notes(spark):
    return spark.range(0, N_ROWS, 20).select(
        col("id").alias("key"), F.hex("id").alias("note")
    )


@pytest.mark.parametrize("keep_all", [False, True])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_BROADCAST_BYTES": 0},
        {"MAX_BROADCAST_BYTES": 0, "FILTER_WORDS": 5},
        {"MAX_BROADCAST_BYTES": 0, "MAX_FILTER_KEYS": 0},
    ],
    ids=["broadcast", "filter", "crowded filter", "plain"],
)
def test_sparse_join_matches_regular_join_for_every_strategy(
    rows, notes, monkeypatch, limits, keep_all
):
    for name, limit in limits.items():
        monkeypatch.setattr(frames, name, limit)
    expected_df = rows.join(notes, "key", "left" if keep_all else "inner")
    result_df = frames.join_sparse(rows, notes, ["key"], 32, keep_all)
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(
        result_df, *result_df.columns
    ) == collect_sorted_tuples(expected_df, *expected_df.columns)


def test_key_filter_has_few_false_positives_at_four_keys_per_word(
    rows, notes, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", notes.count() // 4)
    candidates_df, unmatched_df = frames.split_by_key_filter(
        rows.dropna(subset="key"), notes, ["key"]
    )
    assert unmatched_df.filter("key % 20 = 0").isEmpty()
    assert candidates_df.filter("key % 20 > 0").count() < 0.03 * unmatched_df.count()
