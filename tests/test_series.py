"""Tests that sliced series exactly match a standard window partitioned by key."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    lpad,
    spark_partition_id,
    timestamp_add,
    when,
    xxhash64,
)

from streamtally.operators import sequences, slicing, stalls
from streamtally.operators.series import RunningAggregate, Series
from streamtally.operators.slicing import MAX_UNCUT_ROWS
from streamtally.operators.smoothing import with_exponential_moving_average
from streamtally.operators.time_windows import rolling_range_by_time
from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df

pytestmark = pytest.mark.usefixtures("tiny_slices")

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Skewed rows: a third with a null key, a third with "hot", the rest across many keys."""
    key = when(col("id") % 3 == 1, "hot").when(
        col("id") % 3 == 2, F.hex(col("id") % 200)
    )
    value = when(col("id") % 11 != 0, F.hash("id") % 100)
    return spark.range(N_ROWS).select(key, xxhash64("id"), value).toDF("key", "at", "v")


@pytest.mark.parametrize("keys", [["key"], []])
def test_slice_size_is_bounded_on_skewed_data(skewed, keys):
    series = Series.of(skewed, keys, ["at"])
    (max_slice_rows,) = (
        series.rows.groupBy(*series.slice_keys).count().agg(F.max("count")).first()
    )
    assert series.is_cut
    assert max_slice_rows < N_ROWS / 12


def test_long_sort_keys_reduce_sample_size_without_changing_result(spark, monkeypatch):
    text_bytes, n_slices = 500, 8
    max_sample_bytes = n_slices * slicing.SAMPLES_PER_SLICE * text_bytes
    monkeypatch.setattr(slicing, "MAX_SAMPLE_BYTES", max_sample_bytes)
    df = spark.range(N_ROWS).withColumn("label", lpad("id", text_bytes, "0"))
    assert (
        n_slices / 2
        <= len(slicing.find_slice_boundaries(df, [], ["label"], 0).last)
        <= 2 * n_slices
    )
    numbered_df = sequences.assign_sequence(df, ["label"], "place")
    assert_rows(numbered_df.select("id", "place"), [(n, n) for n in range(N_ROWS)])


def test_short_series_are_not_sliced(spark):
    df = spark.range(N_ROWS).withColumn("key", col("id") % 500)
    assert not Series.of(df, ["key"], ["id"]).is_cut


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("at")
    expected_df = skewed.select(
        "*",
        F.sum("v").over(window),
        F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("v").over(Window.partitionBy(*keys).orderBy(desc("at"))),
    )
    aggregates = {
        "total": RunningAggregate.sum("v"),
        "record": RunningAggregate.max("v", exclusive=True),
        "lowest_to_come": RunningAggregate.min("v", backward=True),
    }
    assert_rows(
        Series.of(skewed, keys, ["at"]).with_running(aggregates).to_frame(),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("lookback", [0, 4, 300])
def test_trailing_windows(skewed, lookback):
    def build_columns(window):
        return {"total": F.sum("v").over(window.rowsBetween(-lookback, 0))}

    expected_df = skewed.withColumns(
        build_columns(Window.partitionBy("key").orderBy("at"))
    )
    series = Series.of(skewed, ["key"], ["at"], lookback)
    assert series.is_cut
    assert_rows(
        series.with_trailing(build_columns).to_frame(), collect_rows(expected_df)
    )


@pytest.mark.parametrize("max_uncut_rows", [N_ROWS, N_ROWS - 1, 1])
def test_trailing_windows_with_ties_do_not_depend_on_slice_threshold(
    spark, configure, max_uncut_rows
):
    configure(MAX_UNCUT_ROWS, max_uncut_rows)
    sort_key = when(col("id") % 1000 < 997, floor(col("id") / 1000) * 1000).otherwise(
        col("id")
    )
    df = spark.range(N_ROWS).withColumn(
        "at", when(sort_key < 4000, sort_key).otherwise(col("id"))
    )
    values = sorted(value for _, value in collect_rows(df))
    result_df = stalls.rolling_range(df, [], ["at"], "at", 5).select(
        "at", "n_readings", "lowest"
    )
    assert_rows(
        result_df,
        [(v, min(n + 1, 5), values[max(n - 4, 0)]) for n, v in enumerate(values)],
    )


def test_sequence_assignment_spreads_duplicates_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sequences, "EXPANSION_CHUNK", 100)
    df = spark.range(N_ROWS).select(greatest("id", lit(N_ROWS // 2)).alias("at"))
    numbered_df = sequences.assign_sequence(df, ["at"], "n")
    assert_rows(numbered_df, [(max(n, N_ROWS // 2), n) for n in range(N_ROWS)])
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 4


def test_salted_sort_spreads_duplicates_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(N_ROWS).select(greatest(N_ROWS - col("id"), lit(3000)).alias("at"))
    sorted_rows = collect_rows(
        sequences.sort_with_salt(df, ["at"]).select("at", spark_partition_id())
    )
    assert [sort_key for sort_key, _ in sorted_rows] == [
        max(n + 1, 3000) for n in range(N_ROWS)
    ]
    assert (
        max(Counter(partition_id for _, partition_id in sorted_rows).values())
        < N_ROWS / 4
    )


@pytest.mark.parametrize(
    "ticks", [range(0), range(2, 5), range(5, 9), range(13, 40), range(80_000)]
)
def test_replay_emits_row_at_tick_modulo_row_count(spark, ticks):
    replayed_df = sequences.replay(spark.range(7), "id", 7, ticks).select(
        "tick", "pass_no", "id"
    )
    assert_rows(replayed_df, [(tick, *divmod(tick, 7)) for tick in ticks])


def test_stall_episode_can_span_multiple_slices(spark):
    df = spark.range(N_ROWS).withColumn(
        "temperature", (col("id") == 4000).cast("double")
    )
    episodes_df = stalls.stall_episodes(df, [], "id", "id").select(
        "first_id", "last_id", "n_alerts"
    )
    assert_rows(episodes_df, [(4, 3999, 3996), (4005, 5999, 1995)])


@pytest.mark.parametrize("span", [1, 5, 2000])
def test_exponential_moving_average_carries_across_slices(skewed, span):
    df = skewed.dropna(subset="v").withColumn("v", col("v").cast("double"))
    alpha = 2 / (span + 1)
    ema_by_key = {}
    expected = []
    for key, sort_key, value in sorted(collect_rows(df), key=lambda row: row[1]):
        ema_by_key[key] = alpha * value + (1 - alpha) * ema_by_key.get(key, value)
        expected.append((key, sort_key, value, ema_by_key[key]))
    assert_rows(
        with_exponential_moving_average(df, ["key"], ["at"], "v", span), expected
    )


def test_time_windows_match_range_frames_with_many_ties(skewed):
    micros = greatest(col("at") % 400, lit(-100))
    timestamp = timestamp_add(
        "MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz")
    )
    df = skewed.dropna(subset="v").withColumn("time", timestamp)
    window = Window.partitionBy("key").orderBy(micros).rangeBetween(-50, 0)
    aggregates = [count("*"), F.min("time"), F.min("v"), F.max("v")]
    expected_df = df.select("at", *(aggregate.over(window) for aggregate in aggregates))
    result_df = rolling_range_by_time(df, ["key"], "at", "time", "v", length=50)
    assert_rows(result_df.drop("key", "v", "time", "spread"), collect_rows(expected_df))


@pytest.mark.parametrize(
    ("temperatures", "size", "alerts"),
    [
        ([150.0] * 4, 5, []),
        ([150.0] * 6, 5, [4, 5]),
        ([142.0, 142.2, 142.0, 142.2, 142.0], 5, [4]),
        ([70.2, 70.4, 70.2, 70.4, 70.2], 5, []),
        ([1.0, 9.0], 1, [0, 1]),
    ],
)
def test_stall_requires_full_window_within_threshold(spark, temperatures, size, alerts):
    df = create_df(spark, enumerate(temperatures), "id bigint, temperature double")
    result_df = stalls.detect_stalls(df, [], ["id"], stalls.StallRule(size))
    assert_rows(result_df.select("id"), [(alert,) for alert in alerts])
