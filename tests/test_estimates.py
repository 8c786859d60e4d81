"""Tests that compare approximate aggregation plans with exact results."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamtally.operators import counts
from streamtally.plans import delivery, posts, readings
from tests import datasets
from tests.brute_force.basics import group_by
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_data):
    return (
        awkward_data
        if request.param == "awkward"
        else datasets.get_dataset_dir(request.param)
    )


def assert_quantile(estimate, values, q, rank_tolerance):
    assert estimate in values
    assert sum(value < estimate for value in values) / len(values) <= q + rank_tolerance
    assert (
        sum(value <= estimate for value in values) / len(values) >= q - rank_tolerance
    )


def test_approx_distinct_authors_within_tolerance(spark, data_dir):
    valid_posts = [
        p for p in datasets.load(data_dir).posts if p.posted_at and p.author is not None
    ]
    posts_by_day = group_by(valid_posts, lambda post: post.posted_at.date())
    cumulative_authors = set()
    result = sorted(collect_rows(posts.approx_distinct_authors(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (day, len(posts_by_day[day])) for day in sorted(posts_by_day)
    ]
    for day, _, daily_estimate, cumulative_estimate in result:
        daily_authors = {post.author for post in posts_by_day[day]}
        cumulative_authors |= daily_authors
        assert daily_estimate == pytest.approx(len(daily_authors), rel=0.05)
        assert cumulative_estimate == pytest.approx(len(cumulative_authors), rel=0.05)


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    keys_df = spark.range(400_000).select(
        F.hex("id").alias("key"), (col("id") % 2).alias("day")
    )
    baseline_df, with_duplicates_df = (
        counts.approx_distinct_by_day(df, "key", "day").drop("messages")
        for df in (keys_df.coalesce(1), keys_df.union(keys_df).repartition(5))
    )
    assert_rows(with_duplicates_df, collect_rows(baseline_df))
    assert max(collect_rows(baseline_df)) == pytest.approx(
        (1, 200_000, 400_000), rel=0.03
    )


def test_approx_heavy_authors_within_tolerance(spark, data_dir):
    exact_counts = Counter(post.author for post in datasets.load(data_dir).posts)
    n_posts = exact_counts.total()
    result = collect_rows(posts.approx_heavy_authors(spark, data_dir))
    assert {
        author for author in exact_counts if exact_counts[author] >= 0.01 * n_posts
    } <= {row[0] for row in result}
    for author, estimate, total in result:
        assert total == n_posts
        assert exact_counts[author] >= 0.005 * n_posts
        assert abs(estimate - exact_counts[author]) <= 0.002 * n_posts


def test_finds_heavy_hitter_near_threshold_among_rare_keys(spark):
    row_id = col("id")
    key = when(row_id < 3000, "early").when(row_id % 100 != 0, F.hex(row_id))
    keys_df = spark.range(300_000).select(when(row_id >= 30, key).alias("key"))
    estimates = {
        key: count
        for key, count, _ in collect_rows(counts.approx_heavy_hitters(keys_df, "key"))
    }
    assert estimates == pytest.approx({"early": 2970, None: 3000}, abs=600)


def test_approx_temperature_quantiles_within_tolerance(spark, data_dir):
    rows = [r for r in datasets.load(data_dir).readings if r.temperature is not None]
    readings_by_smoker = group_by(
        (r for r in rows if math.isfinite(r.temperature)), lambda r: r.smoker_id
    )
    result = collect_rows(readings.approx_temperature_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(
        (k, len(v)) for k, v in readings_by_smoker.items()
    )
    for smoker_id, _, *estimates in result:
        for estimate, q in zip(estimates, [0.1, 0.5, 0.9], strict=True):
            assert_quantile(
                estimate,
                [row.temperature for row in readings_by_smoker[smoker_id]],
                q,
                0.01,
            )


def test_approx_delivery_lag_within_tolerance(spark, data_dir):
    attempts_by_hour = group_by(
        (row for row in datasets.load(data_dir).attempts if row.ts),
        lambda row: row.arrived_at.replace(minute=0, second=0, microsecond=0),
    )
    result = collect_rows(delivery.approx_delivery_lag(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(attempts_by_hour)
    for hour, n_messages, p50, p99, max_lag_ms in result:
        lags_ms = [
            (row.arrived_at - row.ts) // timedelta(milliseconds=1)
            for row in attempts_by_hour[hour]
        ]
        assert (n_messages, max_lag_ms) == (len(lags_ms), max(lags_ms))
        assert_quantile(p50, lags_ms, 0.5, 0.002)
        assert_quantile(p99, lags_ms, 0.99, 0.002)
