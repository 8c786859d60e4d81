"""Tests for the fitted models, checked against exhaustive search and held-out data."""

import functools
import math
import random
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from streamtally.models.clusters import assign_kmeans_clusters
from streamtally.models.cooks import build_cook_profiles, aggregate_by_minute
from streamtally.models.forecast import forecast_temperature
from streamtally.plans import models
from streamtally.sources.tables import read_table
from tests import datasets
from tests.brute_force import basics
from tests.comparing import assert_rows, collect_rows
from tests.frames import create_df

CUTOFF = datetime(2025, 3, 8)


@pytest.fixture(scope="module")
def stored():
    return datasets.get_dataset_dir("sf0.01")


@pytest.fixture(scope="module")
def strange_cooks(tmp_path_factory):
    """Edge-case cooks: constant, pure noise, minimum length, too short, or with a 1970 timestamp."""
    rng = random.Random(0)
    curves = [
        [150.0] * 30,
        *([rng.uniform(32, 300) for _ in range(n)] for n in (60, 15, 14, 40)),
    ]
    rows = [
        (cook_id * 100 + i, None, cook_id, CUTOFF + timedelta(minutes=i * i), value)
        for cook_id, curve in enumerate(curves)
        for i, value in enumerate(curve)
    ]
    rows.append((999, None, 4, datetime(1970, 1, 1), 70.0))
    return datasets.write_tables(tmp_path_factory.mktemp("cooks"), readings=rows)


@pytest.fixture(scope="module")
def invented(tmp_path_factory):
    """A week of rule-based synthetic cooks and attempts, with bad values, nulls and duplicates."""
    rng = random.Random(0)
    readings, attempts = [], []
    for cook_id in range(45):
        start = CUTOFF + timedelta(hours=3 * (cook_id - 32), minutes=-30)
        heating_rate = rng.uniform(1, 2.5)
        plateau = rng.uniform(150, 170)
        for minute in range(int(220 / heating_rate)):
            ramp = 50 + heating_rate * minute
            value = max(min(ramp, plateau), plateau + (ramp - plateau - 50) / 2)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                measured = rng.choice(
                    [round(value, 1)] * 40 + [None, math.nan, -40.0, 999.9]
                )
                taken_at = start + timedelta(minutes=minute, seconds=rng.randrange(60))
                readings.append((len(readings), None, cook_id, taken_at, measured))
    names = ["Fox", "Straße", "雲", ""]
    actions = ["Dig", "Maß", "Swim", "Nap"]
    for i in range(1500):
        name_idx = rng.randrange(4)
        action_idx = rng.randrange(4)
        spelling = rng.choice(
            [names[name_idx] or None, f" {names[name_idx].upper()}"] * 9 + [f"new {i}"]
        )
        is_valid = rng.choice([name_idx == action_idx] * 30 + [None, True, False])
        arrived_at = CUTOFF + timedelta(minutes=i - 1000)
        choice_fields = None, spelling, actions[action_idx], is_valid
        attempts.append(
            (i, arrived_at, 1, basics.EVENT_TYPE, *choice_fields, None, None, None, i)
        )
    data_dir = tmp_path_factory.mktemp("invented")
    return datasets.write_tables(
        data_dir, readings=readings, attempts=attempts + attempts[::7]
    )


@pytest.fixture(params=["stored", "invented"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_cook_curves(data_dir):
    """Return each cook's mean temperature per minute, in time order."""
    valid_readings = [
        row
        for row in basics.readings(datasets.load(data_dir))
        if row.cook_id is not None and 32 <= row.temperature <= 300
    ]
    curves = {}
    for cook_id, rows in basics.group_by(
        valid_readings, lambda row: row.cook_id
    ).items():
        by_minute = basics.group_by(
            rows, lambda row: row.taken_at.replace(second=0, microsecond=0)
        )
        curves[cook_id] = {
            ts: fmean(row.temperature for row in by_minute[ts])
            for ts in sorted(by_minute)
        }
    return curves


def make_split_error_fn(curve):
    x = np.array([(ts - min(curve)) / timedelta(minutes=1) for ts in curve])
    y = np.array(list(curve.values()))

    @functools.cache
    def segment_sse(start, stop):
        dx, dy = (values[start:stop] - values[start:stop].mean() for values in (x, y))
        return float(((dy - dx * (dx @ dy) / (dx @ dx)) ** 2).sum())

    return lambda i, j: segment_sse(0, i) + segment_sse(i, j) + segment_sse(j, len(x))


@pytest.mark.parametrize("source", ["sf0.001", "strange_cooks", "awkward_data"])
def test_phase_segmentation_is_near_optimal(spark, request, source):
    data_dir = (
        datasets.get_dataset_dir(source)
        if "." in source
        else request.getfixturevalue(source)
    )
    curves = {
        cook_id: curve
        for cook_id, curve in load_cook_curves(data_dir).items()
        if len(curve) >= 15
    }
    result = collect_rows(models.segment_cook_phases(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (k, len(v)) for k, v in curves.items()
    )
    for cook_id, n, plateau_at, finish_at, reported_error in result:
        split_error = make_split_error_fn(curves[cook_id])
        splits = [(i, j) for i in range(5, n - 9) for j in range(i + 5, n - 4)]
        chosen_split = tuple(
            list(curves[cook_id]).index(ts) for ts in (plateau_at, finish_at)
        )
        assert chosen_split in splits
        assert reported_error == pytest.approx(
            split_error(*chosen_split), rel=1e-6, abs=1e-6
        )
        assert (
            reported_error
            <= 1.01 * min(split_error(*split) for split in splits) + 0.002
        )


@pytest.mark.parametrize("source", ["sf0.1", "invented"])
def test_cooks_are_assigned_to_nearest_centroid(spark, invented, source):
    data_dir = invented if source == "invented" else datasets.get_dataset_dir(source)
    curves = {
        cook_id: curve
        for cook_id, curve in load_cook_curves(data_dir).items()
        if len(curve) >= 15
    }
    cook_ids, *features, cluster_ids = zip(
        *sorted(collect_rows(models.cluster_cooks(spark, data_dir)))
    )
    assert list(cook_ids) == sorted(curves)
    profiles = [
        ((max(c) - min(c)) / timedelta(minutes=1), fmean(c.values()), max(c.values()))
        for c in map(curves.get, cook_ids)
    ]
    points, cluster_ids = np.transpose(features), np.array(cluster_ids)
    assert points == pytest.approx(np.array(profiles), rel=1e-12)
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    points /= points.std(axis=0)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == cluster_ids).mean() >= 0.99


def test_clusters_do_not_depend_on_partitioning(spark, stored):
    shuffled_df = read_table(spark, stored, "readings").repartition(7)
    profiles_df = build_cook_profiles(aggregate_by_minute(shuffled_df)).repartition(3)
    result_df = assign_kmeans_clusters(
        profiles_df, "cook_id", profiles_df.columns[1:], 4
    )
    assert_rows(result_df, collect_rows(models.cluster_cooks(spark, stored)))


@pytest.mark.parametrize(
    ("values", "numbers"),
    [
        ([7, 7, 7], [0, 0, 0]),
        ([9, 1, 9, 2], [0, 1, 0, 2]),
        ([5, 5, 5, 1, 2, 900], [0, 0, 0, 1, 2, 3]),
    ],
)
def test_cluster_count_does_not_exceed_distinct_rows(spark, values, numbers):
    df = create_df(spark, enumerate(values), "id int, x int").withColumn("y", lit(0.1))
    assert_rows(
        assign_kmeans_clusters(df, "id", ["x", "y"], 4).select("id", "cluster_no"),
        enumerate(numbers),
    )


def test_forecast_beats_persistence_baseline(spark, folder):
    result_df = models.forecast_temperature(spark, folder)
    expected = [
        (cook_id, ts, value, curve.get(ts + timedelta(minutes=20)))
        for cook_id, curve in sorted(load_cook_curves(folder).items())
        for ts, value in curve.items()
        if min(curve) >= CUTOFF
    ]
    rows = sorted(collect_rows(result_df))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert [row[2:4] for row in rows] == [pytest.approx(row[2:]) for row in expected]
    assert all(math.isfinite(row[4]) for row in rows)
    current, actual, forecast = np.transpose(
        [row[2:] for row in rows if row[3] is not None]
    )
    assert np.abs(forecast - actual).mean() <= 0.25 * np.abs(current - actual).mean()


def test_forecast_does_not_leak_future_data(spark, stored):
    points_df = aggregate_by_minute(read_table(spark, stored, "readings"))
    full_forecast_df = forecast_temperature(points_df, CUTOFF.date()).drop("actual")
    cook_id = (
        full_forecast_df.groupBy("cook_id")
        .count()
        .orderBy(desc("count"))
        .first()
        .cook_id
    )
    start = points_df.filter(col("cook_id") == cook_id).agg(F.min("minute")).first()[0]
    truncated_df = points_df.filter(
        (col("cook_id") != cook_id) | (col("minute") < start + 60)
    )
    truncated_forecast_df = forecast_temperature(truncated_df, CUTOFF.date()).filter(
        col("cook_id") == cook_id
    )
    before = {row[:2]: row[-1] for row in collect_rows(full_forecast_df)}
    after = {row[:2]: row[-1] for row in collect_rows(truncated_forecast_df)}
    assert len(after) > 30
    assert after == pytest.approx({key: before[key] for key in after})


def test_forecast_falls_back_to_persistence_without_training_data(spark, strange_cooks):
    rows = collect_rows(
        models.forecast_temperature(spark, strange_cooks, date(1960, 1, 1))
    )
    assert rows and all(row[2] == row[4] for row in rows)


def test_success_predictions_beat_base_rate(spark, folder):
    attempts = {row.attempt_id: row for row in basics.attempts(datasets.load(folder))}
    train_labels = [r.is_valid for r in attempts.values() if r.arrived_at < CUTOFF]
    base_rate = fmean(label for label in train_labels if label is not None)
    result_df = models.predict_attempt_success(spark, folder)
    holdout_rows = [
        (r.attempt_id, r.is_valid) for r in attempts.values() if r.arrived_at >= CUTOFF
    ]
    assert_rows(result_df.drop("p_success"), holdout_rows)

    rows = collect_rows(result_df)
    assert all(0 < p < 1 for *_, p in rows)
    labeled = [(label, p) for _, label, p in rows if label is not None]
    log_loss = fmean(-math.log(p if label else 1 - p) for label, p in labeled)
    assert log_loss <= 0.6 * fmean(
        -math.log(base_rate if label else 1 - base_rate) for label, _ in labeled
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_data, tmp_path):
    flipped_attempts = [
        (
            row
            if row.arrived_at < CUTOFF
            else row._replace(message="other", is_valid=not row.is_valid)
        )
        for row in datasets.load(awkward_data).attempts
    ]
    before_df, after_df = (
        models.predict_attempt_success(spark, data_dir).drop("is_valid")
        for data_dir in (
            awkward_data,
            datasets.write_tables(tmp_path, attempts=flipped_attempts),
        )
    )
    assert_rows(after_df, collect_rows(before_df))


def test_success_probability_defaults_to_half_without_training_data(
    spark, awkward_data
):
    result_df = models.predict_attempt_success(spark, awkward_data, date(2000, 1, 1))
    assert {row[2] for row in collect_rows(result_df)} == {0.5}
