"""Plans that fit models to the stored attempts and readings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streamtally.models import forecast
from streamtally.models.clusters import assign_kmeans_clusters
from streamtally.models.cooks import build_cook_profiles, aggregate_by_minute
from streamtally.models.phases import segment_phases
from streamtally.models.success import estimate_adjusted_rates, predict_success
from streamtally.plans.common import load_outcomes
from streamtally.sources.tables import read_table

TRAIN_BEFORE = datetime.date(2025, 3, 8)
COOK_KINDS = 4


def adjusted_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate success rates by evolution and by author, each adjusted for the other factor."""
    return estimate_adjusted_rates(load_outcomes(spark, data_dir), ("label", "author"))


def predict_attempt_success(
    spark: SparkSession, data_dir: str, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Train on outcomes before the cutoff and predict each later attempt's success probability."""
    feature_cols = ["chosen_evolution", "chosen_action"]
    is_train = col("arrived_at") < lit(train_before).cast("timestamp_ntz")
    train_df, test_df = (
        load_outcomes(spark, data_dir)
        .filter(condition)
        .select("attempt_id", "is_valid", *feature_cols)
        for condition in (is_train, ~is_train)
    )
    return predict_success(train_df.distinct(), test_df.distinct(), feature_cols).drop(
        *feature_cols
    )


def segment_cook_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start of each cook's plateau and finish phases."""
    return segment_phases(_load_minute_points(spark, data_dir))


def cluster_cooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cooks to four k-means clusters by duration and temperature."""
    feature_cols = ["minutes", "mean_temperature", "peak_temperature"]
    return assign_kmeans_clusters(
        build_cook_profiles(_load_minute_points(spark, data_dir)),
        "cook_id",
        feature_cols,
        COOK_KINDS,
    )


def forecast_temperature(
    spark: SparkSession, data_dir: str, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast the temperature 20 minutes ahead for each minute of the held-out cooks."""
    return forecast.forecast_temperature(
        _load_minute_points(spark, data_dir), train_before
    )


def _load_minute_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_by_minute(read_table(spark, data_dir, "readings"))
