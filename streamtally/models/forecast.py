"""Forecast the temperature of an in-progress cook from historical cooks.

The trend depends on the cook's state: a rise at 100 degrees continues, while one at 150 is about to
stall. Points are therefore grouped into *regimes* by temperature band and by whether the curve is
flat. Each regime gets its own linear model, regularized towards the global model. Training is a
single aggregation that sums the normal equations for each of the few dozen regimes.
"""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    first,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    try_element_at,
)

from streamtally.functions.times import MICROS_PER_MINUTE, from_micros
from streamtally.session import checkpoint

HORIZON_MINUTES = 20
BAND_DEGREES = 10
# Lookback lengths, in points, for the short- and long-term slopes.
RECENT_POINTS, LONGER_POINTS = 3, 15
# A curve is flat while its short-term slope is below this fraction of its average slope so far.
FLAT_SHARE = 0.3
# Regularization strength for shrinking each regime's weights towards the global weights.
RIDGE_PENALTY = 30.0

_N_FEATURES = 6


def forecast_temperature(
    points_df: DataFrame, train_before: datetime.date, horizon: int = HORIZON_MINUTES
) -> DataFrame:
    """Train on cooks that started before ``train_before`` and forecast every point of the rest.

    ``forecast`` uses no data after the point's own minute. ``actual`` is the temperature observed
    ``horizon`` minutes later, if any. With no training data, the forecast is the current temperature.
    """
    features_df = checkpoint(_build_features(points_df, horizon))
    is_training = (
        from_micros(col("first_minute") * MICROS_PER_MINUTE).cast("date") < train_before
    )
    weights = _fit_regime_models(
        features_df.filter(is_training & col("actual").isNotNull())
    )
    predicted_delta = sum(
        col("weights")[i] * col("features")[i] for i in range(_N_FEATURES)
    )
    return (
        features_df.filter(~is_training)
        .withColumn("weights", weights)
        .select(
            "cook_id",
            from_micros(col("minute") * MICROS_PER_MINUTE).alias("minute_start"),
            "temperature",
            "actual",
            (col("temperature") + predicted_delta).alias("forecast"),
        )
    )


def _build_features(points_df: DataFrame, horizon: int) -> DataFrame:
    """Add backward-looking ``features`` and ``regime``, and the future temperature as ``actual``."""
    cook_window = Window.partitionBy("cook_id").orderBy("minute")
    running_window = cook_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    temperature = col("temperature")
    peak = F.max("temperature").over(running_window)

    def compute_slope(end_value: Column, window: WindowSpec) -> Column:
        elapsed_minutes = greatest(col("minute") - first("minute").over(window), lit(1))
        return (
            (end_value - first("temperature").over(window)) * horizon / elapsed_minutes
        )

    # The running peak ignores dips from an opened lid, and clamping limits the rebound after one.
    avg_slope = compute_slope(peak, running_window)
    short_slope, long_slope = (
        least(
            greatest(
                compute_slope(temperature, cook_window.rowsBetween(-n, 0)), lit(0.0)
            ),
            2 * avg_slope,
        )
        for n in (RECENT_POINTS, LONGER_POINTS)
    )
    features = [
        lit(BAND_DEGREES),
        avg_slope,
        short_slope,
        long_slope,
        peak - temperature,
        peak % BAND_DEGREES,
    ]
    return points_df.withColumns(
        {
            "features": array(*features),
            "regime": floor(peak / BAND_DEGREES) * 2
            + (short_slope < FLAT_SHARE * avg_slope).cast("int"),
            "first_minute": first("minute").over(running_window),
            "actual": F.max("temperature").over(
                cook_window.rangeBetween(horizon, horizon)
            ),
        }
    )


def _fit_regime_models(train_df: DataFrame) -> Column:
    """Fit a ridge regression per regime and return a column that looks up weights by ``regime``."""
    features = [col("features")[i] for i in range(_N_FEATURES)]
    target = col("actual") - col("temperature")
    product_sums = array(
        *(F.sum(left * right) for left in features for right in [*features, target])
    )
    normal_equations = {
        regime: np.reshape(sums, (_N_FEATURES, -1))
        for regime, sums in sorted(
            train_df.groupBy("regime").agg(product_sums).collect()
        )
    }
    if not normal_equations:
        return lit([0.0] * _N_FEATURES)

    global_weights = _solve_ridge(sum(normal_equations.values()), np.zeros(_N_FEATURES))
    weights_by_regime = map_from_arrays(
        lit(list(normal_equations)).cast("array<bigint>"),
        array(
            *(
                lit(_solve_ridge(sums, global_weights))
                for sums in normal_equations.values()
            )
        ),
    )
    return coalesce(try_element_at(weights_by_regime, "regime"), lit(global_weights))


def _solve_ridge(sums: np.ndarray, prior: np.ndarray) -> np.ndarray:
    penalty = RIDGE_PENALTY * np.eye(_N_FEATURES)
    return np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1] + penalty @ prior)
