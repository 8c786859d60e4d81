"""Downsample each cook's temperature curve to one point per minute, the input to all cook models.

Averaging per minute bounds a curve's size by the cook's duration, regardless of the thermometer's
sampling rate. A cook is only processed as a whole after this aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from streamtally.functions.numeric import floor_div
from streamtally.functions.times import MICROS_PER_MINUTE, to_micros

# Readings outside this range (degrees Fahrenheit) are probe faults.
VALID_TEMPERATURE_RANGE = (32, 300)
# Curves with fewer points are too short to model.
MIN_POINTS = 15


def deterministic_mean(temperature_col: str) -> Column:
    """Compute a mean that is bit-for-bit identical for any row order.

    The high- and low-order bits of each value are summed separately, which leaves each sum enough
    precision to stay exact over a hundred million valid temperatures.
    """
    high_part = col(temperature_col).cast("float").cast("double")
    return (F.sum(high_part) + F.sum(col(temperature_col) - high_part)) / count(
        temperature_col
    )


def aggregate_by_minute(readings_df: DataFrame) -> DataFrame:
    """Average the valid ``temperature`` readings per ``cook_id`` and epoch ``minute``."""
    return (
        readings_df.filter(col("cook_id").isNotNull() & col("taken_at").isNotNull())
        .filter(col("temperature").between(*VALID_TEMPERATURE_RANGE))
        .groupBy(
            "cook_id",
            floor_div(to_micros("taken_at"), MICROS_PER_MINUTE).alias("minute"),
        )
        .agg(deterministic_mean("temperature").alias("temperature"))
    )


def build_cook_profiles(points_df: DataFrame) -> DataFrame:
    """Compute the duration and the mean and peak temperature of each cook with enough points."""
    return (
        points_df.groupBy("cook_id")
        .agg(
            count("*").alias("n_points"),
            (F.max("minute") - F.min("minute")).alias("minutes"),
            deterministic_mean("temperature").alias("mean_temperature"),
            F.max("temperature").alias("peak_temperature"),
        )
        .filter(col("n_points") >= MIN_POINTS)
        .drop("n_points")
    )
