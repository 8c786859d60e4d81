"""Resample irregular readings into time series with one value per minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from streamtally.functions.times import MICROS_PER_MINUTE, from_micros, to_micros

# Plausible range for food in a smoker, in degrees Fahrenheit. Other values indicate a probe fault.
VALID_TEMPERATURE_RANGE = (32, 300)
MAX_INTERPOLATION_GAP_MINUTES = 30


def validate_cook_readings(
    readings: DataFrame, valid_range: tuple[float, float] = VALID_TEMPERATURE_RANGE
) -> DataFrame:
    """Add a rejection ``reason`` to each cook reading, or null if the reading is valid."""
    reason = (
        when(isnull("cook_id"), "missing_cook")
        .when(isnull("taken_at"), "missing_time")
        .when(isnull("temperature"), "missing_temperature")
        .when(~col("temperature").between(*valid_range), "implausible_temperature")
    )
    return readings.withColumn("reason", reason)


def resample_by_minute(
    readings: DataFrame,
    key: str = "cook_id",
    max_gap_minutes: float = MAX_INTERPOLATION_GAP_MINUTES,
) -> DataFrame:
    """Resample each key's ``temperature`` at every minute boundary (``minute_at``) in its range.

    Ties on ``taken_at`` are broken by the lowest ``reading_id``. Boundaries without an exact
    reading are linearly ``interpolated`` from the adjacent readings, or omitted if those are more
    than ``max_gap_minutes`` apart. Values are never extrapolated.

    Interpolation needs only the first and last reading of each minute, so even high-frequency
    input is reduced to one row per key and minute before the shuffle.
    """
    micros = to_micros("taken_at")
    reading = struct(micros.alias("time"), "temperature")
    per_minute = readings.groupBy(
        key, (micros - pmod(micros, lit(MICROS_PER_MINUTE))).alias("minute")
    ).agg(
        min_by(reading, struct("taken_at", "reading_id")).alias("after"),
        max_by(reading, struct("taken_at", bitwise_not("reading_id"))).alias("last"),
    )
    window = Window.partitionBy(key).orderBy("minute")
    with_previous = per_minute.withColumns(
        {"before": lag("last").over(window), "previous": lag("minute").over(window)}
    )

    before = col("before")
    after = col("after")
    sample_time = col("at")
    gap, temp_delta = (after[name] - before[name] for name in ("time", "temperature"))
    minute_grid = sequence(
        col("previous") + MICROS_PER_MINUTE, "minute", lit(MICROS_PER_MINUTE)
    )
    sample_times = when(gap <= max_gap_minutes * MICROS_PER_MINUTE, minute_grid).when(
        after["time"] == col("minute"), array("minute")
    )
    is_measured = sample_time == after["time"]
    interpolated = before["temperature"] + temp_delta * (
        (sample_time - before["time"]) / gap
    )
    return with_previous.withColumn("at", explode(sample_times)).select(
        key,
        from_micros(sample_time).alias("minute_at"),
        when(is_measured, after["temperature"])
        .otherwise(interpolated)
        .alias("temperature"),
        (~is_measured).alias("interpolated"),
    )
