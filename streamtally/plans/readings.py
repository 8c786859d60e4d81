"""Window aggregations, stall detection and summaries over the stored thermometer readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import stalls
from streamtally.operators.curves import validate_cook_readings, resample_by_minute
from streamtally.operators.messages import filter_accepted, select_rejected
from streamtally.operators.readings import temperature_quantiles
from streamtally.operators.smoothing import with_exponential_moving_average
from streamtally.operators.stalls import DEFAULT_RULE, StallRule
from streamtally.operators.time_windows import detect_stalls_by_time
from streamtally.plans.common import load_readings
from streamtally.session import scratch_path, stage
from streamtally.sources.files import write_cook_files
from streamtally.sources.tables import read_table

SWEPT_SIZES = (3, 5, 10, 20)
SWEPT_THRESHOLDS = (0.2, 0.5, 2.0)

_SMOKER, _ARRIVAL = ["smoker_id"], ["reading_id"]
_IN_DEGREES = {
    "lowest": "min_temperature",
    "highest": "max_temperature",
    "spread": "temp_range",
}
_READING_IDS = {"first_id": "first_reading_id", "last_id": "last_reading_id"}


def rolling_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling count, min, max and range of each thermometer's last five readings."""
    readings = load_readings(spark, data_dir).select(
        "reading_id", "smoker_id", "temperature"
    )
    ranges = stalls.rolling_range(
        readings, _SMOKER, _ARRIVAL, "temperature", DEFAULT_RULE.size
    )
    return ranges.drop("temperature").withColumnsRenamed(_IN_DEGREES)


def detect_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stall alerts for each thermometer's stored readings."""
    return stalls.detect_stalls(
        load_readings(spark, data_dir).drop("cook_id"), _SMOKER, _ARRIVAL
    )


def detect_stalls_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stall alerts for all cooks concatenated into a single unkeyed series."""
    order_cols = ["cook_id", "reading_id"]
    alerts = stalls.locate_stalls(
        load_readings(spark, data_dir), [], order_cols, "reading_id"
    )
    return alerts.select(
        "seq", "reading_id", "first_id", "temperature"
    ).withColumnsRenamed(_READING_IDS)


def stall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive stall alerts into episodes."""
    readings = load_readings(spark, data_dir)
    episodes = stalls.stall_episodes(readings, _SMOKER, "reading_id", "taken_at")
    return episodes.withColumnsRenamed(_READING_IDS | _IN_DEGREES)


def stall_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stall alerts for each combination of window size and threshold."""
    rules = [
        StallRule(size, threshold)
        for size in SWEPT_SIZES
        for threshold in SWEPT_THRESHOLDS
    ]
    return stalls.evaluate_stall_rules(
        load_readings(spark, data_dir), _SMOKER, _ARRIVAL, rules
    )


def stalls_by_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalls over a 10-minute event-time window, robust to late or high-frequency data."""
    readings = load_readings(spark, data_dir)
    alerts = detect_stalls_by_time(
        readings, _SMOKER, "reading_id", "taken_at", "temperature"
    )
    return alerts.withColumnsRenamed(_IN_DEGREES).select(
        "reading_id", "smoker_id", "taken_at", "n_readings", "temp_range"
    )


def cook_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cook's duration, peak temperature, and first stall time and temperature."""
    readings = load_readings(spark, data_dir).dropna(subset="cook_id")
    return stalls.summarize_series(readings, ["cook_id"], "reading_id", "taken_at")


def smooth_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each thermometer's series with an exponential moving average to show the trend."""
    readings = load_readings(spark, data_dir).select(
        "reading_id", "smoker_id", "temperature"
    )
    return with_exponential_moving_average(readings, _SMOKER, _ARRIVAL, "temperature")


def resample_cook_curves(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Resample each cook's valid readings to one-minute intervals and export them for replay.

    CSV files are written to ``files`` and rejected readings to ``quarantine``, both new paths.
    """
    readings = read_table(spark, data_dir, "readings")
    validated = validate_cook_readings(readings)
    stage(select_rejected(validated, readings.columns), "unusable-readings", quarantine)
    curves = stage(resample_by_minute(filter_accepted(validated)), "curves")
    write_cook_files(curves, files or scratch_path(spark, "cook-files"))
    return curves


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, median and high temperature quantiles for each thermometer."""
    return temperature_quantiles(read_table(spark, data_dir, "readings"), "smoker_id")
