"""Serialize, parse, validate and summarize temperature readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, percentile_approx, timestamp_add

from streamtally.functions.columns import ColumnOrName
from streamtally.functions.json_text import json_object
from streamtally.functions.numeric import is_finite
from streamtally.functions.times import iso_micros
from streamtally.operators.messages import field, parse_json, reject, require_fields

# Required fields of a reading, in both files and messages.
READING_FIELDS = ("timestamp", "temperature")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def playback_time(seq: ColumnOrName) -> Column:
    """Return a reading's send time, replaying one per second from the file's ``modified_at``."""
    return timestamp_add("SECOND", seq, "modified_at")


def encode_reading_json(sent_at: ColumnOrName) -> Column:
    """Serialize ``temperature`` as a JSON message with ``sent_at`` as its timestamp."""
    return json_object(iso_micros(sent_at).alias("timestamp"), "temperature")


def parse_readings(messages: DataFrame) -> DataFrame:
    """Extract ``reading_ts`` (as a raw string) and ``temperature`` from JSON messages.

    Both fields are required. Messages whose temperature is not a finite JSON number are rejected
    as ``bad_temperature`` so that they cannot corrupt window aggregates.
    """
    readings = require_fields(parse_json(messages), READING_FIELDS).withColumns(
        {
            "reading_ts": field("timestamp").text(),
            "temperature": field("temperature").number(),
        }
    )
    return reject(readings, col("temperature").isNull(), "bad_temperature")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the stored readings that have a timestamp and a finite temperature."""
    return readings.filter(col("taken_at").isNotNull() & is_finite("temperature"))


def temperature_quantiles(readings: DataFrame, key: str) -> DataFrame:
    """Compute the count and approximate p10, p50 and p90 of finite temperatures per key."""
    quantiles = percentile_approx("temperature", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        readings.filter(is_finite("temperature"))
        .groupBy(key)
        .agg(
            count("*").alias("n_readings"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )
