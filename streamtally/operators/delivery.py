"""Message delivery metrics: sequence gaps, late arrivals, lag, invalid payloads and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    when,
)

from streamtally.functions.columns import sha256_digest
from streamtally.functions.numeric import floor_div, sum_or_zero
from streamtally.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MILLISECOND,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
)
from streamtally.operators.messages import decode_text, reject_blank
from streamtally.operators.series import RunningAggregate, Series
from streamtally.session import stage

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def find_sequence_gaps(events: DataFrame, key: str, seq_col: str) -> DataFrame:
    """Find the ranges of missing sequence numbers between 0 and each key's maximum ``seq_col``."""
    valid_events = events.filter(col(key).isNotNull() & (col(seq_col) >= 0)).select(
        key, seq_col
    )
    previous = coalesce("_previous", lit(-1))
    return (
        _build_series_allowing_duplicates(valid_events, key, seq_col)
        .with_running({"_previous": RunningAggregate.max(seq_col, exclusive=True)})
        .to_frame()
        .filter(col(seq_col) - 1 > previous)
        .select(
            key,
            (previous + 1).alias("first_missing"),
            (col(seq_col) - 1).alias("last_missing"),
            (col(seq_col) - 1 - previous).alias("n_missing"),
        )
    )


def find_late_arrivals(
    events: DataFrame, key: str, arrival_id: str, time_col: str
) -> DataFrame:
    """Find events that arrived out of order within their key, with lateness in whole seconds."""
    valid_events = events.select(arrival_id, key, time_col).filter(
        col(key).isNotNull() & col(time_col).isNotNull()
    )
    max_time_col = f"newest_{time_col}"
    return (
        _build_series_allowing_duplicates(valid_events, key, arrival_id)
        .with_running({max_time_col: RunningAggregate.max(time_col)})
        .to_frame()
        .filter(col(time_col) < col(max_time_col))
        .distinct()
        .withColumn(
            "behind_seconds",
            floor_div(micros_between(time_col, max_time_col), MICROS_PER_SECOND),
        )
    )


def hourly_lag(events: DataFrame, sent_col: str, arrived_col: str) -> DataFrame:
    """Compute the approximate median and p99 lag and the exact maximum lag per arrival hour."""
    lags = events.filter(col(sent_col).isNotNull()).select(
        floor_time(arrived_col, MICROS_PER_HOUR).alias("hour_start"),
        floor_div(micros_between(sent_col, arrived_col), MICROS_PER_MILLISECOND).alias(
            "lag_ms"
        ),
    )
    quantiles = percentile_approx("lag_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("hour_start").agg(
        count("*").alias("messages"),
        quantiles[0].alias("p50_lag_ms"),
        quantiles[1].alias("p99_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def topic_health(messages: DataFrame) -> DataFrame:
    """Summarize volume, invalid payloads by reason, and duplicates per ``topic`` and arrival day.

    A valid payload is a duplicate if the same bytes appeared earlier in the topic. Payloads are
    compared by digest, so the raw bytes are never shuffled.
    """
    reason = col("reason")
    day = col("arrived_at").cast("date")
    validated = reject_blank(decode_text(messages)).withColumns(
        {"day": day, "digest": when(reason.isNull(), sha256_digest("payload"))}
    )
    metrics = {
        "messages": count("*"),
        "total_bytes": F.sum(octet_length("payload")),
        "null_payloads": count_if(reason == "null_payload"),
        "invalid_utf8": count_if(reason == "invalid_utf8"),
        "blank_payloads": count_if(reason == "blank"),
        "sound": count_if(reason.isNull()),
    }
    # A single scan produces both the daily metrics and one row per distinct valid payload.
    grouping_sets = [["topic", "day"], ["topic", "digest"]]
    aggregated = validated.groupingSets(grouping_sets, "topic", "day", "digest").agg(
        (grouping("day") == 0).alias("is_day"),
        min_by(day, "msg_offset").alias("arrival_day"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    daily = aggregated.groupBy("topic", "arrival_day").agg(
        *(sum_or_zero(when(col("is_day"), col(name))).alias(name) for name in metrics),
        count("digest").alias("originals"),
    )
    n_duplicates = col("sound") - col("originals")
    return daily.withColumn("repeats", n_duplicates).drop("sound", "originals")


def _build_series_allowing_duplicates(df: DataFrame, key: str, order: str) -> Series:
    """Build a series, deduplicating only if duplicates would skew a slice.

    Duplicates do not affect a running maximum, so they are otherwise safe to keep.
    """
    series = Series.of(df, [key], [order])
    return (
        Series.of(stage(df.distinct()), [key], [order])
        if series.has_long_tie
        else series
    )
