"""Delivery checks and cleanup: duplicates, gaps, ordering, lag and log redaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from streamtally.functions.text import redact_local_details
from streamtally.operators import delivery, sequences
from streamtally.operators.attempts import event_dedup_keys
from streamtally.operators.dedup import keep_first
from streamtally.session import stage
from streamtally.sources.tables import read_table
from streamtally.sources.topics import MESSAGE_COLUMNS

TOPICS = ("post_topic", "reading_topic", "attempt_json_topic", "attempt_csv_topic")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first arrival and counting the stored copies."""
    attempts = read_table(spark, data_dir, "attempts").select(
        "attempt_id",
        "run_id",
        "event_id",
        "chosen_evolution",
        "chosen_action",
        "is_valid",
        "ts",
    )
    return keep_first(attempts, event_dedup_keys(), "attempt_id", copies=count("*"))


def assign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive 0-based event IDs to all choices in time order."""
    choices = read_table(spark, data_dir, "attempt_choices").select(
        "choice_id", "chosen_at"
    )
    return sequences.assign_sequence(choices, ["chosen_at", "choice_id"], "event_id")


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by finding gaps in each producer run's event IDs."""
    return delivery.find_sequence_gaps(
        read_table(spark, data_dir, "attempts"), "run_id", "event_id"
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts that arrived after a newer attempt from the same run."""
    attempts = read_table(spark, data_dir, "attempts")
    return delivery.find_late_arrivals(attempts, "run_id", "attempt_id", "ts")


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempt delivery lag per hour as a measure of achievable report freshness."""
    return delivery.hourly_lag(
        read_table(spark, data_dir, "attempts"), "ts", "arrived_at"
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and malformed and duplicate payload counts for all four topics."""
    topic_dfs = (
        read_table(spark, data_dir, topic).select(
            lit(topic).alias("topic"), *MESSAGE_COLUMNS
        )
        for topic in TOPICS
    )
    return delivery.topic_health(reduce(DataFrame.union, topic_dfs))


def redact_text(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write a copy of the process logs with user names and local paths redacted."""
    redacted = redact_local_details("message", "user_name", "home_dir", "work_dir")
    logs = read_table(spark, data_dir, "process_logs")
    redacted_logs = logs.select("log_id", "log_level", redacted.alias("redacted"))
    return stage(redacted_logs, "redacted-logs", table)
