"""Plans that decode, validate and project messages from the recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, octet_length, when

from streamtally.functions.text import parse_bool_token
from streamtally.functions.times import iso_micros, iso_seconds, parse_iso_time
from streamtally.operators.attempts import (
    ATTEMPT_EVENT,
    ATTEMPT_FIELDS,
    CSV,
    JSON,
    audit_flags,
    parse_json_attempts,
)
from streamtally.operators.counts import count_by_key, with_counting_key
from streamtally.operators.messages import (
    filter_accepted,
    field,
    parse_csv,
    parse_json,
    reject_blank,
    select_rejected,
    require_event,
    require_fields,
    drop_raw_payloads,
)
from streamtally.operators.readings import READING_FIELDS, parse_readings
from streamtally.plans.common import load_messages
from streamtally.session import stage
from streamtally.sources.topics import RecordedTopic


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each post payload as strict UTF-8 and flag whether decoding succeeded."""
    messages = RecordedTopic(spark, data_dir, "post_topic").read()
    return messages.select(
        "msg_offset",
        when(col("payload").isNotNull(), col("text").isNotNull()).alias("is_utf8"),
        col("text").alias("decoded"),
        octet_length("payload").cast("long").alias("n_bytes"),
        length("text").cast("long").alias("n_chars"),
    )


def decode_json(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write the JSON attempts to a typed table, dropping malformed messages."""
    attempts = filter_accepted(
        parse_json_attempts(load_messages(spark, data_dir, "attempt_json_topic"))
    )
    return stage(
        attempts.select("msg_offset", *ATTEMPT_FIELDS), "landed-attempts", table
    )


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank messages of the CSV topic without trimming them."""
    messages = reject_blank(load_messages(spark, data_dir, "attempt_csv_topic"))
    return filter_accepted(messages).select("msg_offset", "text")


def decode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV attempts into nine string columns."""
    return parse_csv(drop_blank(spark, data_dir), ATTEMPT_FIELDS).drop("text")


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the JSON topic to attempts, dropping heartbeats and other event types."""
    messages = parse_json(load_messages(spark, data_dir, "attempt_json_topic"))
    return filter_accepted(require_event(messages, ATTEMPT_EVENT)).select(
        "msg_offset", "text"
    )


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON field types of thermometer messages that have both required fields."""
    messages = parse_json(load_messages(spark, data_dir, "reading_topic"))
    return filter_accepted(require_fields(messages, READING_FIELDS)).select(
        "msg_offset",
        *(field(name).json_type().alias(f"{name}_type") for name in READING_FIELDS),
    )


def post_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's author grouping key and whether the default was used."""
    posts = filter_accepted(
        with_counting_key(load_messages(spark, data_dir, "post_topic"), "author")
    )
    return posts.select(
        "msg_offset", "author", field("author").value.isNull().alias("is_default")
    )


def rejected_records(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return thermometer messages the stall consumer cannot use, with the rejection reason.

    A single pass writes valid messages to the ``accepted`` partition and the rest to ``quarantine``.
    """
    messages = parse_readings(
        load_messages(spark, data_dir, "reading_topic", "smoker_id bigint")
    )
    destination = when(col("reason").isNull(), "accepted").otherwise("quarantine")
    message_columns = ["msg_offset", "smoker_id", "payload"]
    routed = drop_raw_payloads(messages).select(
        *message_columns,
        "reason",
        "reading_ts",
        "temperature",
        destination.alias("destination"),
    )
    staged = stage(routed, "checked-readings", table, partition_by="destination")
    return select_rejected(
        staged.filter(col("destination") == "quarantine"), message_columns
    )


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON attempt timestamps to UTC and render them in both ISO formats producers use."""
    messages = filter_accepted(
        parse_json(load_messages(spark, data_dir, "attempt_json_topic"))
    )
    event_times = messages.select(
        "msg_offset", parse_iso_time(field("ts").string()).alias("event_time")
    )
    return event_times.withColumns(
        {
            "iso_seconds": iso_seconds("event_time"),
            "iso_micros": iso_micros("event_time"),
        }
    )


def project_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project JSON and CSV attempts to a common schema: label, success flag and timestamp text."""
    json_outcomes, csv_outcomes = (
        filter_accepted(
            wire.read_outcomes(load_messages(spark, data_dir, topic))
        ).select(
            lit(wire.name).alias("source"), "msg_offset", "label", "is_valid", "ts_text"
        )
        for wire, topic in [(JSON, "attempt_json_topic"), (CSV, "attempt_csv_topic")]
    )
    return json_outcomes.union(csv_outcomes)


def csv_flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct CSV success flag with its count and parsed boolean value."""
    flags = decode_csv(spark, data_dir).select(col("is_valid").alias("flag"))
    return count_by_key(flags, "flag").withColumn("succeeds", parse_bool_token("flag"))


def json_flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and coerced boolean value of each JSON message's success flag."""
    messages = parse_json(load_messages(spark, data_dir, "attempt_json_topic"))
    flag = field("is_valid")
    return filter_accepted(messages).select(
        "msg_offset",
        flag.json_type().alias("json_type"),
        flag.truthy().alias("succeeds"),
    )


def flag_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the JSON and CSV consumers would coerce the same success flag differently."""
    return audit_flags(load_messages(spark, data_dir, "attempt_json_topic"))
