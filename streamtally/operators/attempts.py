"""Build, serialize and parse attempts. An attempt is a player's choice and its validation result.

The two wire formats are intentionally parsed differently. For JSON, other event types are rejected
and any truthy flag is a success, even the string ``"false"``. For CSV, every line is counted, even
a stray header, and only recognized true tokens are a success.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    struct,
    substr,
    when,
)

from streamtally.functions.columns import ColumnOrName, sha256_digest
from streamtally.functions.csv_text import format_csv_line
from streamtally.functions.json_text import json_object
from streamtally.functions.text import normalize_label, null_to_empty, parse_bool_token
from streamtally.functions.times import iso_seconds
from streamtally.operators.messages import (
    filter_accepted,
    field,
    parse_csv,
    parse_json,
    reject,
    reject_blank,
    require_event,
)
from streamtally.operators.rules import validate_actions
from streamtally.operators.series import RunningAggregate, Series

# The event type of an attempt, and its fields in serialization order.
ATTEMPT_EVENT = "evolution_attempt"
ATTEMPT_FIELDS = (
    "event",
    "species",
    "chosen_evolution",
    "chosen_action",
    "is_valid",
    "message",
    "author",
    "ts",
    "event_id",
)

# Phrases describing the creature in the message of a failed attempt.
IDLE_PHRASES = (
    "does nothing",
    "is bored",
    "is smelling a flower",
    "chases its tail",
    "tilts its head curiously",
)

# Prefix that marks a sent message in a producer's log.
SENT_PREFIX = "sent: "


def extract_stored_outcomes(attempts_df: DataFrame) -> DataFrame:
    """Filter stored rows to attempt events and add the ``label`` they are aggregated by."""
    return attempts_df.filter(col("event") == ATTEMPT_EVENT).withColumn(
        "label", normalize_label("chosen_evolution")
    )


def event_dedup_keys() -> list[Column]:
    """Return the grouping keys used to deduplicate redelivered events.

    An event is identified by ``run_id`` and ``event_id``. Rows missing either fall back to
    ``attempt_id``.
    """
    is_key_missing = col("run_id").isNull() | col("event_id").isNull()
    fallback_id = when(is_key_missing, col("attempt_id")).alias("lone_id")
    return [col("run_id"), col("event_id"), fallback_id]


def validate_choices(choices_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add each choice's validation result and a zero-based ``event_id`` in ``choice_id`` order.

    The choices are shuffled once into sorted range partitions, numbered in order by ``part``.
    """
    validated = Series.of(choices_df, [], ["choice_id"]).with_lookup(
        lambda df: validate_actions(df, rules_df)
    )
    numbered_df = validated.with_running(
        {"event_id": RunningAggregate.sum(lit(1))}
    ).to_frame("part")
    return numbered_df.withColumn("event_id", col("event_id") - 1)


def build_envelope_fields(
    time_col: ColumnOrName = "chosen_at", idle_phrases: Sequence[str] = IDLE_PHRASES
) -> dict[str, Column]:
    """Build the remaining ``ATTEMPT_FIELDS`` for a validated choice.

    The failure phrase is selected by hashing the event id, so retries send the same text.
    """
    species = null_to_empty("species")
    evolution = null_to_empty("chosen_evolution")
    phrase = lit(list(idle_phrases))[pmod(F.hash("event_id"), lit(len(idle_phrases)))]
    success_message = concat(
        lit("Your "), species, lit(" is evolving into "), evolution, lit("!")
    )
    failure_message = concat(species, lit(" "), phrase, lit("."))
    return {
        "event": lit(ATTEMPT_EVENT),
        "message": when(col("is_valid"), success_message).otherwise(failure_message),
        "author": concat(species, lit(" Engine")),
        "ts": iso_seconds(time_col),
    }


def attempt_as_json(**given: Column) -> Column:
    """Serialize an attempt as a JSON object. Fields in ``given`` override the row's columns."""
    return json_object(
        *(given.get(name, col(name)).alias(name) for name in ATTEMPT_FIELDS)
    )


def attempt_as_csv(**given: Column) -> Column:
    """Serialize an attempt as a CSV line, writing ``is_valid`` as ``True`` or ``False``."""
    fields = {name: given.get(name, col(name)) for name in ATTEMPT_FIELDS}
    fields["is_valid"] = when(fields["is_valid"], "True").when(
        ~fields["is_valid"], "False"
    )
    return format_csv_line(*(value.cast("string") for value in fields.values()))


def parse_json_attempts(messages: DataFrame) -> DataFrame:
    """Parse ``ATTEMPT_FIELDS`` from JSON. A wrongly typed ``is_valid`` or ``event_id`` is null."""
    typed_fields = {name: field(name).text() for name in ATTEMPT_FIELDS}
    typed_fields.update(
        is_valid=field("is_valid").boolean(), event_id=field("event_id").integer()
    )
    return parse_json(messages).withColumns(typed_fields)


def parse_csv_attempts(messages: DataFrame) -> DataFrame:
    """Parse ``ATTEMPT_FIELDS`` from CSV, cast ``is_valid`` and ``event_id``, and reject other events."""
    event_id = col("event_id")
    records_df = parse_csv(reject_blank(messages), ATTEMPT_FIELDS).withColumns(
        {
            "is_valid": parse_bool_token("is_valid"),
            "event_id": when(
                event_id.rlike(r"\A[0-9]{1,18}\z"), event_id.try_cast("long")
            ),
        }
    )
    return reject(records_df, col("event") != ATTEMPT_EVENT, "other_event")


def json_outcomes(messages: DataFrame) -> DataFrame:
    """Add ``label``, ``is_valid`` and ``ts_text`` to JSON messages. JSON null is read as "None"."""
    return (
        require_event(parse_json(messages), ATTEMPT_EVENT)
        .withColumn("label", field("chosen_evolution").text(absent="", null="None"))
        .withColumns(
            {
                "label": normalize_label("label"),
                "is_valid": field("is_valid").truthy(),
                "ts_text": field("ts").text(absent="", null="None"),
            }
        )
    )


def csv_outcomes(messages: DataFrame) -> DataFrame:
    """Add ``label``, ``is_valid`` and ``ts_text`` to CSV messages, rejecting blank ones."""
    return _with_csv_outcome(reject_blank(messages))


def extract_sent_records(logs_df: DataFrame) -> DataFrame:
    """Filter log records to sent CSV attempts and add the parsed ``label`` and ``is_valid``."""
    sent_df = logs_df.filter(col("message").startswith(SENT_PREFIX)).select(
        struct(*logs_df.columns).alias("record"),
        substr("message", lit(len(SENT_PREFIX) + 1)).alias("text"),
    )
    return _with_csv_outcome(sent_df).select("record.*", "label", "is_valid")


def extract_logged_outcomes(logs_df: DataFrame) -> DataFrame:
    """Return the ``label`` and ``is_valid`` of each attempt that a CSV producer logged as sent.

    Log records that were shipped more than once are deduplicated.
    """
    return (
        extract_sent_records(logs_df.select("process_id", "logged_at", "message"))
        .withColumn("message", sha256_digest("message"))
        .distinct()
        .select("label", "is_valid")
    )


def audit_flags(messages: DataFrame) -> DataFrame:
    """Count JSON attempts by the type of ``is_valid`` and how each wire format would parse it."""
    flag = field("is_valid")
    bool_token = coalesce(flag.number() == 1, parse_bool_token(flag.text()))
    attempts_df = filter_accepted(require_event(parse_json(messages), ATTEMPT_EVENT))
    return attempts_df.groupBy(
        flag.json_type().alias("json_type"),
        flag.truthy().alias("json_truthy"),
        bool_token.alias("bool_token"),
    ).agg(count("*").alias("messages"))


def _with_csv_outcome(lines_df: DataFrame) -> DataFrame:
    return parse_csv(lines_df, ATTEMPT_FIELDS).withColumns(
        {
            "label": normalize_label("chosen_evolution"),
            "is_valid": parse_bool_token("is_valid"),
            "ts_text": null_to_empty("ts"),
        }
    )


@dataclass(frozen=True)
class WireFormat:
    """A text message format, with its attempt serializer and outcome parser."""

    name: str
    write: Callable[..., Column]
    read_outcomes: Callable[[DataFrame], DataFrame]


JSON = WireFormat("json", attempt_as_json, json_outcomes)
CSV = WireFormat("csv", attempt_as_csv, csv_outcomes)
