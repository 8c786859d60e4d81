"""Decode and validate messages in batch or streaming DataFrames.

A message is a row with a binary ``payload``. Decoding never drops a row or fails the query. It
adds the decoded columns and ``reason``, which names the first failed check and is null for valid
messages. Use ``filter_accepted`` and ``select_rejected`` to split the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from streamtally.functions.codecs import Codec, decode_utf8
from streamtally.functions.columns import evaluate_once
from streamtally.functions.csv_text import cell_at, strip_line_ending, split_cells
from streamtally.functions.json_text import (
    JsonDocument,
    JsonField,
    allow_duplicate_json_keys,
    parse_with_checksum,
)
from streamtally.functions.text import is_blank


def decode_text(messages: DataFrame, deserializer: Codec = decode_utf8) -> DataFrame:
    """Decode ``payload`` into ``text``; reject ``null_payload`` and ``invalid_utf8``."""
    reason = when(col("payload").isNull(), "null_payload").when(
        col("text").isNull(), "invalid_utf8"
    )
    return messages.withColumn("text", deserializer(col("payload"))).withColumn(
        "reason", reason
    )


def reject(messages: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on messages that match ``condition`` and are not already rejected."""
    return messages.withColumn("reason", coalesce("reason", when(condition, reason)))


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Return the messages that passed every check."""
    return messages.filter(col("reason").isNull()).drop("reason")


def select_rejected(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and ``reason`` from the messages that failed a check."""
    return messages.filter(col("reason").isNotNull()).select(*columns, "reason")


def drop_raw_payloads(messages: DataFrame) -> DataFrame:
    """Drop ``text`` and ``json`` to save storage, and keep payloads only for rejected messages."""
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    return messages.withColumn("payload", rejected_payload).drop("text", "json")


def reject_blank(messages: DataFrame) -> DataFrame:
    """Reject whitespace-only messages as ``blank``. Other messages are not trimmed."""
    return reject(
        messages.withColumn("text", evaluate_once(col("text"))),
        is_blank("text"),
        "blank",
    )


def parse_json(messages: DataFrame) -> DataFrame:
    """Parse ``text`` once, for use by ``field``; reject ``invalid_json`` and ``not_object``."""
    allow_duplicate_json_keys(messages.sparkSession)
    parsed = messages.withColumn("json", evaluate_once(parse_with_checksum("text")))
    validated = reject(parsed, ~_json_document().is_valid(), "invalid_json")
    return reject(validated, ~_json_document().is_object(), "not_object")


def field(name: str) -> JsonField:
    """Return a top-level field of a parsed message, using the last value for duplicate keys."""
    return _json_document().field(name)


def _json_document() -> JsonDocument:
    return JsonDocument(col("text"), col("json"))


def require_fields(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Reject JSON messages as ``missing_field`` if any of ``fields`` is absent or null."""
    has_missing_field = reduce(or_, (field(name).is_missing() for name in fields))
    return reject(messages, has_missing_field, "missing_field")


def require_event(messages: DataFrame, event_type: str) -> DataFrame:
    """Reject JSON messages as ``other_event`` unless ``event`` exactly matches ``event_type``."""
    return reject(
        messages, ~field("event").string().eqNullSafe(event_type), "other_event"
    )


def parse_csv(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse ``text`` as one headerless CSV record and add its cells as string columns.

    Empty cells become ``""``, missing trailing cells become null, and extra cells are ignored.
    A cell is unquoted only if its column is used.
    """
    with_cells = messages.withColumn(
        "_cells", evaluate_once(split_cells(strip_line_ending("text")))
    )
    columns = {name: cell_at("_cells", index) for index, name in enumerate(fields)}
    return with_cells.withColumns(columns).drop("_cells")
