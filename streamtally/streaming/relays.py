"""Consumers that forward messages to an archive or to another topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from streamtally.operators.attempts import (
    ATTEMPT_FIELDS,
    attempt_as_json,
    parse_csv_attempts,
)
from streamtally.sources.topics import (
    MESSAGE_COLUMNS,
    Topic,
    WritableTopic,
    parse_header_schema,
    partition_columns,
)
from streamtally.streaming.jobs import ConsumerGroup, StreamJob, with_cached_batch

# Header that records a forwarded message's offset in the source topic.
BRIDGE_HEADERS = "source_offset bigint"


def archive_topic(topic: Topic, group: ConsumerGroup, headers: str = "") -> StreamJob:
    """Copy all messages, including malformed ones, to the ``archive`` table exactly once.

    ``start_no`` identifies which start of the job wrote the row, counting from 1.
    """
    job = group.open(topic.spark, "archive", topic)
    starts_dir = job.home / "starts"
    start_no = len(starts_dir.names()) + 1
    (starts_dir / str(start_no)).make_folder()
    messages = _raw_stream(topic, headers).withColumn("start_no", lit(start_no))
    return job.store("archive", messages).start()


def relay_messages(
    source: Topic, target: WritableTopic, group: ConsumerGroup, headers: str = ""
) -> StreamJob:
    """Forward all messages, even malformed ones, unchanged and in order, with their ``headers``."""
    job = group.open(source.spark, "relay", source, target)
    producer_id = f"{group.name}-{source.log_id()}"
    messages = _raw_stream(source, headers)
    position_cols = [*partition_columns(messages), "msg_offset"]
    output_headers = [
        *parse_header_schema(headers).names,
        *_origin_headers(position_cols),
    ]

    def forward_batch(batch: DataFrame, batch_id: int) -> None:
        target.send(
            batch,
            col("payload").cast("string"),
            output_headers,
            position_cols,
            f"{producer_id}-{batch_id}",
        )

    return job.on_batch(messages, with_cached_batch(forward_batch)).start()


def bridge_csv_to_json(
    source: Topic, target: WritableTopic, group: ConsumerGroup
) -> StreamJob:
    """Forward CSV attempts, in order, as JSON with a boolean outcome and a numeric ID.

    If sent as the string ``"False"``, a failure would count as a success in the JSON consumer.
    Messages that cannot be parsed as attempts go to ``quarantine``.
    """
    job = group.open(source.spark, "csv_to_json", source, target)
    producer_id = f"{group.name}-{source.log_id()}"
    messages = parse_csv_attempts(source.stream())
    position_cols = [*partition_columns(messages), "msg_offset"]
    headers = _origin_headers(position_cols)

    def forward_batch(batch: DataFrame, batch_id: int) -> None:
        target.send(
            batch,
            attempt_as_json(),
            headers,
            position_cols,
            f"{producer_id}-{batch_id}",
        )

    return job.on_accepted(
        messages, forward_batch, [*position_cols, *ATTEMPT_FIELDS]
    ).start()


def _raw_stream(topic: Topic, headers: str) -> DataFrame:
    messages = topic.stream(headers)
    header_cols = parse_header_schema(headers).names
    return messages.select(*partition_columns(messages), *MESSAGE_COLUMNS, *header_cols)


def _origin_headers(position_cols: Sequence[str]) -> list[Column]:
    return [col(name).alias(name.replace("msg", "source")) for name in position_cols]
