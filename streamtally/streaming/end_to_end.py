"""End-to-end pipelines that connect a producer to a consumer through a topic.

A job that takes a ``folder`` stores its topic, quarantine, checkpoints and output tables there.
Calling it again with the same folder resumes without resending or double-counting messages. Use a
new folder for new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.attempts import WireFormat
from streamtally.operators.stalls import DEFAULT_RULE, StallRule
from streamtally.sources.files import FileSource
from streamtally.sources.topics import (
    DEFAULT_PARTITIONS,
    FolderTopic,
    PartitionedTopic,
    Topic,
)
from streamtally.streaming.counts import count_messages
from streamtally.streaming.jobs import ConsumerGroup, StreamJob
from streamtally.streaming.leaderboards import report_leaderboard
from streamtally.streaming.producers import (
    READING_HEADERS,
    publish_attempts,
    publish_posts,
    publish_readings,
)
from streamtally.streaming.relays import BRIDGE_HEADERS, relay_messages
from streamtally.streaming.stalls import alert_on_stalls

# Header schema of thermometer messages relayed to a partitioned topic.
PARTITIONED_HEADERS = f"smoker_id bigint, {BRIDGE_HEADERS}"


def posts_to_author_counts(
    spark: SparkSession, source: FileSource, folder: str, passes: int = 1
) -> StreamJob:
    """Replay JSON files of posts and write per-author counts to the ``counts`` table."""
    topic, group = _create_topic_and_group(spark, folder)
    publish_posts(source, topic, f"{folder}/unsent", passes=passes, resume=True)
    return count_messages(topic, group).wait()


def cooks_to_stall_alerts(
    spark: SparkSession,
    source: FileSource,
    folder: str,
    passes: int = 1,
    rule: StallRule = DEFAULT_RULE,
) -> StreamJob:
    """Replay thermometer CSV files and append stalls to ``alerts``. Each file is one series."""
    topic, group = _create_topic_and_group(spark, folder)
    publish_readings(source, topic, f"{folder}/unsent", passes=passes, resume=True)
    job = alert_on_stalls(
        topic, group, rule.size, rule.threshold, "file_id", READING_HEADERS
    )
    return job.wait()


def choices_to_leaderboard(
    choices: DataFrame, rules: FileSource, folder: str, wire_format: WireFormat
) -> StreamJob:
    """Validate choices, publish them as attempts, and write ``reports`` and full ``standings``."""
    topic, group = _create_topic_and_group(choices.sparkSession, folder)
    publish_attempts(choices, rules, topic, wire_format, resume=True)
    return report_leaderboard(topic, group, wire_format).wait()


def partitioned_stall_alerts(
    source: Topic,
    target_path: str,
    group: ConsumerGroup,
    num_partitions: int = DEFAULT_PARTITIONS,
    rule: StallRule = DEFAULT_RULE,
) -> StreamJob:
    """Relay thermometer messages to a partitioned topic at ``target_path`` and detect stalls there.

    Each thermometer maps to one partition, so the ``alerts`` match those of the source topic. Rows
    in ``alerts`` and ``quarantine`` include the message's partition, its offset in that partition
    and its ``source_offset``. In follow mode, the returned job also runs and stops the relay.
    """
    topic = PartitionedTopic(source.spark, target_path, "smoker_id", num_partitions)
    relay = relay_messages(source, topic, group, "smoker_id bigint")
    try:
        if not group.follow:
            relay.wait()
        job = alert_on_stalls(
            topic, group, rule.size, rule.threshold, headers=PARTITIONED_HEADERS
        )
    except Exception:
        relay.stop()
        raise
    job.queries.extend(relay.queries)
    return job


def _create_topic_and_group(
    spark: SparkSession, folder: str
) -> tuple[FolderTopic, ConsumerGroup]:
    return FolderTopic(spark, f"{folder}/topic"), ConsumerGroup("consumer", folder)
