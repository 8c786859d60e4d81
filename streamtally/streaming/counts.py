"""Consumers that maintain a running count per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, lit, when

from streamtally.operators.counts import count_by_key, with_counting_key
from streamtally.sources.topics import FolderTopic, Topic
from streamtally.streaming.jobs import ConsumerGroup, StreamJob, log_batch_preview
from streamtally.streaming.runs import RunFollower


def count_messages(
    topic: Topic, group: ConsumerGroup, key: str = "author", default: str = "unknown"
) -> StreamJob:
    """Count a topic's JSON messages by the ``key`` field, using ``default`` if it is missing.

    After each batch, the updated counts are upserted into the ``counts`` table and logged.
    Messages that cannot be counted are written to ``quarantine``.
    """
    job = group.open(topic.spark, f"{key}_counts", topic)
    messages = with_counting_key(topic.stream(), key, default)
    table = job.keyed_table("counts", count_by_key(messages, key).schema, [key])
    log_line = format_string(f"Messages with {key} %s: %d", key, "messages")

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        combined = table.read(matching=batch).union(batch.select(key, lit(1)))
        table.upsert(
            combined.groupBy(key).agg(F.sum("messages").alias("messages")), batch_id
        )
        log_batch_preview(
            lambda: table.read(matching=batch), log_line, [desc("messages"), key]
        )

    return job.on_accepted(messages, upsert_counts, [key]).start()


def count_across_runs(
    topic: FolderTopic,
    group: ConsumerGroup,
    key: str = "author",
    default: str = "unknown",
) -> RunFollower:
    """Count messages like ``count_messages``, preserving the counts across producer runs.

    ``counts`` has one row per ``run_no`` and key seen in that run, with the run's ``messages`` and
    ``last_offset`` and the cumulative total ``messages_so_far``. Updated counts are logged.
    Each run has its own ``quarantine``.
    """
    follower = RunFollower(topic, group, f"{key}_counts_by_run")
    metrics_ddl = "messages bigint, last_offset bigint, messages_so_far bigint"
    schema = f"run_no int, `{key}` string, {metrics_ddl}"
    table = follower.keyed_table("counts", schema, ["run_no", key], lookup=[key])
    log_line = format_string(f"Messages with {key} %s: %d", key, "messages_so_far")

    def configure_run(job: StreamJob, run_topic: Topic, run_no: int) -> StreamJob:
        in_run = col("run_no") == run_no

        def upsert_counts(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs restart in each run, so store the last run and batch to detect replays.
            commit_marker = f"run {run_no}, batch {batch_id}"
            if table.note() == commit_marker:
                return
            stored_counts = table.read(matching=batch).drop("messages_so_far")
            combined = stored_counts.union(
                batch.select(lit(run_no), key, lit(1), "msg_offset")
            )
            updated_counts = combined.groupBy(key).agg(
                lit(run_no).alias("run_no"),
                F.sum(when(in_run, col("messages"))).alias("messages"),
                F.max(when(in_run, col("last_offset"))).alias("last_offset"),
                F.sum("messages").alias("messages_so_far"),
            )
            table.upsert(updated_counts, table.version() + 1, commit_marker)
            sort_cols = [desc("messages_so_far"), key]
            log_batch_preview(
                lambda: table.read(matching=batch).filter(in_run), log_line, sort_cols
            )

        messages = with_counting_key(run_topic.stream(), key, default)
        return job.on_accepted(messages, upsert_counts, [key, "msg_offset"])

    return follower.start_with(configure_run)


def count_rows(df: DataFrame, group: ConsumerGroup, key: str) -> StreamJob:
    """Maintain a ``counts`` table of row counts by ``key`` for any streaming DataFrame."""
    job = group.open(df.sparkSession, f"rows_per_{key}")
    counts = count_by_key(df, key)
    table = job.keyed_table("counts", counts.schema, [key])
    return job.on_batch(counts, table.upsert, "update").start()
