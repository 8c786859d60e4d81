"""Consumers that sessionize messages per key using an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    make_interval,
    session_window,
    window,
)

from streamtally.functions.times import MICROS_PER_SECOND, from_utc_ntz, micros_between
from streamtally.operators.series import RunningAggregate, Series
from streamtally.sources.topics import MESSAGE_COLUMNS, Topic, partition_columns
from streamtally.streaming.jobs import (
    ConsumerGroup,
    StreamJob,
    cached,
    with_cached_batch,
)

SESSION_GAP = "30 minutes"
MAX_LATENESS = "10 minutes"


def track_sessions(
    topic: Topic,
    group: ConsumerGroup,
    gap: str = SESSION_GAP,
    key: str = "smoker_id",
    headers: str = "smoker_id bigint",
    max_lateness: str | None = None,
) -> StreamJob:
    """Maintain per-key sessions in ``sessions``, splitting on inactivity longer than ``gap``.

    Every message counts as activity. By default sessions are never closed, because a late message
    may still merge two of them; each batch upserts only the affected sessions, including open ones.

    Long-running jobs should set ``max_lateness``; see ``close_sessions``.
    """
    if max_lateness:
        return close_sessions(topic, group, gap, max_lateness, key, headers)
    job = group.open(topic.spark, "sessions", topic)
    messages = topic.stream(headers).select(key, "arrived_at")
    schema = _build_partial_sessions(messages, key, gap).schema
    table = job.keyed_table("sessions", schema, [key, "started_at"], lookup=[key])

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch, key, gap)) as partial_sessions:
            changes = _merge_sessions(
                table.read(matching=partial_sessions), partial_sessions, key, gap
            )
            table.upsert(changes, batch_id, removes=col("is_absorbed"))

    return job.on_batch(messages, upsert_sessions).start()


def close_sessions(
    topic: Topic,
    group: ConsumerGroup,
    gap: str = SESSION_GAP,
    max_lateness: str = MAX_LATENESS,
    key: str = "smoker_id",
    headers: str = "smoker_id bigint",
) -> StreamJob:
    """Append each session to ``sessions`` once, when the watermark passes its end plus ``gap``.

    The watermark is the maximum arrival time seen across all keys, minus ``max_lateness``. Older
    messages go to ``quarantine`` with reason ``late``. The job's only state is the watermark and
    the ``open`` table; reaching the end of the input does not close any sessions.

    Spark's built-in watermark advances only between batches and silently drops late rows. This one
    advances with every offset, so on a single-partition topic the result is independent of batch
    boundaries.
    """
    job = group.open(topic.spark, "closed_sessions", topic)
    messages = topic.stream(headers)
    partition_cols = partition_columns(messages)
    messages = messages.select(*partition_cols, *MESSAGE_COLUMNS, key)
    join_keys = [*partition_cols, "msg_offset"]
    reason = lit("late").alias("reason")
    schema = _build_partial_sessions(messages, key, gap).schema
    closed_sessions = job.append_table("sessions", schema)
    open_sessions = job.keyed_table("open", schema, [key, "started_at"])
    quarantine = job.append_table("quarantine", messages.select("*", reason).schema)

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        # State is written last, so a batch whose state is already committed can be skipped.
        if open_sessions.version() >= batch_id:
            return
        prev_max_ts = _timestamp_lit(open_sessions.note())
        max_ts = batch.agg(
            greatest(F.max("arrived_at"), prev_max_ts).cast("string")
        ).first()[0]
        arrival_series = Series.of(
            batch.drop("payload"), partition_cols, ["msg_offset"]
        )
        arrivals = arrival_series.with_running(
            {"latest": RunningAggregate.max("arrived_at")}
        ).to_frame()
        is_late = col("arrived_at") < greatest("latest", prev_max_ts) - _interval_lit(
            max_lateness
        )
        is_closed = col("ended_at") + _interval_lit(gap) < _timestamp_lit(
            max_ts
        ) - _interval_lit(max_lateness)
        with cached(arrivals):
            late_messages = batch.join(arrivals.filter(is_late), join_keys, "semi")
            quarantine.append(late_messages.select("*", reason), batch_id)
            partial_sessions = open_sessions.read().unionByName(
                _build_partial_sessions(arrivals.filter(~is_late), key, gap)
            )
            with cached(
                _merge_partial_sessions(partial_sessions, key, gap)
            ) as sessions:
                closed_sessions.append(sessions.filter(is_closed), batch_id)
                open_sessions.replace(
                    sessions.filter(~is_closed), batch_id, note=max_ts or ""
                )

    return job.on_batch(messages, with_cached_batch(update_sessions)).start()


def _timestamp_lit(text: str | None) -> Column:
    return lit(text or None).cast("timestamp_ntz")


def _interval_lit(text: str) -> Column:
    return lit(text).cast("interval")


def _build_partial_sessions(messages: DataFrame, key: str, gap: str) -> DataFrame:
    """Pre-aggregate messages into one partial session per key and tumbling window.

    Each window is ``gap`` long, so it cannot contain a session boundary.
    """
    grouped = messages.groupBy(key, window(from_utc_ntz("arrived_at"), gap))
    return grouped.agg(
        F.min("arrived_at").alias("started_at"),
        F.max("arrived_at").alias("ended_at"),
        count("*").alias("messages"),
    ).drop("window")


def _merge_partial_sessions(
    partial_sessions: DataFrame, key: str, gap: str, *aggregates: Column
) -> DataFrame:
    """Merge each key's partial sessions that are within ``gap`` of one another."""
    duration_seconds = (
        micros_between("started_at", "ended_at").cast("decimal(20)") / MICROS_PER_SECOND
    )
    dynamic_gap = make_interval(secs=duration_seconds) + _interval_lit(gap)
    sessions = partial_sessions.groupBy(
        key, session_window(from_utc_ntz("started_at"), dynamic_gap)
    )
    return sessions.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
        *aggregates,
    ).drop("session_window")


def _merge_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame, key: str, gap: str
) -> DataFrame:
    """Return new and updated sessions, plus delete markers for stored sessions merged into them."""
    combined = stored_sessions.withColumn("old_start", col("started_at")).unionByName(
        partial_sessions, True
    )
    old_starts = collect_list("old_start").alias("old_starts")
    is_touched = bool_or(isnull("old_start")).alias("is_touched")
    merged = _merge_partial_sessions(combined, key, gap, old_starts, is_touched)
    merged = merged.withColumnRenamed("started_at", "start")
    start_times = explode(array_union(array("start"), "old_starts"))
    changes = merged.filter("is_touched").withColumn("started_at", start_times)
    return changes.withColumn("is_absorbed", col("started_at") != col("start"))
