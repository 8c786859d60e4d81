"""Consumers that maintain leaderboards incrementally.

All of them pre-aggregate counts within each task, so hot labels do not cause skew. Late attempts
are counted like any other. Jobs that read typed rows aggregate in Spark's state store. Jobs that
read a topic merge each batch into their stored result instead, so that a single parse also feeds
the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    current_timestamp,
    inline,
    lit,
    sort_array,
    struct,
    window,
)

from streamtally.functions.columns import evaluate_once
from streamtally.functions.report_text import BAR_WIDTH
from streamtally.functions.times import from_utc_ntz, to_utc_ntz
from streamtally.operators.attempts import CSV, JSON, WireFormat, event_dedup_keys
from streamtally.operators.dedup import keep_first
from streamtally.operators.leaderboard import (
    sum_outcome_counts,
    rank_materialized,
    count_outcomes,
    top_k,
    with_success_rate,
)
from streamtally.operators.ranking import DEFAULT_TOP_K
from streamtally.operators.snapshots import REPORT_INTERVAL_SECONDS
from streamtally.sources.topics import Topic
from streamtally.streaming.jobs import (
    ConsumerGroup,
    StreamJob,
    cached,
    with_heartbeat,
    with_cached_batch,
)
from streamtally.streaming.reports import TALLY_SCHEMA, ReportSink


def report_leaderboard(
    topic: Topic,
    group: ConsumerGroup,
    wire_format: WireFormat,
    interval: float = REPORT_INTERVAL_SECONDS,
    k: int = DEFAULT_TOP_K,
    width: int = BAR_WIDTH,
) -> StreamJob:
    """Publish cumulative reports for a topic of attempts; read them with ``ReportSink(job.home)``.

    In follow mode, a report is published every ``interval`` seconds, even without new data.
    Otherwise there is one per batch. Malformed messages go to ``quarantine``.
    """
    job = group.open(topic.spark, f"{wire_format.name}_leaderboard", topic)
    sink = _report_sink(job, k, width)

    def publish_report(batch: DataFrame, batch_id: int) -> None:
        combined = sink.standings.read().union(count_outcomes(batch, ["label"]))
        sink.publish(sum_outcome_counts(combined, ["label"]), batch_id)

    messages = wire_format.read_outcomes(topic.stream())
    return job.on_accepted(
        messages, publish_report, ["label", "is_valid"], interval=interval
    ).start()


def report_outcomes(
    outcomes: DataFrame, group: ConsumerGroup, interval: float = REPORT_INTERVAL_SECONDS
) -> StreamJob:
    """Publish cumulative reports for any stream with ``label`` and ``is_valid`` columns."""
    job = group.open(outcomes.sparkSession, "leaderboard")
    counts = count_outcomes(
        with_heartbeat(outcomes.select("label", "is_valid")), ["label"]
    )
    return job.on_batch(counts, _report_sink(job).publish, "complete", interval).start()


def _report_sink(
    job: StreamJob, k: int = DEFAULT_TOP_K, width: int = BAR_WIDTH
) -> ReportSink:
    sink = ReportSink(job.home, k, width)
    job.tables.update(standings=sink.standings, reports=sink.reports)
    return sink


def rank_combined_topics(
    json_topic: Topic, csv_topic: Topic, group: ConsumerGroup
) -> StreamJob:
    """Maintain one full ``ranking`` over a JSON and a CSV topic, each parsed in its own format."""
    job = group.open(json_topic.spark, "combined_leaderboard", json_topic, csv_topic)
    json_outcomes, csv_outcomes = (
        wire_format.read_outcomes(topic.stream()).withColumn(
            "source", lit(wire_format.name)
        )
        for wire_format, topic in [(JSON, json_topic), (CSV, csv_topic)]
    )
    ranking = job.keyed_table(
        "ranking",
        "place bigint, label string, attempts bigint, csv_attempts bigint, successes bigint",
        ["label"],
    )

    def update_ranking(batch: DataFrame, batch_id: int) -> None:
        batch_counts = count_outcomes(
            batch, ["label"], csv_attempts=count_if(col("source") == CSV.name)
        )
        combined = ranking.read().drop("place").unionByName(batch_counts)
        with cached(
            sum_outcome_counts(combined, ["label"], csv_attempts=F.sum("csv_attempts"))
        ) as totals:
            ranking.replace(rank_materialized(totals, "label"), batch_id)

    messages = json_outcomes.drop("json").unionByName(
        csv_outcomes, allowMissingColumns=True
    )
    return job.on_accepted(
        messages, update_ranking, ["source", "label", "is_valid"], ["source"]
    ).start()


def rank_sliding_windows(
    outcomes: DataFrame,
    group: ConsumerGroup,
    time_col: str = "ts",
    length: str = "1 hour",
    slide: str = "15 minutes",
    k: int = DEFAULT_TOP_K,
    max_lateness: str | None = None,
) -> StreamJob:
    """Maintain the top ``k`` labels per sliding event-time window in the ``windows`` table.

    Each batch upserts only the affected windows, regardless of their age. Counts never decrease,
    so a window's new top ``k`` is a subset of its previous top ``k`` and the updated labels.

    Long-running jobs should set ``max_lateness``, e.g. ``"2 days"``. Windows older than the
    watermark then stay as published, and their counts are evicted from the state store.
    """
    job = group.open(outcomes.sparkSession, "sliding_leaderboard")
    leader_schema = f"struct<place bigint, {TALLY_SCHEMA}, success_rate_pct double>"
    windows = job.keyed_table(
        "windows",
        f"window_start timestamp_ntz, leaders array<{leader_schema}>",
        ["window_start"],
    )
    events = outcomes.withColumn("instant", evaluate_once(from_utc_ntz(time_col)))
    if max_lateness:
        events = events.withWatermark("instant", max_lateness)
    counts = count_outcomes(events, [window("instant", length, slide), "label"]).select(
        to_utc_ntz("window.start").alias("window_start"),
        "label",
        "attempts",
        "successes",
    )

    def upsert_windows(updates: DataFrame, batch_id: int) -> None:
        previous_leaders = explode_window_rankings(
            windows.read(matching=updates)
        ).select(*updates.columns)
        candidates = (
            previous_leaders.union(updates)
            .groupBy("window_start", "label")
            .agg(
                F.max("attempts").alias("attempts"),
                F.max("successes").alias("successes"),
            )
        )
        leaders = with_success_rate(top_k(candidates, "label", k, ["window_start"]))
        sorted_leaders = sort_array(collect_list(struct(*leaders.columns[1:])))
        windows.upsert(
            leaders.groupBy("window_start").agg(sorted_leaders.alias("leaders")),
            batch_id,
        )

    return job.on_batch(counts, with_cached_batch(upsert_windows), "update").start()


def explode_window_rankings(windows: DataFrame) -> DataFrame:
    """Explode the output of ``rank_sliding_windows`` into one row per window and rank."""
    return windows.select("window_start", inline("leaders"))


def tally_deduplicated_events(outcomes: DataFrame, group: ConsumerGroup) -> StreamJob:
    """Maintain a deduplicated ``leaderboard`` that counts only the first delivery of each event.

    Within a batch, the row with the lowest ``attempt_id`` is kept. Deduplication uses a streaming
    aggregation: unlike ``dropDuplicates``, it picks a row deterministically, and it collapses
    large numbers of duplicates before the shuffle.
    """
    job = group.open(outcomes.sparkSession, "deduplicated_leaderboard")
    leaderboard = job.keyed_table(
        "leaderboard", f"{TALLY_SCHEMA}, success_rate_pct double", ["label"]
    )
    # On a stream this is the batch timestamp, which is checkpointed and stable across retries.
    batch_time = current_timestamp().alias("batch_time")
    events = keep_first(
        outcomes.select(
            "attempt_id", "run_id", "event_id", "label", "is_valid", batch_time
        ),
        event_dedup_keys(),
        struct("batch_time", "attempt_id"),
        last_seen=F.max("batch_time"),
    )
    new_events = events.filter(col("batch_time") == col("last_seen"))

    def update_leaderboard(batch: DataFrame, batch_id: int) -> None:
        combined = (
            leaderboard.read()
            .drop("success_rate_pct")
            .union(count_outcomes(batch, ["label"]))
        )
        leaderboard.replace(
            with_success_rate(sum_outcome_counts(combined, ["label"])), batch_id
        )

    return job.on_batch(
        new_events.select("label", "is_valid"), update_leaderboard, "update"
    ).start()
