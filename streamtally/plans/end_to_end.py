"""End-to-end plans that send stored files, choices and recordings through a topic to a consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit

from streamtally.operators.attempts import CSV, JSON, WireFormat
from streamtally.operators.leaderboard import rank_materialized, with_success_rate
from streamtally.plans.common import (
    load_cook_files,
    load_post_files,
    create_temp_copy_path,
    create_temp_consumer_group,
    create_temp_topic,
)
from streamtally.session import scratch_path, stage
from streamtally.sources.tables import read_table
from streamtally.sources.topics import RecordedTopic
from streamtally.streaming.counts import count_across_runs
from streamtally.streaming.end_to_end import (
    PARTITIONED_HEADERS,
    choices_to_leaderboard,
    cooks_to_stall_alerts,
    partitioned_stall_alerts,
    posts_to_author_counts,
)
from streamtally.streaming.producers import publish_recording
from streamtally.streaming.relays import archive_topic
from streamtally.streaming.reports import ReportSink

PASSES = 2


def post_files_to_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the post files twice and count messages per author."""
    files = load_post_files(spark, data_dir)
    return posts_to_author_counts(
        spark, files, scratch_path(spark, "posts"), PASSES
    ).read("counts")


def cook_files_to_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each thermometer file twice and return the stall alerts."""
    files = load_cook_files(spark, data_dir)
    job = cooks_to_stall_alerts(spark, files, scratch_path(spark, "cooks"), PASSES)
    return job.read("alerts").select(
        "file_id", "smoker_id", "seq", "sent_at", "temperature"
    )


def choices_to_json_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the evaluated choices as JSON and rank all evolutions."""
    return _read_ranking(_run_choices_pipeline(spark, data_dir, JSON))


def choices_to_csv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the evaluated choices as CSV and rank all evolutions, with bars for the top five."""
    sink = _run_choices_pipeline(spark, data_dir, CSV)
    bar_lengths = (
        sink.latest().filter(col("section") == "top").select("place", "bar_len")
    )
    return _read_ranking(sink).join(bar_lengths, "place", "left")


def follow_producer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per author and day with a single consumer across daily producer restarts."""
    recording = read_table(spark, data_dir, "post_topic")
    with_run_day = recording.withColumn("run_day", col("arrived_at").cast("date"))
    by_day = stage(with_run_day, "days", partition_by="run_day")
    days = sorted(row.run_day for row in by_day.select("run_day").distinct().collect())
    topic = create_temp_topic(spark)
    consumer = count_across_runs(topic, create_temp_consumer_group(spark, follow=True))
    try:
        for day in days:
            publish_recording(by_day.filter(col("run_day") == day), topic)
            consumer.catch_up()
    finally:
        consumer.stop()
    run_day = element_at(lit(days).cast("array<date>"), col("run_no")).alias("run_day")
    return consumer.read("counts").select(run_day, "*").drop("run_no")


def stream_partitioned_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume thermometer messages from eight partitions and flag those that raise a stall alert."""
    source = RecordedTopic(
        spark, data_dir, "reading_topic", sorted_copy=create_temp_copy_path(spark)
    )
    target = create_temp_topic(spark)
    group = create_temp_consumer_group(spark)
    alerts = partitioned_stall_alerts(source, target.name, group).wait().read("alerts")
    consumed = archive_topic(target, group, PARTITIONED_HEADERS).wait().read("archive")
    join_keys = ["msg_partition", "msg_offset"]
    return consumed.join(
        alerts.select(*join_keys, "window_size"), join_keys, "left"
    ).select(
        col("source_offset").alias("msg_offset"),
        "smoker_id",
        "payload",
        col("msg_partition").alias("partition_no"),
        col("msg_offset").alias("partition_offset"),
        col("window_size").isNotNull().alias("stalled"),
    )


def _run_choices_pipeline(
    spark: SparkSession, data_dir: str, wire: WireFormat
) -> ReportSink:
    choices = read_table(spark, data_dir, "attempt_choices")
    rules = read_table(spark, data_dir, "evolution_rules")
    job = choices_to_leaderboard(choices, rules, scratch_path(spark, "choices"), wire)
    return ReportSink(job.home)


def _read_ranking(sink: ReportSink) -> DataFrame:
    return with_success_rate(rank_materialized(sink.standings.read(), "label"))
