"""Leaderboards over the stored attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from streamtally.functions.numeric import safe_percent
from streamtally.functions.times import MICROS_PER_HOUR, floor_time
from streamtally.operators import leaderboard, snapshots
from streamtally.operators.attempts import extract_logged_outcomes
from streamtally.operators.leaderboard import (
    rank_all,
    count_outcomes,
    with_success_rate,
)
from streamtally.operators.spelling import merge_misspellings
from streamtally.plans.common import load_outcomes
from streamtally.session import scratch_path
from streamtally.sources.history import DailyTally, OutcomeHistory, daily_batches
from streamtally.sources.locations import Location
from streamtally.sources.tables import read_table
from streamtally.streaming.reports import ReportSink


def success_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, successes and success rate per evolution."""
    return leaderboard.success_rollup(load_outcomes(spark, data_dir), ["label"])


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with total attempts and the success and failure counts and percentages."""
    return leaderboard.overall_stats(load_outcomes(spark, data_dir))


def top_evolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five evolutions with the most successes."""
    return leaderboard.top_k(success_rollup(spark, data_dir), "label")


def rank_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors, producing a full leaderboard over a high-cardinality key."""
    return with_success_rate(
        rank_all(count_outcomes(load_outcomes(spark, data_dir), ["author"]), "author")
    )


def top_k_per_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most successful authors for each species."""
    return with_success_rate(
        _top_five_per_group(spark, data_dir, "author", within="species")
    )


def best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least successful evolution per arrival hour."""
    hour = floor_time("arrived_at", MICROS_PER_HOUR).alias("hour_start")
    hourly_counts = count_outcomes(load_outcomes(spark, data_dir), [hour, "label"])
    return with_success_rate(
        leaderboard.best_and_worst(hourly_counts, "label", ["hour_start"])
    )


def scaled_species_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five evolutions per species, with bar lengths scaled to the species maximum."""
    return leaderboard.scale_to_max(
        _top_five_per_group(spark, data_dir, "label", "species"), ["species"]
    )


def format_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each producer run's top five as fixed-width report lines."""
    lines = leaderboard.format_leaderboard(
        _top_five_per_group(spark, data_dir, "label", "run_id"), "label"
    )
    return lines.drop("attempts", "successes")


def format_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each producer run's top five as text bars scaled to the run maximum."""
    top_five = _top_five_per_group(spark, data_dir, "label", "run_id")
    return leaderboard.format_bars(top_five, "label", ["run_id"]).drop(
        "attempts", "successes"
    )


def verdict_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's percentage of rows with a non-null ``is_valid``, and their success rate."""
    by_run = read_table(spark, data_dir, "attempts").groupBy("run_id")
    return by_run.agg(
        count("*").alias("messages"),
        count("is_valid").alias("verdicts"),
        safe_percent(count("is_valid"), count("*")).alias("verdict_pct"),
        safe_percent(count_if("is_valid"), count("is_valid")).alias("success_pct"),
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts per raw evolution spelling and its normalized label."""
    return count_outcomes(
        load_outcomes(spark, data_dir), ["chosen_evolution", "label"]
    ).drop("successes")


def merge_misspelled_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar evolution labels so that typos do not split leaderboard counts."""
    label_counts = count_outcomes(load_outcomes(spark, data_dir), ["label"])
    return merge_misspellings(label_counts, "label").drop("successes")


def leaderboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the cumulative top five and totals at 15-second intervals."""
    return snapshots.leaderboard_snapshots(
        load_outcomes(spark, data_dir), "label", "arrived_at"
    )


def leaderboard_from_logs(
    spark: SparkSession, data_dir: str, log: str | None = None
) -> DataFrame:
    """Rebuild the leaderboard from producer logs when the topic is no longer available.

    ``log`` is a table to read instead of the stored logs: a producer's log or ingested log files.
    """
    log_records = (
        spark.read.parquet(log) if log else read_table(spark, data_dir, "process_logs")
    )
    outcomes = extract_logged_outcomes(log_records)
    return with_success_rate(rank_all(count_outcomes(outcomes, ["label"]), "label"))


def publish_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish one report on all stored attempts as a table and as text, then read it back."""
    sink = ReportSink(Location(spark, folder or scratch_path(spark, "report")))
    sink.publish(count_outcomes(load_outcomes(spark, data_dir), ["label"]), report_no=0)
    return sink.latest()


def append_batches(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """A stored history of outcomes, grown by one batch per day of arrival."""
    outcomes = load_outcomes(spark, data_dir).select(
        col("arrived_at").cast("date").alias("day"),
        "label",
        col("is_valid").eqNullSafe(True).alias("is_valid"),
        "ts",
    )
    history = OutcomeHistory(Location(spark, table or scratch_path(spark, "history")))
    for day, batch in daily_batches(outcomes, "day"):
        history.append(day, batch)
    return history.read()


def upsert_leaderboard(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Upsert daily batches into a table of counts per author and evolution.

    The last batch is merged twice to simulate a retry; the merge is idempotent.
    """
    arrival_day = col("arrived_at").cast("date").alias("day")
    daily_counts = count_outcomes(
        load_outcomes(spark, data_dir), ["author", "label", arrival_day]
    )
    location = Location(spark, table or scratch_path(spark, "tally"))
    target = DailyTally(location, "author string, label string")
    batches = list(daily_batches(daily_counts, "day"))
    for day, batch in batches + batches[-1:]:
        target.merge(day, batch)
    return target.read()


def _top_five_per_group(
    spark: SparkSession, data_dir: str, key: str, within: str
) -> DataFrame:
    counts = count_outcomes(load_outcomes(spark, data_dir), [within, key])
    return leaderboard.top_k(counts, key, within=[within])
