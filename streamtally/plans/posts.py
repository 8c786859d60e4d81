"""Plans that aggregate and replay the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtally.operators import counts, sequences
from streamtally.sources.tables import read_table


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per author."""
    return counts.count_by_key(read_table(spark, data_dir, "posts"), "author")


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its author's running post count."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "author")
    return sequences.running_count(posts, ["author"], ["post_id"], "messages_so_far")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest post per author, ignoring case and surrounding whitespace in names."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "author", "message")
    latest = counts.latest_per_normalized_key(posts, "author", "post_id")
    return latest.withColumnRenamed("n_rows", "n_posts")


def top_authors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five authors by post count, with their cumulative counts."""
    return counts.top_keys_by_day(
        _load_posts_with_day(spark, data_dir), "author", "post_day"
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct author counts in fixed memory."""
    posts = _load_posts_with_day(spark, data_dir).filter(col("author").isNotNull())
    return counts.approx_distinct_by_day(
        posts, "author", "post_day"
    ).withColumnsRenamed({"keys": "authors", "keys_to_date": "authors_to_date"})


def approx_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors with at least 1% of all posts, without keeping a counter for every author."""
    return counts.approx_heavy_hitters(read_table(spark, data_dir, "posts"), "author")


def replay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the posts in a loop, one per tick, for two and a half passes."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "author", "message")
    n_posts = posts.count()
    indexed = sequences.assign_sequence(posts, ["post_id"], "position")
    replayed = sequences.replay(indexed, "position", n_posts, range(n_posts * 5 // 2))
    return replayed.select("tick", "pass_no", *posts.columns)


def _load_posts_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts").filter(col("posted_at").isNotNull())
    return posts.withColumn("post_day", col("posted_at").cast("date"))
