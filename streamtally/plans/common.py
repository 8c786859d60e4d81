"""Input loaders and temporary storage helpers shared across plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.attempts import extract_stored_outcomes
from streamtally.operators.readings import filter_valid_readings
from streamtally.session import scratch_path
from streamtally.sources.tables import read_table
from streamtally.sources.topics import FolderTopic, RecordedTopic
from streamtally.streaming.jobs import ConsumerGroup


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored attempts with their labels."""
    return extract_stored_outcomes(read_table(spark, data_dir, "attempts"))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored readings that are valid for window calculations."""
    return filter_valid_readings(read_table(spark, data_dir, "readings"))


def load_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of JSON post files."""
    return read_table(spark, data_dir, "post_files")


def load_cook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of thermometer CSV files."""
    return read_table(spark, data_dir, "cook_files")


def load_messages(
    spark: SparkSession, data_dir: str, topic: str, headers: str = ""
) -> DataFrame:
    """Load the messages of a recorded topic, decoded as text."""
    return RecordedTopic(spark, data_dir, topic).read(headers)


def create_temp_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in the shared directory."""
    return FolderTopic(spark, scratch_path(spark, "topic"))


def create_temp_copy_path(spark: SparkSession) -> str:
    """Return a new path in the shared directory for staging a sorted table before streaming it."""
    return scratch_path(spark, "sorted")


def create_temp_consumer_group(
    spark: SparkSession, follow: bool = False
) -> ConsumerGroup:
    """Create a consumer group that stores its checkpoints and outputs in the shared directory."""
    return ConsumerGroup("plan", scratch_path(spark, "consumer"), follow)
