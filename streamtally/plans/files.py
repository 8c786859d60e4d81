"""Plans that read and validate the stored source files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from streamtally.functions.times import iso_micros
from streamtally.operators.file_records import (
    validate_json_files,
    validate_measurement_files,
    explode_measurements,
    parse_measurement_files,
)
from streamtally.operators.readings import READING_FIELDS, playback_time
from streamtally.plans.common import load_cook_files, load_post_files
from streamtally.session import scratch_path
from streamtally.sources import files

logger = logging.getLogger(__name__)


def scan_csv(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Read timestamps and temperatures from all thermometer files as strings, in file order.

    Reads the ``source`` directory if given, otherwise the stored files. Files missing either
    column are listed in the ``report`` table.
    """
    cook_files = source or load_cook_files(spark, data_dir)
    rows, rejected_files = files.scan_csv(spark, cook_files, READING_FIELDS)
    _report_rejected_files(rejected_files, report)
    return rows.select("file_id", "row_no", *READING_FIELDS).withColumnsRenamed(
        {"timestamp": "ts_text", "temperature": "temperature_text"}
    )


def scan_json_array(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Read the array elements of all post files as JSON strings, in file order.

    Reads the ``source`` directory if given, otherwise the stored files. Files that are not JSON
    arrays are listed in the ``report`` table.
    """
    elements, rejected_files = files.scan_json_arrays(
        spark, source or load_post_files(spark, data_dir)
    )
    _report_rejected_files(rejected_files, report)
    return elements.select("file_id", "pos", col("text").alias("element"))


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric temperatures from all thermometer files and add playback timestamps."""
    parsed = parse_measurement_files(load_cook_files(spark, data_dir), "temperature")
    return explode_measurements(parsed, "temperature").select(
        "file_id",
        "pos",
        iso_micros(playback_time("pos")).alias("timestamp"),
        "temperature",
    )


def check_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file can be published and count its invalid records."""
    post_checks = validate_json_files(load_post_files(spark, data_dir))
    cook_checks = validate_measurement_files(
        load_cook_files(spark, data_dir), "temperature"
    )
    return post_checks.select(lit("post_files").alias("source"), "*").union(
        cook_checks.select(lit("cook_files"), "*")
    )


def _report_rejected_files(rejected_files: DataFrame, path: str | None) -> None:
    path = path or scratch_path(rejected_files.sparkSession, "unreadable-files")
    rejected_files.write.parquet(path)
    logger.info("The files that could not be read are listed in %s.", path)
