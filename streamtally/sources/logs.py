"""Load directories of text logs, one file per process, into a table of log records.

Files are named ``<program>_<process id>.log`` and contain records such as

    2025-03-04 05:06:07 | INFO | a message
    that may span multiple lines

Files are read line by line in input splits, so large files are processed in parallel.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from streamtally.operators.series import RunningAggregate, Series
from streamtally.session import default_settings, stage
from streamtally.sources.locations import Location

_FILE_NAME_PATTERN = r"/([^/]+)_(-?\d+)\.(?i:log)\z"
_RECORD_PREFIX_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \| ([A-Z]++) \| "
_LINE_ORDER = ("split_start", "line_id")
# Most logs are a few KiB. Spark's default 4 MiB open cost would pack too few files into each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}


def load_logs(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    report: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write parsed log records to a new ``table`` and rejected input to a new ``report`` table.

    LF is the only line terminator. A line that begins with a valid timestamp and log level starts
    a record; any other line continues the previous record in the same file. Records have
    ``program``, ``process_id``, a 1-based ``record_no``, ``logged_at``, ``log_level`` and the
    untrimmed ``message``.

    The report has ``file_path``, ``line`` and ``reason``. The reason is ``before_first_record`` for
    each line with no preceding record, and ``other_name`` or ``no_record`` for each file that
    yields no records, including files that Spark treats as hidden. Both tables are returned.
    """
    source = Location(spark, folder)
    if not source.is_folder():
        raise FileNotFoundError(f"There is no folder of logs at {folder}.")
    # Materialize the lines so their IDs stay stable across task retries.
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        lines = stage(_read_lines(source), "log-lines")
    aggs = {
        "record_no": RunningAggregate.sum(col("logged_at").isNotNull().cast("long"))
    }
    numbered = (
        Series.of(lines, ["file_path"], _LINE_ORDER).with_running(aggs).to_frame()
    )
    records = stage(
        _build_log_records(numbered.filter(col("record_no") > 0)), "log-records", table
    )
    return records, stage(_build_rejection_report(source, lines), "log-report", report)


def _process_id() -> Column:
    return regexp_extract("file_path", _FILE_NAME_PATTERN, 2).try_cast("long")


def _read_lines(source: Location) -> DataFrame:
    """Read each line as ``text``, splitting the timestamp and level off a record's first line."""
    raw_lines = source.spark.read.text(
        source.path,
        lineSep="\n",
        pathGlobFilter="*.[lL][oO][gG]",
        recursiveFileLookup=True,
    )
    # The path is a URI, so escape plus signs to stop url_decode from turning them into spaces.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines = raw_lines.select(
        path.alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_id"),
        make_valid_utf8("value").alias("text"),
    ).filter(_process_id().isNotNull())
    prefix, timestamp, level = (
        regexp_extract("text", _RECORD_PREFIX_PATTERN, i) for i in range(3)
    )
    is_record_start = col("logged_at").isNotNull()
    body = substr("text", length(prefix) + 1)
    return lines.withColumn(
        "logged_at", timestamp.try_cast("timestamp_ntz")
    ).withColumns(
        {
            "log_level": when(is_record_start, level),
            "text": when(is_record_start, body).otherwise(col("text")),
        }
    )


def _build_log_records(numbered_lines: DataFrame) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct(*_LINE_ORDER, "text")))
    records = numbered_lines.groupBy("file_path", "record_no").agg(
        F.max("logged_at").alias("logged_at"),
        F.max("log_level").alias("log_level"),
        array_join(sorted_lines["text"], "\n").alias("message"),
    )
    program = regexp_extract("file_path", _FILE_NAME_PATTERN, 1).alias("program")
    return records.select(program, _process_id().alias("process_id"), "*").drop(
        "file_path"
    )


def _build_rejection_report(source: Location, lines: DataFrame) -> DataFrame:
    line_position = struct(*_LINE_ORDER)
    file_stats = lines.groupBy("file_path").agg(
        F.min(line_position).alias("first_line"),
        F.min(when(col("logged_at").isNotNull(), line_position)).alias("first_record"),
    )
    first_record = col("first_record")
    files_with_orphans = file_stats.filter(~first_record.eqNullSafe(col("first_line")))
    orphan_lines = (
        lines.filter(col("logged_at").isNull())
        .join(files_with_orphans, "file_path")
        .filter(first_record.isNull() | (line_position < first_record))
        .select("file_path", col("text").alias("line"))
        .withColumn("reason", lit("before_first_record"))
    )
    all_files = pa.table({"file_path": pa.array(source.all_files(), pa.string())})
    skipped_files = source.spark.createDataFrame(all_files).join(
        file_stats.filter(first_record.isNotNull()), "file_path", "anti"
    )
    reason = when(_process_id().isNull(), "other_name").otherwise("no_record")
    return orphan_lines.unionByName(
        skipped_files.withColumn("reason", reason), allowMissingColumns=True
    )
