"""Readers and writers for JSON and CSV exports and the rule sheet."""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from streamtally.functions.times import to_utc_ntz, iso_micros
from streamtally.operators.file_records import (
    explode_csv_rows,
    explode_json_elements,
    parse_csv_files,
    parse_json_files,
)
from streamtally.operators.messages import select_rejected
from streamtally.operators.rules import RULE_COLUMNS
from streamtally.operators.sequences import assign_sequence
from streamtally.sources.locations import Location

# A DataFrame with one row per file, or a file or directory path.
FileSource = DataFrame | str

# Maximum size of a single Spark value.
MAX_FILE_BYTES = 2**31 - 1024

# Matches the file and directory names that Spark's readers skip as hidden.
_HIDDEN_PATH_PATTERN = re.compile(r"/(_[^/=]*|\.[^/]*)(/|$)")
_FILE_LISTING_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "file_path": pa.string(), "unread": pa.string()}
)


def read_files(
    spark: SparkSession, source: FileSource, extension: str = ""
) -> DataFrame:
    """Return one row per file with ``file_id``, ``file_path``, ``modified_at`` and ``file_text``.

    A DataFrame source is returned unchanged. Directories are listed recursively, and files that
    match ``extension`` (case-insensitive) are assigned IDs in path order. Skipped files have null
    text and a reason in ``unread``: ``other_extension``, ``hidden_name`` (ignored by Spark) or
    ``too_large``. Files are read in parallel, each one whole, because JSON arrays and multiline
    CSV are not splittable.
    """
    if isinstance(source, DataFrame):
        return source
    location = Location(spark, source)
    extension = extension.lower() if location.is_folder() else ""
    contents = _read_binary_files(
        location, "*" + "".join(f"[{c}{c.upper()}]" for c in extension)
    )

    listing = []
    file_ids = itertools.count()
    root = location.uri()
    for path in location.all_files():
        if path.lower().endswith(extension):
            is_hidden = _HIDDEN_PATH_PATTERN.search(
                path.removeprefix(root) or path[path.rindex("/") :]
            )
            listing.append((next(file_ids), path, "hidden_name" if is_hidden else None))
        else:
            listing.append((None, path, "other_extension"))
    rows = [
        dict(zip(_FILE_LISTING_SCHEMA.names, entry, strict=True)) for entry in listing
    ]
    files = spark.createDataFrame(pa.Table.from_pylist(rows, _FILE_LISTING_SCHEMA))
    within_size_limit = col("length") <= MAX_FILE_BYTES
    files_with_size = files.join(
        contents.select("file_path", "length"), "file_path", "left"
    )
    skip_reason = coalesce("unread", when(~within_size_limit, "too_large"))
    skipped_files = files_with_size.filter(
        ~within_size_limit.eqNullSafe(True)
    ).withColumn("unread", skip_reason)
    all_files = files.join(contents.filter(within_size_limit), "file_path").unionByName(
        skipped_files, True
    )
    return all_files.select(
        "file_id", "file_path", "modified_at", "file_text", "unread"
    )


def scan_csv(
    spark: SparkSession, source: FileSource, required_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files with headers and return ``(records, rejected_files)``.

    Columns are resolved by name from each file's header. Records have their file's columns plus
    ``row_no`` and ``required_cols`` as strings. Rejected files include a ``reason``.
    """
    parsed = parse_csv_files(read_files(spark, source, ".csv"), required_cols)
    return explode_csv_rows(parsed, required_cols), select_rejected(
        parsed, ["file_id", "file_path"]
    )


def scan_json_arrays(
    spark: SparkSession, source: FileSource
) -> tuple[DataFrame, DataFrame]:
    """Return the elements of JSON array files as ``pos`` and ``text``, and the rejected files."""
    parsed = parse_json_files(read_files(spark, source, ".json"))
    return explode_json_elements(parsed), select_rejected(
        parsed, ["file_id", "file_path"]
    )


def read_rule_sheet(spark: SparkSession, source: FileSource) -> DataFrame:
    """Read the rule sheet from a CSV file with a header, or a directory of them in path order.

    ``line_no`` is the record number, counting the header as 1. Unquoted empty fields become null
    and quoted ones become empty strings. A missing file or column raises immediately. A DataFrame
    source is returned unchanged.
    """
    if isinstance(source, DataFrame):
        return source
    parsed = parse_csv_files(_read_binary_files(Location(spark, source)), RULE_COLUMNS)
    n_files, rejection_reason = parsed.agg(count("*"), F.max("reason")).first()
    if rejection_reason or not n_files:
        raise ValueError(
            f"{source} is no rule sheet with the columns {RULE_COLUMNS}: {rejection_reason or 'empty'}."
        )
    records = explode_csv_rows(parsed, RULE_COLUMNS, keep_quoted_empty=True)
    if n_files > 1:
        records = assign_sequence(records, ["file_path", "row_no"], "line_no", start=2)
    else:
        records = records.withColumn("line_no", col("row_no") + 1)
    return records.select("line_no", *RULE_COLUMNS)


def write_rule_sheet(sheet: DataFrame, path: str) -> None:
    """Write a rule sheet to a new directory as CSV that round-trips through ``read_rule_sheet``."""
    sheet.orderBy("line_no").select(*RULE_COLUMNS).write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_cook_files(
    curves: DataFrame, path: str, partition_col: str = "cook_id"
) -> None:
    """Write curves to a new directory for producer replay, one CSV file per partition value."""
    sorted_curves = curves.repartition(partition_col).sortWithinPartitions(
        partition_col, "minute_at"
    )
    records = sorted_curves.select(
        partition_col, iso_micros("minute_at").alias("timestamp"), "temperature"
    )
    records.write.partitionBy(partition_col).option("maxRecordsPerFile", 0).csv(
        path, header=True
    )


def _read_binary_files(source: Location, pattern: str = "*") -> DataFrame:
    if not source.exists():
        raise FileNotFoundError(f"There is no file or folder at {source.path}.")
    files = source.spark.read.load(
        source.path,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=pattern if source.is_folder() else "*",
    )
    return files.select(
        col("path").alias("file_path"),
        to_utc_ntz("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("file_text"),
        "length",
    )
