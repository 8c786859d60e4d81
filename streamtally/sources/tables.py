"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.sequences import sort_with_salt
from streamtally.sources.locations import Location
from streamtally.sources.segments import SegmentStore, get_data_file_sizes, stream_files

MESSAGE_SCHEMA = "msg_offset bigint, arrived_at timestamp_ntz, payload binary"

SCHEMAS = {
    "evolution_rules": "line_no bigint, evolution string, correct_action string",
    "attempt_choices": (
        "choice_id bigint, chosen_at timestamp_ntz, species string, chosen_evolution string,"
        " chosen_action string"
    ),
    "post_files": "file_id bigint, file_path string, modified_at timestamp_ntz, file_text string",
    "cook_files": (
        "file_id bigint, file_path string, modified_at timestamp_ntz, smoker_id bigint,"
        " file_text string"
    ),
    "post_topic": MESSAGE_SCHEMA,
    "reading_topic": f"{MESSAGE_SCHEMA}, smoker_id bigint",
    "attempt_json_topic": MESSAGE_SCHEMA,
    "attempt_csv_topic": MESSAGE_SCHEMA,
    "attempts": (
        "attempt_id bigint, arrived_at timestamp_ntz, run_id bigint, event string, species string,"
        " chosen_evolution string, chosen_action string, is_valid boolean, message string,"
        " author string, ts timestamp_ntz, event_id bigint"
    ),
    "posts": "post_id bigint, posted_at timestamp_ntz, message string, author string",
    "readings": (
        "reading_id bigint, smoker_id bigint, cook_id bigint, taken_at timestamp_ntz,"
        " temperature double"
    ),
    "process_logs": (
        "log_id bigint, process_id bigint, logged_at timestamp_ntz, log_level string,"
        " user_name string, home_dir string, work_dir string, message string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    order: Sequence[str] = (),
    sorted_copy: str | None = None,
) -> DataFrame:
    """Stream a table in bounded micro-batches. New rows must be added as new files.

    Source files have no ordering guarantee. If ``order`` is set, each call sorts the files added
    since the previous call, appends them to the ``sorted_copy`` directory and streams that copy.
    Rows copied by earlier calls come first, followed by the new rows.
    """
    source = Location(spark, table_path(data_dir, name))
    if not order:
        return stream_files(source, SCHEMAS[name]).select(*columns)
    if not sorted_copy:
        raise ValueError(f"Streaming {name} in order needs a folder for a sorted_copy.")

    store = SegmentStore(Location(spark, sorted_copy))
    if new_files := _find_uncopied_files(source, store):
        reader = spark.read.schema(SCHEMAS[name])
        if source.is_folder():
            reader = reader.option("basePath", source.path)
        new_df = reader.parquet(*map(_escape_glob, new_files)).select(*columns)
        store.append(sort_with_salt(new_df, order), note=json.dumps(new_files))
    return store.stream(SCHEMAS[name]).select(*columns)


def _find_uncopied_files(source: Location, store: SegmentStore) -> dict[str, int]:
    sizes = get_data_file_sizes(source)
    for note in store.notes():
        for uri, size in json.loads(note).items():
            if sizes.pop(uri, size) != size:
                raise ValueError(
                    f"{uri} has changed since it was read. Add rows as new files."
                )
    return sizes


def _escape_glob(uri: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
