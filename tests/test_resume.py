"""Tests for consumers whose source tables change between restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from streamtally.sources.tables import stream_table, table_path
from tests.settings import changed

TABLES = ["attempt_csv_topic", "attempts", "post_topic", "reading_topic", "readings"]
SECONDS_PER_DAY = 24 * 60 * 60


def append_table_chunk(source_dir, target_dir, table_name, chunk_index, days_old=0):
    """Write the given third of a table's rows to a new Parquet file, in descending key order."""
    table = pq.read_table(table_path(source_dir, table_name))
    key = table.column_names[0]
    chunk_size = len(table) // 3 + 1
    path = Path(table_path(target_dir, table_name)) / f"part [{chunk_index}].parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.sort_by(key)
        .slice(chunk_index * chunk_size, chunk_size)
        .sort_by([(key, "descending")]),
        path,
    )
    os.utime(path, (time.time() - days_old * SECONDS_PER_DAY,) * 2)
    return path


def test_rewritten_source_file_is_detected(spark, awkward_data, tmp_path):
    def open_stream():
        stream_table(
            spark, str(tmp_path), "posts", ["*"], ["post_id"], f"{tmp_path}/copy"
        )

    path = append_table_chunk(awkward_data, tmp_path, "posts", 0)
    open_stream()
    pq.write_table(pq.read_table(table_path(awkward_data, "posts")), path)
    with pytest.raises(ValueError, match="has changed"):
        open_stream()
