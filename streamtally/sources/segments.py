"""Parquet directories that can be streamed in a deterministic order, in bounded micro-batches.

Spark's file source orders files by modification time, which is arbitrary for files written in
parallel. However, if a directory has a streaming file sink metadata log, readers get the files and
their timestamps from that log. A *segment* is therefore written in parallel, with one sorted range
per file, and then committed as a single log entry that records each file's sequence number as its
modification time. File system timestamps are never used.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamtally.session import AQE_PARALLELISM_SETTINGS, default_settings
from streamtally.sources.locations import Location

MAX_BATCH_BYTES_CONF = "spark.streamtally.maxBatchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# File sink metadata log format: directory name, version header and compaction interval.
_METADATA_LOG_DIR = "_spark_metadata"
_METADATA_LOG_VERSION = "v1"
_COMPACTION_INTERVAL = 10

# By default, the file source ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "365000d"
_NOTE_FILE = "_note.txt"
_SEGMENT_FILE_PATTERN = re.compile(r"(/[^/]*=\d+)?/[^/]*$")
_PART_FILE_PATTERN = re.compile(r"(?:=(\d+))?/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$")


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch. A batch always reads at least one file."""
    default = DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MAX_BATCH_BYTES_CONF, str(default)))


def sort_if_requested(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ``df`` globally by ``order``, or return it unchanged if ``order`` is empty."""
    return df.orderBy(*order) if order else df


def stream_files(
    source: Location, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream a Parquet file or directory, oldest file first, regardless of file age."""
    spark, path = source.spark, source.path
    if not source.exists():
        raise FileNotFoundError(f"There is nothing to stream at {path}.")
    if not source.is_folder():
        # The file source rejects a single file path but accepts a glob matching only that file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    options.update(maxBytesPerTrigger=max_batch_bytes(spark), maxFileAge=_MAX_FILE_AGE)
    return spark.readStream.schema(schema).options(**options).parquet(path)


def get_data_file_sizes(source: Location) -> dict[str, int]:
    """Return the size in bytes of each file Spark would read from ``source``, keyed by URI."""
    files_df = source.spark.read.load(
        source.path, "binaryFile", recursiveFileLookup=True
    )
    return dict(files_df.select("_metadata.file_path", "length").collect())


class SegmentStore:
    """A directory of segments that supports one writer at a time."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._list = (folder / _METADATA_LOG_DIR).make_folder()
        compact_files = [
            name for name in self._list.names() if name.endswith(".compact")
        ]
        self._next_entry = max(
            (int(name.partition(".")[0]) for name in compact_files), default=0
        )
        self._files: list[dict] = []
        self._compacted_here: list[Location] = []

    def files(self) -> list[str]:
        """Return the paths of the committed files, in order."""
        while (entry := self._list / self._entry_name()).exists():
            file_statuses = list(map(json.loads, entry.read_text().splitlines()[1:]))
            self._files = (
                file_statuses if self._is_compact() else self._files + file_statuses
            )
            self._next_entry += 1
        return [unquote(file["path"]) for file in self._files]

    def notes(self) -> list[str]:
        """Return the notes of the committed segments."""
        return self._notes_beside(self.files())

    def last_note(self) -> str:
        """Return the note of the latest segment that contains files."""
        return "".join(self._notes_beside(self.files()[-1:]))

    def append(
        self,
        df: DataFrame,
        name: str | None = None,
        part_col: str | None = None,
        note: str = "",
    ) -> None:
        """Append ``df`` atomically. Appending under a previously used ``name`` is a no-op.

        Row order is preserved. If the rows form sorted ranges spread across partitions, pass the
        column holding the range index as ``part_col``.
        """
        name_hash = hashlib.sha256((name or uuid.uuid4().hex).encode()).hexdigest()[:32]
        if any(f"/{name_hash}-" in path for path in self.files()):
            return
        segment = self.folder / f"{name_hash}-{uuid.uuid4().hex[:8]}"
        with default_settings(df.sparkSession, AQE_PARALLELISM_SETTINGS):
            df.write.parquet(segment.path, partitionBy=part_col)
        if note:
            segment.add_text(_NOTE_FILE, note)
        sizes = get_data_file_sizes(segment)
        ordered_uris = enumerate(
            sorted(sizes, key=_part_file_sort_key), len(self._files) + 1
        )
        self._commit(
            [
                _build_metadata_entry(uri, sizes[uri], seq_no)
                for seq_no, uri in ordered_uris
            ]
        )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all committed segments."""
        reader = self.folder.spark.read.schema(schema)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def stream(self, schema: StructType | str) -> DataFrame:
        """Stream existing and future segments in commit order."""
        return stream_files(self.folder, schema, recursiveFileLookup=True)

    def _notes_beside(self, files: Sequence[str]) -> list[str]:
        segments = dict.fromkeys(_SEGMENT_FILE_PATTERN.sub("", path) for path in files)
        note_files = (
            Location(self.folder.spark, segment) / _NOTE_FILE for segment in segments
        )
        return [note_file.read_text() for note_file in note_files if note_file.exists()]

    def _commit(self, new_files: list[dict]) -> None:
        file_statuses = self._files + new_files if self._is_compact() else new_files
        lines = [_METADATA_LOG_VERSION, *map(json.dumps, file_statuses)]
        self._list.add_text(self._entry_name(), "\n".join(lines))
        if self._is_compact():
            self._compacted_here.append(self._list / self._entry_name())
            # Readers need only the latest compact file, but may still be opening the previous one.
            if len(self._compacted_here) > 2:
                self._compacted_here.pop(0).remove()

    def _is_compact(self) -> bool:
        return (self._next_entry + 1) % _COMPACTION_INTERVAL == 0

    def _entry_name(self) -> str:
        return (
            f"{self._next_entry}.compact"
            if self._is_compact()
            else str(self._next_entry)
        )


def _build_metadata_entry(uri: str, size: int, seq_no: int) -> dict:
    unused_fields = {
        "isDir": False,
        "blockReplication": 1,
        "blockSize": size,
        "action": "add",
    }
    return {"path": uri, "size": size, "modificationTime": seq_no, **unused_fields}


def _part_file_sort_key(uri: str) -> tuple[int, ...]:
    return tuple(map(int, _PART_FILE_PATTERN.search(uri).groups(0)))
