"""Read WARC web archives (ISO 28500) into one row per record."""

from __future__ import annotations

import gzip
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    instr,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
)

from streamtally.functions.columns import named
from streamtally.llm.tasks import BATCH_BYTES, prepare_workers

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,9})\s*$", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n|\Z")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "head": pa.binary(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


class _RawRecord(NamedTuple):
    head: bytes = b""
    http_head: bytes | None = None
    payload: bytes | None = None
    damage: str | None = None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records at ``path``. Each task holds one file's raw bytes at a time."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives_df: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse a column of plain or gzipped archives into one row per record.

    Returns ``warc_type``, ``record_id``, ``target_uri``, ``captured_at``, ``profile``,
    ``truncated``, the HTTP ``status`` and ``headers`` (in order, with lowercase names), the raw
    ``payload``, and ``damage``. Missing or unparseable fields are null. Each corrupt section
    produces a row with the reason in ``damage``, and parsing resumes at the next record. Null and
    empty archives produce no rows, and archives are not deduplicated. Other columns are not read.
    """
    prepare_workers(archives_df.sparkSession)
    records_df = archives_df.select(
        named(content_col).cast("binary").alias("content")
    ).mapInArrow(
        _parse_archive_batches,
        "head binary, http_head binary, payload binary, damage string",
    )
    unfolded_headers = {
        name: regexp_replace(
            make_valid_utf8(col(name).cast("string")), r"\r?\n[ \t]+", " "
        )
        for name in ("head", "http_head")
    }

    def extract_field(name: str) -> Column:
        values = regexp_extract_all("head", lit(rf"(?imd)^{name}:([^\r\n]*)"))
        return btrim(get(values, 0), lit(" \t"))

    def parse_header(line: Column) -> Column:
        name = lower(trim(substring_index(line, ":", 1)))
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    header_lines = regexp_extract_all("http_head", lit(r"\n([^:\r\n]+:[^\r\n]*)"))
    return records_df.withColumns(unfolded_headers).select(
        lower(extract_field("WARC-Type")).alias("warc_type"),
        extract_field("WARC-Record-ID").alias("record_id"),
        btrim(extract_field("WARC-Target-URI"), lit("<>")).alias("target_uri"),
        try_to_timestamp(extract_field("WARC-Date")).alias("captured_at"),
        extract_field("WARC-Profile").alias("profile"),
        col("head").rlike("(?imd)^WARC-(Truncated|Segment-Number):").alias("truncated"),
        regexp_extract("http_head", r"^\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        transform(header_lines, parse_header).alias("headers"),
        "payload",
        "damage",
    )


def _parse_archive_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    archives = (value.as_py() or b"" for batch in batches for value in batch["content"])
    pending, n_bytes = [], 0
    for record in itertools.chain.from_iterable(map(_iter_raw_records, archives)):
        pending.append(record)
        n_bytes += sum(map(len, filter(None, record)))
        if n_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*pending, strict=True)), _RAW_RECORD_SCHEMA)
            pending, n_bytes = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending, strict=True)), _RAW_RECORD_SCHEMA)


def _iter_raw_records(archive: bytes) -> Iterator[_RawRecord]:
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    record = _RawRecord()
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield (record := _read_record(stream))
            elif line.strip() and not record.damage:
                yield (record := _RawRecord(damage="text outside a record"))
    except (OSError, EOFError, zlib.error):
        yield _RawRecord(damage="broken compression")


def _read_record(stream: BinaryIO) -> _RawRecord:
    warc_header = b"".join(itertools.takewhile(bytes.strip, stream))
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(warc_header)):
        return _RawRecord(warc_header, damage="no usable length")
    block = stream.read(int(length_match[1]))
    parse_error = "cut short" if len(block) < int(length_match[1]) else None
    if not block.startswith(b"HTTP/"):
        return _RawRecord(warc_header, None, block, parse_error)
    separator = _BLANK_LINE_PATTERN.search(block)
    return _RawRecord(
        warc_header, block[: separator.start()], block[separator.end() :], parse_error
    )
