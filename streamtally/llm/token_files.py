"""Write and read a corpus as binary files of Simple-8b-encoded token ids.

A file consists of little-endian 64-bit integers:

=========== ================================================================================
words       the encoded token ids of all its documents, concatenated
offsets     the word offset of each block of ``BLOCK_VALUES`` ids, plus the end offset
doc ids     one per document; null ids come last and are stored as 0
doc bounds  the token offset of each document within the file, plus the end offset
trailer     the number of words, blocks, documents and null ids, followed by ``MAGIC``
=========== ================================================================================

A Parquet ``manifest`` lists a dataset's files in order. Tasks write to unique file names and Spark
commits the manifest, so files left by failed or duplicate task attempts are never read.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from streamtally.functions.columns import named
from streamtally.llm import simple8b
from streamtally.llm.arrays import lengths_to_offsets
from streamtally.llm.simple8b import BLOCK_VALUES
from streamtally.llm.tasks import BATCH_BYTES, prepare_workers, slice_by_bytes
from streamtally.llm.tokenizing import TokenizerSpec
from streamtally.operators.sequences import sort_with_salt
from streamtally.session import parallelism
from streamtally.sources.locations import Location

MAGIC = int.from_bytes(b"S8BTOK01", "little")
TOKENS_PER_FILE = 1 << 27
IDS_PER_BATCH = 1 << 20

_MANIFEST_SCHEMA = "first_row long, file string, n_docs long, n_tokens long"
_TRAILER_SIZE = 5


class _EncodedBatch(NamedTuple):
    first_row: int
    doc_ids: pa.Array
    counts: np.ndarray
    ids: np.ndarray


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerSpec,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write in integer document id order.

    ``path`` must be a new folder that all executors can access through PyArrow: a shared mount,
    HDFS, S3 or GCS. Files roll over soon after reaching ``file_tokens`` tokens, never mid-document.

    Null and empty texts produce only ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Every
    row is written, including duplicates. Ties on the id are broken by a hash of the text, and null
    ids sort last. Empty input produces no token files. Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = Location(spark, path).make_folder().uri()
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)

    def encode_batch(
        texts: pa.Array, doc_ids: pa.Array, row_ids: pa.Array
    ) -> _EncodedBatch:
        ids, counts = tokenizer_broadcast.value.encode(texts)
        ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
        return _EncodedBatch(
            row_ids[0].as_py(), pa.concat_arrays([doc_ids]), counts + 1, ids_with_eos
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_bytes = min(BATCH_BYTES, file_tokens)
        encoded_batches = (
            encode_batch(*chunk)
            for batch in batches
            for chunk in slice_by_bytes(batch.columns, slice_bytes)
        )
        while entry := _write_file(
            folder, _take_until_token_limit(encoded_batches, file_tokens)
        ):
            yield pa.RecordBatch.from_pylist([entry])

    df = docs.select(named(text_col).cast("string"), named(id_col).cast("long")).toDF(
        "text", "id"
    )
    df = df.withColumns({"is_null": isnull("id"), "tie": xxhash64("text")})
    ordered = sort_with_salt(df, ["is_null", "id", "tie"])
    numbered = ordered.select(
        make_valid_utf8("text"), "id", monotonically_increasing_id()
    )
    manifest = numbered.toDF("text", "id", "row").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset within the dataset. ``ids`` holds little-endian
    unsigned 32-bit token ids, including the end-of-sequence (EOS) token.
    """
    prepare_workers(spark)
    folder = Location(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            fs, file_path = _resolve_path(folder, entry["file"])
            with fs.open_input_file(file_path) as source:
                yield from TokenFile(source).documents(entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # The manifest has only one row per file, so an unpartitioned window is safe.
    start = F.sum("n_tokens").over(Window.orderBy("first_row")) - col("n_tokens")
    entries = manifest.select("file", start.alias("start")).repartition(
        parallelism(spark)
    )
    return entries.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. Reads and decodes only the requested blocks."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer = self._read(
            max(source.size() // 8 - _TRAILER_SIZE, 0), _TRAILER_SIZE
        ).tolist()
        if trailer[_TRAILER_SIZE - 1 :] != [MAGIC]:
            raise ValueError("This is not a whole token file.")
        n_words, n_blocks, n_docs, n_null_ids, _ = trailer
        index = self._read(n_words, n_blocks + 2 * n_docs + 2)
        self._offsets, ids, self.doc_bounds = np.split(
            index, np.cumsum([n_blocks + 1, n_docs])
        )
        self.doc_ids = pa.array(ids, mask=np.arange(n_docs) >= n_docs - n_null_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the file's token ids from offset ``start`` to ``end`` (exclusive)."""
        block, offset_in_block = divmod(start, BLOCK_VALUES)
        start_word, end_word = self._offsets[[block, -(-end // BLOCK_VALUES)]]
        values = simple8b.decode(
            self._read(start_word, end_word - start_word).view("<u8")
        )
        return values[offset_in_block : offset_in_block + end - start].astype("<u4")

    def documents(self, file_start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``read_tokens`` rows, given this file's token offset in the dataset."""
        batch_starts = np.flatnonzero(
            np.diff(self.doc_bounds[:-1] // IDS_PER_BATCH, prepend=-1)
        )
        for start, end in itertools.pairwise([*batch_starts, len(self.doc_ids)]):
            bounds = self.doc_bounds[start : end + 1]
            offsets = (4 * (bounds - bounds[0])).astype(np.int32)
            token_ids = self.ids(bounds[0], bounds[-1])
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start:end],
                    "start": file_start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
                }
            )

    def _read(self, word_offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._source.read_at(8 * count, 8 * word_offset), "<i8")


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{folder}/{name}".replace("s3a://", "s3://"), safe="/:@")
    )


def _take_until_token_limit(
    batches: Iterator[_EncodedBatch], token_budget: int
) -> Iterator[_EncodedBatch]:
    while token_budget > 0 and (batch := next(batches, None)):
        token_budget -= len(batch.ids)
        yield batch


def _write_file(folder: str, batches: Iterator[_EncodedBatch]) -> dict | None:
    """Stream batches to a new file and return its manifest entry, or None for empty input."""
    if not (first_batch := next(batches, None)):
        return None
    name = f"tokens-{first_batch.first_row:020d}-{uuid.uuid4().hex}.s8b"
    fs, path = _resolve_path(folder, name)
    with fs.open_output_stream(path) as sink:
        n_docs, n_tokens = _write_content(sink, itertools.chain([first_batch], batches))
    return {
        "first_row": first_batch.first_row,
        "file": name,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _write_content(
    sink: pa.NativeFile, batches: Iterable[_EncodedBatch]
) -> tuple[int, int]:
    def write_int64s(values: np.ndarray) -> None:
        sink.write(np.asarray(values).astype("<i8").tobytes())

    def write_blocks(ids: np.ndarray) -> None:
        words, sizes = simple8b.encode(ids)
        write_int64s(words)
        block_sizes.append(sizes)

    block_sizes = []
    doc_ids = []
    counts = []
    pending_ids = np.zeros(0, np.uint32)
    for batch in batches:
        ids = np.concatenate([pending_ids, batch.ids])
        full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_VALUES])
        write_blocks(full_blocks)
        doc_ids.append(batch.doc_ids)
        counts.append(batch.counts)
    write_blocks(pending_ids)

    offsets, doc_bounds = (
        lengths_to_offsets(np.concatenate(sizes)) for sizes in (block_sizes, counts)
    )
    doc_ids = pa.concat_arrays(doc_ids)
    trailer = [offsets[-1], len(offsets) - 1, len(doc_ids), doc_ids.null_count, MAGIC]
    for section in offsets, doc_ids.fill_null(0), doc_bounds, trailer:
        write_int64s(section)
    return len(doc_ids), int(doc_bounds[-1])
