"""Near-duplicate detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

Fingerprints are deduplicated first, so any number of exact duplicates costs one row. The top of
the tree is fitted on a bounded sample and routes each fingerprint to its own shard and to those
whose boundary it overlaps. Each task extends the tree within a shard and emits at most one edge
per fingerprint. The sample affects only the partitioning, not which fingerprints are connected.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, xxhash64

from streamtally.functions.columns import named
from streamtally.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from streamtally.llm.frames import (
    broadcast_if_small,
    pack_columns,
    uniform,
    unpack_columns,
)
from streamtally.llm.tasks import prepare_workers, with_kernel_columns
from streamtally.llm.vantage import BITS, ShardTree, find_component_roots
from streamtally.llm.words import LOWER_CASED, Words
from streamtally.operators.components import find_connected_components
from streamtally.operators.joins import null_safe_join
from streamtally.session import parallelism, stage

SAMPLES_PER_SHARD = 64

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE = 255


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprinting and clustering.

    Shingles of ``shingle`` words are hashed by XXH64 with ``seed``. Fingerprints are linked if
    their Hamming distance is at most ``max_distance``.

    The other settings affect only the execution plan. Shards are sized to match the cluster's
    parallelism within the ``shard_rows`` bounds, and the shard tree is fitted on at most
    ``max_sample`` fingerprints.
    """

    shingle: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_rows: tuple[int, int] = (1024, 1024 * 1024)
    max_sample: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 <= self.max_distance <= BITS:
            raise ValueError(
                f"A shingle needs a word, and max_distance runs from 0 to {BITS}."
            )


def with_fingerprint(
    docs: DataFrame, rule: SimHashSettings = SimHashSettings(), text: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lower-cased. Every occurrence of a shingle
    is counted. A text shorter than the shingle size is one shingle; a text with no words gets 0.
    """
    kernel = functools.partial(_compute_fingerprints, rule)
    return with_kernel_columns(
        docs, kernel, "fingerprint long", named(text).cast("string")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimHashSettings = SimHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Null
    and empty texts have fingerprint 0 and are matched normally. Long texts are never truncated.
    Duplicate rows get identical results. ``component_id`` is null only if every id in the group is
    null. Empty input produces empty output, and other columns are not read.
    """
    members = _assign_group_roots(docs, rule, doc_id, text)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return null_safe_join(members, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimHashSettings = SimHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id, nulls last."""
    first = F.min(struct(isnull("doc_id"), "doc_id", "text_hash")).alias("first")
    canonical_docs = (
        _assign_group_roots(docs, rule, doc_id, text).groupBy("root").agg(first)
    )
    canonical_keys = canonical_docs.select(
        struct("first.doc_id", "first.text_hash").alias("key")
    )
    join_key = struct(
        named(doc_id).alias("doc_id"), xxhash64(named(text)).alias("text_hash")
    )
    # Each task deduplicates locally before the shuffle. The inner join reuses that shuffle as
    # long as both join keys have exactly the same type, including field nullability.
    join_key = join_key.cast(canonical_keys.schema["key"].dataType)
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        pack_columns(docs, key=join_key)
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
    )
    return unpack_columns(deduplicated.join(canonical_keys, "key"))


def cluster_fingerprints(
    fingerprints: DataFrame, rule: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Map each linked ``fingerprint`` to its connected component's ``root``, omitting the roots."""
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    unique_fingerprints = stage(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    tree = spark.sparkContext.broadcast(_fit_shard_tree(unique_fingerprints, rule))

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, points in tree.value.route(_to_uint64(batch["fingerprint"])):
                columns = [np.full(len(points), shard), points.view(np.int64)]
                yield pa.record_batch(columns, ["shard", "fingerprint"])

    def build_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(_to_uint64(shard["fingerprint"]))
        roots = find_component_roots(points, rule.max_distance)
        endpoints = np.stack([points, roots]).view(np.int64)[:, points != roots]
        return pa.table({"high": endpoints.max(axis=0), "low": endpoints.min(axis=0)})

    routed = unique_fingerprints.mapInArrow(
        route_to_shards, "shard long, fingerprint long"
    )
    shards = routed.repartition(parallelism(spark), "shard").groupBy("shard")
    edges = shards.applyInArrow(build_edges, "high long, low long")
    return find_connected_components(edges).toDF("fingerprint", "root")


def _assign_group_roots(
    docs: DataFrame, rule: SimHashSettings, doc_id: str, text: str
) -> DataFrame:
    texts = docs.select(named(doc_id), named(text)).toDF("doc_id", "text")
    hashed = with_fingerprint(texts.withColumn("text_hash", xxhash64("text")), rule)
    hashed = stage(hashed.drop("text"), "fingerprints")
    roots = broadcast_if_small(cluster_fingerprints(hashed, rule), 32)
    members = hashed.join(roots, "fingerprint", "left")
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _fit_shard_tree(unique_fingerprints: DataFrame, rule: SimHashSettings) -> ShardTree:
    n_rows, (min_rows, max_rows) = max(1, unique_fingerprints.count()), rule.shard_rows
    shard_rows = min(
        max(n_rows / parallelism(unique_fingerprints.sparkSession), min_rows), max_rows
    )
    fraction = min(SAMPLES_PER_SHARD / shard_rows, rule.max_sample / n_rows)
    sample = (
        unique_fingerprints.filter(uniform("fingerprint") < fraction)
        .limit(rule.max_sample)
        .toArrow()
    )
    return ShardTree.fit(
        _to_uint64(sample["fingerprint"]), rule.max_distance, SAMPLES_PER_SHARD
    )


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _compute_fingerprints(rule: SimHashSettings, texts: pa.Array) -> tuple[np.ndarray]:
    words = Words(texts, LOWER_CASED)
    widths = np.minimum(words.counts, rule.shingle)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    start_indices = concat_ranges(words.bounds[:-1], n_shingles)

    # Join all words with single spaces so that every shingle is a slice of the same buffer.
    joined = words.join(np.arange(len(words)), [len(words)])[0].as_buffer().to_pybytes()
    offsets = lengths_to_offsets(words.sizes + 1)
    starts = offsets[start_indices]
    ends = offsets[start_indices + np.repeat(widths, n_shingles)] - 1
    shingles = [
        joined[start:end] for start, end in zip(starts.data, ends.data, strict=True)
    ]
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(rule.seed))

    bit_counts = _count_bits(np.fromiter(hashes, np.uint64, len(shingles)), n_shingles)
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return (bits.view("<i8").ravel(),)


def _count_bits(hashes: np.ndarray, hash_counts: np.ndarray) -> np.ndarray:
    """Count how many of each text's hashes have each bit set.

    Each addition updates eight one-byte counters packed into a 64-bit word. Hashes are summed in
    chunks of at most 255 so that the counters cannot overflow.
    """
    n_chunks = -(-hash_counts // _MAX_BYTE)
    chunk_starts = np.repeat(
        lengths_to_offsets(hash_counts)[:-1], n_chunks
    ) + _MAX_BYTE * concat_ranges(0, n_chunks)
    bit_counts = np.empty((len(chunk_starts), BITS), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts[:, bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    return row_sums(bit_counts, lengths_to_offsets(n_chunks))
