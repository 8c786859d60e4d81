"""Range partitioning of oversized ordered series into slices that can be processed in parallel.

A bounded sample identifies the series that are too large for one task and their slice boundaries.
The boundaries are embedded in the plan as literals, so slice assignment is deterministic across
task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from streamtally.functions.columns import ColumnOrName
from streamtally.functions.text import null_to_empty
from streamtally.session import parallelism

MAX_UNCUT_ROWS = "spark.streamtally.maxUncutRows"
DEFAULT_MAX_UNCUT_ROWS = 20_000
# Slices are hash partitioned, so the load is balanced only if each task gets many of them.
SLICES_PER_TASK = 16
# Split a series once it reaches this fraction of the target rows per task.
LONG_SHARE_OF_TASK = 0.25
SAMPLES_PER_SLICE = 16
# Limits the sample size, and therefore the boundary count and every table with one row per slice.
MAX_SAMPLE_ROWS = 400_000
# A single task sorts the sample, so sample fewer rows when the sort keys contain long strings.
MAX_SAMPLE_BYTES = 128 * 1024 * 1024

SLICE = "_slice"
IS_CUT = "_is_cut"
IS_LENT = "_is_lent"

_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries of oversized series, as JSON-encoded sort keys (key and order columns).

    ``last`` holds the inclusive upper bound of each slice, in order. The matching ``lent`` entry
    marks the start of the overlap: the rows that the next slice also needs. ``has_long_tie`` means
    that a single sort key fills an entire slice, which cannot be split further.
    """

    keys: Sequence[str]
    position: StructType
    key_hashes: list[int]
    last: list[str]
    lent: list[str]
    has_long_tie: bool

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``IS_CUT``, ``IS_LENT`` and ``SLICE`` (the number of boundaries below the row).

        Uses a binary search with one projection per level, which Spark compiles into the scan.
        """
        sort_key = struct(*self.position.names)
        node = col(SLICE)
        is_split = col(IS_CUT)
        rows = rows.withColumn(IS_CUT, _key_hash(self.keys).isin(self.key_hashes))
        rows = rows.withColumn(SLICE, lit(0))
        for height in reversed(range(len(self.last).bit_length())):
            level_bounds = self._literal(self.last[2**height - 1 :: 2 ** (height + 1)])
            exceeds_bound = is_split & (get(level_bounds, node) < sort_key)
            rows = rows.withColumn(
                SLICE, 2 * node + when(exceeds_bound, 1).otherwise(0)
            )
        return rows.withColumn(
            IS_LENT, is_split & (get(self._literal(self.lent), node) <= sort_key)
        )

    def _literal(self, sort_keys: list[str]) -> Column:
        json_array = lit(f"[{','.join(sort_keys)}]")
        return from_json(json_array, ArrayType(self.position), _EXACT_TIMES)


def find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> SliceBoundaries | None:
    """Return the slice boundaries, or None if no series is oversized.

    Eagerly counts and samples ``rows``. The sorted sample is divided into one range per slice, and
    an oversized series is split at the end of each range that contains only that series. The
    overlap covers the last ``lookback`` sampled rows of a range and all unsampled rows between
    them, so it always has enough rows.
    """
    spark = rows.sparkSession
    sort_keys_df = rows.select(*keys, *order)
    n_rows, n_bytes = sort_keys_df.agg(
        count("*"), F.sum(_estimate_variable_width_bytes(sort_keys_df))
    ).first()
    max_sample_size = min(
        n_rows, MAX_SAMPLE_ROWS, MAX_SAMPLE_BYTES * n_rows // (n_bytes or 1)
    )
    split_threshold = max(
        1, int(spark.conf.get(MAX_UNCUT_ROWS, str(DEFAULT_MAX_UNCUT_ROWS)))
    )
    n_tasks = min(parallelism(spark), math.ceil(n_rows / split_threshold))
    stride = SAMPLES_PER_SLICE + 4 * lookback
    n_slices = min(SLICES_PER_TASK * n_tasks, max_sample_size // stride)
    if n_rows <= split_threshold or n_slices < 2:
        return None

    def get_range_bounds(end: Column) -> Column:
        offsets = {"last": 1, "lent": max(lookback, 1), "first": stride}
        return struct(
            *(get("sorted", end - n).alias(name) for name, n in offsets.items())
        )

    def collect_as_json(field: str) -> Column:
        bounds = sort_array(collect_list(struct("last", "lent")))
        return transform(
            bounds, lambda bound: to_json(bound[field], _EXACT_TIMES)
        ).alias(field)

    sample_df = sort_keys_df.sample(n_slices * stride / n_rows, seed=0).agg(
        sort_array(collect_list(struct(*sort_keys_df.columns))).alias("sorted")
    )
    range_ends = sequence(lit(stride), size("sorted") + stride, lit(stride))
    first, last = col("first"), col("last")
    ranges_df = sample_df.select(
        inline(transform(range_ends, get_range_bounds))
    ).filter(last.isNotNull())
    for key in keys:
        ranges_df = ranges_df.filter(first[key].eqNullSafe(last[key]))
    if lookback:
        # Rows tied with the range start may be in an earlier slice, so cannot serve as overlap.
        ranges_df = ranges_df.filter(first < col("lent"))
    ranges_df = ranges_df.withColumn("key_hash", _key_hash([last[key] for key in keys]))
    if keys:
        ranges_df = ranges_df.withColumn(
            "n", count("*").over(Window.partitionBy("key_hash"))
        )
        ranges_df = ranges_df.filter(
            col("n") >= LONG_SHARE_OF_TASK * n_slices / n_tasks
        )
    result = ranges_df.agg(
        collect_set("key_hash").alias("key_hashes"),
        collect_as_json("last"),
        collect_as_json("lent"),
        bool_or(first == last).alias("has_long_tie"),
    ).first()
    return (
        SliceBoundaries(keys, sort_keys_df.schema, **result.asDict())
        if result.last
        else None
    )


def _estimate_variable_width_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of each row's variable-width columns."""
    variable_types = StringType | BinaryType | ArrayType | StructType
    names = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, variable_types)
    ]
    return sum(
        (octet_length(null_to_empty(col(name).cast("string"))) for name in names),
        lit(0),
    )


def _key_hash(keys: Sequence[ColumnOrName]) -> Column:
    return xxhash64(*keys) if keys else lit(0)
