"""Exact and approximate message counts per key.

Keys are compared exactly, and null is treated as a distinct key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from streamtally.functions.text import normalize_match_key
from streamtally.operators.dedup import keep_last
from streamtally.operators.messages import field, parse_json, reject
from streamtally.operators.ranking import DEFAULT_TOP_K, top_k_with_share

# A theta sketch with 2^14 entries is exact below that cardinality and within about 0.8% above it.
THETA_SKETCH_BITS = 14
# The error of a frequent-items sketch is less than 3.5 / counters of the total row count. This
# many counters per candidate key keeps the error below 4% of the requested share.
COUNTERS_PER_HEAVY_KEY = 100


def with_counting_key(
    messages: DataFrame, key: str, default: str = "unknown"
) -> DataFrame:
    """Extract the JSON field ``key`` as a string column, using ``default`` if it is absent.

    Explicit nulls are preserved. Array and object values are rejected as ``unusable_key``.
    """
    parsed = parse_json(messages).withColumn(key, field(key).text(absent=default))
    return reject(
        parsed, field(key).json_type().isin("array", "object"), "unusable_key"
    )


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Count ``messages`` per key in a batch or streaming DataFrame."""
    return df.groupBy(*keys).agg(count("*").alias("messages"))


def latest_per_normalized_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Return the latest row per key, ignoring case and surrounding whitespace.

    ``n_rows`` is the row count per normalized key, and ``spellings`` counts its distinct raw keys.
    """
    latest_per_raw_key = keep_last(df, [key], order, _rows=count("*"))
    return keep_last(
        latest_per_raw_key,
        [normalize_match_key(key)],
        order,
        n_rows=F.sum("_rows"),
        spellings=count("*"),
    ).drop("_rows")


def top_keys_by_day(
    df: DataFrame, key: str, day_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each day's top ``k`` keys by count, with ``messages_to_date`` and daily share."""
    # Pre-aggregation limits the window to one row per key and day, regardless of message volume.
    cumulative_count = F.sum("messages").over(Window.partitionBy(key).orderBy(day_col))
    daily = count_by_key(df, day_col, key).withColumn(
        "messages_to_date", cumulative_count
    )
    return top_k_with_share(daily, key, "messages", [day_col], k).select(
        day_col, "place", key, "messages", "messages_to_date", "share_pct"
    )


def approx_distinct_by_day(df: DataFrame, key: str, day_col: str) -> DataFrame:
    """Count ``messages`` per day and estimate the distinct ``keys`` and ``keys_to_date``.

    The sketch retains the lowest hashes, so the estimates depend only on the set of keys, not on
    their frequency or order.
    """
    # Hash the key first so that empty strings are counted; the sketch would otherwise skip them.
    daily = df.groupBy(day_col).agg(
        count("*").alias("messages"),
        theta_sketch_agg(xxhash64(key), THETA_SKETCH_BITS).alias("sketch"),
    )
    # The unpartitioned window processes only one fixed-size sketch per day.
    merged_sketch = theta_union_agg("sketch", THETA_SKETCH_BITS).over(
        Window.orderBy(day_col)
    )
    return daily.select(
        day_col,
        "messages",
        theta_sketch_estimate("sketch").alias("keys"),
        theta_sketch_estimate(merged_sketch).alias("keys_to_date"),
    )


def approx_heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Find all keys that account for at least ``share`` of the rows, using fixed memory.

    ``messages`` is approximate and ``total`` is exact. Keys slightly below ``share`` may appear.
    """
    if not 0.001 <= share <= 1:
        raise ValueError(f"The share must lie between 0.001 and 1, not {share}.")
    cutoff = 0.9 * share
    n_candidates = math.ceil(1 / cutoff)
    n_counters = n_candidates * COUNTERS_PER_HEAVY_KEY
    top_keys = call_function(
        "approx_top_k", col(key), lit(n_candidates), lit(n_counters)
    )
    return (
        df.agg(top_keys.alias("heaviest"), count("*").alias("total"))
        .select(inline("heaviest").alias(key, "messages"), "total")
        .filter(col("messages") >= cutoff * col("total"))
    )
