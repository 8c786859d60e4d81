"""DataFrame helpers that are safe to use with arbitrary column names."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from streamtally.functions.columns import ColumnOrName, named, evaluate_once
from streamtally.functions.numeric import floor_div
from streamtally.operators.series import RunningAggregate, Series

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# The Bloom filter is broadcast as one row per 64-bit word. Each key sets bits in a single word.
FILTER_WORDS = MAX_BROADCAST_BYTES // 32
FILTER_BITS_PER_KEY = 3
# Beyond this many keys, the false positive rate reaches about 50%.
MAX_FILTER_KEYS = 32 * FILTER_WORDS


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``. The comparison is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def pack_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_cols``, avoiding name collisions."""
    return rows.select(
        struct(*map(named, rows.columns)).alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_columns(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and also select ``extra_cols``."""
    field_names = exclude_names(packed.schema["row"].dataType.names, extra_cols)
    # Selecting a subset of the fields above two generators breaks Spark's nested column pruning.
    unpruned = packed.withColumn("row", evaluate_once(col("row")))
    return unpruned.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def uniform(*cols: ColumnOrName) -> Column:
    """Hash ``cols`` to a uniform value strictly between 0 and 1, deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2.0**52


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is small; otherwise joins shuffle it."""
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    row_bytes: Column | int,
    keep_all: bool,
) -> DataFrame:
    """Join wide ``rows`` to a materialised lookup table that matches few of their ``keys``.

    The join keys must have the same types on both sides. This is a left join if ``keep_all`` is
    set, and an inner join otherwise. A small lookup table is broadcast. For a larger one, a Bloom
    filter of its keys is broadcast and only the rows that pass are shuffled. A table that would
    saturate the filter falls back to a regular join. All three strategies give the same result.
    """
    how = "left" if keep_all else "inner"
    n_keys, total_bytes = lookup.agg(count("*"), F.sum(lit(row_bytes))).first()
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), keys, how)
    if n_keys > MAX_FILTER_KEYS:
        return rows.join(lookup, keys, how)
    candidates, unmatched = split_by_key_filter(rows, lookup, keys)
    joined = candidates.join(lookup, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True) if keep_all else joined
    )


def split_by_key_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches in ``lookup``.

    Uses a broadcast Bloom filter on ``keys``, so ``rows`` is not shuffled.
    """

    def hash_keys(salt: int, n_buckets: int) -> Column:
        return pmod(xxhash64(*keys, lit(salt)), lit(n_buckets)).cast("int")

    one = lit(1).cast("long")
    word_idx = hash_keys(-1, FILTER_WORDS)
    bits = (
        call_function("shiftleft", one, hash_keys(n, 64))
        for n in range(FILTER_BITS_PER_KEY)
    )
    mask = functools.reduce(Column.bitwiseOR, bits)
    bloom = lookup.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    probed = pack_columns(rows, word=word_idx, mask=mask).join(
        broadcast(bloom), "word", "left"
    )
    might_match = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return probed.filter(might_match).select("row.*"), probed.filter(
        ~might_match
    ).select("row.*")


def with_bounded_shards(
    rows: DataFrame, order: Sequence[str], size: str, limit: int
) -> DataFrame:
    """Add a ``shard`` ID. Each shard's total size, excluding its last row, is below ``limit``."""
    cumulative = (
        Series.of(rows, [], order)
        .with_running({"shard": RunningAggregate.sum(size)})
        .to_frame()
    )
    return cumulative.withColumn("shard", floor_div(col("shard") - col(size), limit))
