"""Assign consecutive sequence numbers and replay a numbered table in a loop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from streamtally.functions.numeric import floor_div
from streamtally.operators.series import RunningAggregate, Series
from streamtally.operators.slicing import find_slice_boundaries
from streamtally.session import parallelism, stage

# Maximum number of rows that a single input row is exploded into within one task.
EXPANSION_CHUNK = 10_000


def assign_sequence(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    keys: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Assign consecutive sequence numbers from ``start``, per key or across the whole table.

    Rows that tie on ``order`` should be exact duplicates. Each gets a unique number, and even
    very large groups of duplicates are distributed across tasks.
    """
    series = Series.of(rows, keys, order)
    if not series.has_long_tie:
        numbered = series.with_running({name: RunningAggregate.sum(lit(1))}).to_frame()
    else:
        row_counts = stage(rows.groupBy(*rows.columns).agg(count("*").alias("_copies")))
        ranges = Series.of(row_counts, keys, order).with_running(
            {"_last": RunningAggregate.sum("_copies")}
        )
        last = col("_last")
        numbered = expand_range(
            ranges.to_frame(), last - col("_copies") + 1, last, name
        )
    return numbered.select(*rows.columns, (col(name) + (start - 1)).alias(name))


def assign_sequence_for_write(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    slice_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Number each key's rows from 0 by a unique ``order``, ready for an ordered write.

    A single shuffle arranges each key's rows into sorted slices, numbered by ``slice_col``.
    """
    numbered = Series.of(rows, keys, order).with_running(
        {name: RunningAggregate.sum(lit(1))}
    )
    return numbered.to_frame(slice_col).withColumn(name, col(name) - 1)


def running_count(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a running count per key, including the current row."""
    return assign_sequence(rows, order, name, keys, start=1)


def sort_with_salt(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort rows, salting heavily duplicated ones that a plain sort would send to a single task."""
    boundaries = find_slice_boundaries(rows, [], order, lookback=0)
    if boundaries and boundaries.has_long_tie:
        return assign_sequence(rows, order, "_place").orderBy("_place").drop("_place")
    return rows.orderBy(*order)


def expand_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row over the inclusive range ``first`` to ``last``, distributed across tasks."""
    chunk_start = col("_chunk")
    return (
        rows.withColumn("_chunk", explode(sequence(first, last, lit(EXPANSION_CHUNK))))
        .repartition(parallelism(rows.sparkSession))
        .withColumn(
            name,
            explode(
                sequence(chunk_start, least(chunk_start + EXPANSION_CHUNK - 1, last))
            ),
        )
        .drop("_chunk")
    )


def replay(
    numbered: DataFrame, position_col: str, n_rows: int, ticks: range
) -> DataFrame:
    """Replay the table in a loop and return the rows at ``ticks``, with ``tick`` and ``pass_no``.

    ``position_col`` numbers the ``n_rows`` rows from 0. Ticks are derived from each row's position,
    so the table is scanned once with no join, regardless of the number of passes.
    """
    position = col(position_col)
    length = max(n_rows, 1)
    if len(ticks) < n_rows:
        # A simple range predicate can be pushed down to skip unneeded files and row groups.
        start = ticks.start % length
        end = start + len(ticks)
        numbered = numbered.filter(
            ((position >= start) & (position < end)) | (position < end - length)
        )

    first_pass = floor_div(ticks.start - position + length - 1, length)
    last_pass = floor_div(ticks.stop - position - 1, length)
    if len(ticks) > length * EXPANSION_CHUNK:
        passes = expand_range(numbered, first_pass, last_pass, "pass_no")
    else:
        passes = numbered.withColumn(
            "pass_no", explode(sequence(first_pass, last_pass))
        )
    return passes.withColumn("tick", col("pass_no") * length + position)
