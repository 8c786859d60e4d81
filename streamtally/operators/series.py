"""Ordered window operations that stay parallel when the data is skewed toward a few series.

A standard window processes an entire series in one task. This module splits oversized series into
slices by sort order. Windows are then evaluated per slice, with only a small amount of data passed
between slices:

* a running aggregate receives the aggregate of the preceding slices, one row per slice;
* a trailing window receives copies of the rows just before the slice boundary.

Results are exact regardless of the boundaries. If no series is oversized, this reduces to a
standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from streamtally.functions.columns import ColumnOrName
from streamtally.operators.joins import null_safe_join
from streamtally.operators.slicing import IS_CUT, IS_LENT, SLICE, find_slice_boundaries


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current row and all preceding rows in its series. Nulls are ignored.

    ``exclusive`` excludes the current row. ``backward`` aggregates the following rows instead.
    """

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    exclusive: bool = False
    backward: bool = False

    @classmethod
    def sum(cls, value: ColumnOrName, **kwargs: bool) -> RunningAggregate:
        """Create a running sum."""
        return cls(
            value,
            F.sum,
            lambda left, right: coalesce(left + right, left, right),
            **kwargs,
        )

    @classmethod
    def min(cls, value: ColumnOrName, **kwargs: bool) -> RunningAggregate:
        """Create a running minimum."""
        return cls(value, F.min, least, **kwargs)

    @classmethod
    def max(cls, value: ColumnOrName, **kwargs: bool) -> RunningAggregate:
        """Create a running maximum."""
        return cls(value, F.max, greatest, **kwargs)


@dataclass(frozen=True)
class Series:
    """A DataFrame holding one ordered series per key, with oversized series split into slices.

    Add columns with ``with_running`` and ``with_trailing``, then call ``to_frame``. Running
    aggregates can reference only source columns, not derived ones.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    source: DataFrame
    rows: DataFrame
    is_cut: bool = False
    has_long_tie: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int = 0
    ) -> Series:
        """Split ``df`` into slices. Eagerly counts and samples the key and order columns.

        ``order`` is ascending, nulls first. Tied rows stay in the same slice, in unspecified order.
        Empty ``keys`` means a single series. ``lookback`` is the maximum number of preceding rows
        a trailing window may read.
        """
        keys, order = tuple(keys), tuple(order)
        boundaries = find_slice_boundaries(df, keys, order, lookback)
        if boundaries is None:
            unsliced_df = df.withColumn(SLICE, lit(0))
            return cls(keys, order, unsliced_df, unsliced_df)
        sliced_df = boundaries.apply(df)
        return cls(keys, order, sliced_df, sliced_df, True, boundaries.has_long_tie)

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, SLICE)

    def window(self, backward: bool = False) -> WindowSpec:
        """Return an ordered window spec partitioned by slice."""
        return _ordered_window(self.slice_keys, self.order, backward)

    def cut_rows(self) -> DataFrame:
        """Return the source rows of the series that were split."""
        return self.source.filter(col(IS_CUT))

    def with_trailing(
        self, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Series:
        """Add window expressions that read at most ``lookback`` preceding rows."""
        window_cols = dict(build_columns(self.window()))
        if not self.is_cut:
            return replace(self, rows=self.rows.withColumns(window_cols))
        slice_offsets = when(col(IS_LENT), lit([0, 1])).otherwise(lit([0]))
        df = (
            self.rows.withColumn("_shift", explode(slice_offsets))
            .withColumn(SLICE, col(SLICE) + col("_shift"))
            .withColumns(window_cols)
        )
        return replace(self, rows=df.filter(col("_shift") == 0).drop("_shift"))

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> Series:
        """Add running aggregates."""
        partial_aggs = {
            name: spec.aggregate(spec.value).over(
                _cumulative_window(self.window(spec.backward), spec.exclusive)
            )
            for name, spec in aggregates.items()
        }
        df = self.rows.withColumns(partial_aggs)
        if self.is_cut:
            # Safe to broadcast: at most two rows per boundary, and the sample size limits the
            # number of boundaries.
            carryover_df = broadcast(self._carried_into_slices(aggregates))
            merged_aggs = {
                name: spec.merge(col(name), col("_carried")[name])
                for name, spec in aggregates.items()
            }
            df = null_safe_join(df, carryover_df, self.slice_keys, "left").withColumns(
                merged_aggs
            )
        return replace(self, rows=df.drop("_carried"))

    def with_lookup(self, add_columns: Callable[[DataFrame], DataFrame]) -> Series:
        """Add columns with a row-preserving transformation, evaluated only in the final pass."""
        return replace(self, rows=add_columns(self.rows))

    def to_frame(self, slice_column: str | None = None) -> DataFrame:
        """Return the DataFrame with its added columns, optionally including the slice index."""
        df = self.rows.withColumnRenamed(SLICE, slice_column or SLICE)
        return df.drop(SLICE, IS_CUT, IS_LENT)

    def _carried_into_slices(
        self, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        slice_totals_df = (
            self.cut_rows()
            .groupBy(*self.slice_keys)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        carryover_cols = [
            spec.aggregate(name)
            .over(
                _cumulative_window(
                    _ordered_window(self.keys, [SLICE], spec.backward), exclusive=True
                )
            )
            .alias(name)
            for name, spec in aggregates.items()
        ]
        return slice_totals_df.select(
            *self.slice_keys, struct(*carryover_cols).alias("_carried")
        )


def _ordered_window(
    keys: Sequence[str], order: Sequence[str], backward: bool
) -> WindowSpec:
    direction = desc if backward else asc
    return Window.partitionBy(*keys).orderBy(*(direction(name) for name in order))


def _cumulative_window(window: WindowSpec, exclusive: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )
