"""Exponential moving average (EMA) for series of any length.

The EMA is a recurrence that no window function can express. Because it is linear, each slice maps
its incoming average to ``decay * average + gain``. Both coefficients are simple aggregates, and
composing them gives the initial value for each slice of an oversized series. All slices are then
smoothed in parallel, in Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    row_number,
    when,
)

from streamtally.operators.joins import null_safe_join
from streamtally.operators.series import Series
from streamtally.operators.slicing import SLICE

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_exponential_moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    span: int = 5,
) -> DataFrame:
    """Add the EMA as ``smoothed``, using a smoothing factor of ``2 / (span + 1)``.

    Each series is seeded with its first value. Values must be finite.
    """
    if span < 1:
        raise ValueError(f"The span must be at least 1, not {span}.")
    alpha = 2 / (span + 1)
    series = Series.of(df, keys, order, lookback=1)
    if series.is_cut:
        # Safe to broadcast: one row per slice, and the number of slices is bounded.
        start_values_df = broadcast(
            _compute_slice_start_values(series, value_col, alpha)
        )
        seeded_df = null_safe_join(
            series.rows, start_values_df, series.slice_keys, "left"
        )
    else:
        seeded_df = series.rows.withColumn("_start", lit(None).cast("double"))

    is_first = row_number().over(series.window()) == 1
    weighted_value = alpha * col(value_col)
    initial_ema = coalesce(weighted_value + (1 - alpha) * col("_start"), col(value_col))
    coefficients_df = seeded_df.select(
        *df.columns,
        when(is_first, 0.0).otherwise(1 - alpha).alias("_decay"),
        when(is_first, initial_ema).otherwise(weighted_value).alias("_gain"),
    )
    return _solve_recurrence(coefficients_df, "smoothed")


def _compute_slice_start_values(
    series: Series, value_col: str, alpha: float
) -> DataFrame:
    """Compute each slice's final EMA and return it as ``_start`` for the next slice."""

    def compute_decay(n_rows: Column) -> Column:
        return F.pow(lit(1 - alpha), n_rows)

    n_following = row_number().over(series.window(backward=True)) - 1
    slice_aggs_df = (
        series.cut_rows()
        .withColumn("_after", n_following)
        .groupBy(*series.slice_keys)
        .agg(
            compute_decay(count("*")).alias("decay"),
            F.sum(alpha * col(value_col) * compute_decay(col("_after"))).alias("gain"),
            max_by(value_col, "_after").alias("first_value"),
        )
    )
    is_first = row_number().over(Window.partitionBy(*series.keys).orderBy(SLICE)) == 1
    decay, gain = col("decay"), col("gain")
    coefficients_df = slice_aggs_df.select(
        *series.slice_keys,
        when(is_first, 0.0).otherwise(decay).alias("_decay"),
        when(is_first, decay * col("first_value") + gain)
        .otherwise(gain)
        .alias("_gain"),
    )
    return _solve_recurrence(coefficients_df, "_start").withColumn(
        SLICE, col(SLICE) + 1
    )


def _solve_recurrence(coefficients_df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col = _decay * (previous row's result) + _gain``, in the current row order.

    The input must come directly from a window operation, which leaves each group contiguous and
    sorted within one partition. ``_decay`` is zero on a group's first row, so no state carries
    over from the previous group.
    """
    result_df = coefficients_df.mapInArrow(
        _solve_recurrence_batches, coefficients_df.schema
    )
    return result_df.drop("_decay").withColumnRenamed("_gain", output_col)


def _solve_recurrence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous = 0.0
    for batch in batches:
        decay = np.array(batch["_decay"])
        gain = np.array(batch["_gain"])
        stride = 1
        while stride < len(gain):
            gain[stride:] += decay[stride:] * gain[:-stride]
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
        gain += decay * previous
        previous = gain[-1] if len(gain) else previous
        gain_index = batch.schema.get_field_index("_gain")
        yield batch.set_column(
            gain_index, batch.schema.field(gain_index), pa.array(gain)
        )
