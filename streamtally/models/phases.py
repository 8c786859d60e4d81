"""Segment each cook into ramp, plateau and finish phases using piecewise linear regression."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    size,
    sort_array,
    struct,
)

from streamtally.functions.times import MICROS_PER_MINUTE, from_micros
from streamtally.session import parallelism

MIN_PHASE_POINTS = 5
# The fit's error is at most (1 + RELATIVE_TOLERANCE) times the optimum, plus ABSOLUTE_TOLERANCE.
RELATIVE_TOLERANCE = 0.01
ABSOLUTE_TOLERANCE = 0.001

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def segment_phases(points_df: DataFrame) -> DataFrame:
    """Return the plateau and finish start times and the fit error for each cook with enough points.

    Curves have one point per minute, so their size depends on duration, not the number of readings.
    """
    curves_df = (
        points_df.repartition(parallelism(points_df.sparkSession), "cook_id")
        .groupBy("cook_id")
        .agg(sort_array(collect_list(struct("minute", "temperature"))).alias("curve"))
        .where(size("curve") >= 3 * MIN_PHASE_POINTS)
    )
    fit_curves_udf = pandas_udf(
        _fit_curves, "plateau bigint, finish bigint, error double"
    )
    return curves_df.withColumn(
        "fit", fit_curves_udf("curve.minute", "curve.temperature")
    ).select(
        "cook_id",
        size("curve").cast("long").alias("n_points"),
        from_micros(col("fit.plateau") * MICROS_PER_MINUTE).alias("plateau_at"),
        from_micros(col("fit.finish") * MICROS_PER_MINUTE).alias("finish_at"),
        col("fit.error").alias("squared_error"),
    )


def _fit_curves(minutes: pd.Series, temperatures: pd.Series) -> pd.DataFrame:
    fits = [_find_best_breakpoints(x, y) for x, y in zip(minutes, temperatures)]
    return pd.DataFrame(fits, columns=["plateau", "finish", "error"])


def _find_best_breakpoints(x: np.ndarray, y: np.ndarray) -> tuple[int, int, float]:
    """Search the grid of breakpoint pairs by branch and bound, halving the cell size each step.

    Removing points never increases a linear fit's error, so the points whose phase is fixed across
    a cell give a lower bound on its error. Cells that cannot beat the best split are pruned.
    """
    n = len(x)
    segment_error = _make_segment_error_fn(x, y)
    max_idx = n - MIN_PHASE_POINTS
    plateau_idx = np.array([MIN_PHASE_POINTS])
    finish_idx = np.array([2 * MIN_PHASE_POINTS])
    cell_size = 1 << n.bit_length()
    best = (np.inf, 0, 0)
    while cell_size and len(plateau_idx):
        errors = (
            segment_error(0, plateau_idx)
            + segment_error(plateau_idx, finish_idx)
            + segment_error(finish_idx, n)
        )
        best_cell = errors.argmin()
        best = min(
            best, (errors[best_cell], plateau_idx[best_cell], finish_idx[best_cell])
        )
        lower_bound = (
            segment_error(0, plateau_idx)
            + segment_error(
                np.minimum(plateau_idx + cell_size - 1, finish_idx), finish_idx
            )
            + segment_error(np.minimum(finish_idx + cell_size - 1, max_idx), n)
        )
        can_improve = (
            lower_bound * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE < best[0]
        )
        cell_size //= 2
        plateau_idx = (
            plateau_idx[can_improve, None] + [0, 0, cell_size, cell_size]
        ).ravel()
        finish_idx = (
            finish_idx[can_improve, None] + [0, cell_size, 0, cell_size]
        ).ravel()
        is_feasible = (plateau_idx + MIN_PHASE_POINTS <= finish_idx) & (
            finish_idx <= max_idx
        )
        plateau_idx = plateau_idx[is_feasible]
        finish_idx = finish_idx[is_feasible]
    return int(x[best[1]]), int(x[best[2]]), float(best[0])


def _make_segment_error_fn(x: np.ndarray, y: np.ndarray) -> Callable[..., np.ndarray]:
    """Return a function that computes the squared error of a linear fit over ``[start, stop)``."""
    x, y = (
        np.asarray(values - values[len(x) // 2], np.longdouble) for values in (x, y)
    )
    prefix_sums = np.zeros((len(x) + 1, 6), np.longdouble)
    prefix_sums[1:] = np.column_stack(
        [np.ones_like(x), x, y, x * x, x * y, y * y]
    ).cumsum(axis=0)

    def segment_error(start: np.ndarray | int, stop: np.ndarray | int) -> np.ndarray:
        n, sx, sy, sxx, sxy, syy = (prefix_sums[stop] - prefix_sums[start]).T
        explained = (n * sxy - sx * sy) ** 2 / np.maximum(n * sxx - sx * sx, 1)
        return np.maximum(n * syy - sy * sy - explained, 0) / np.maximum(n, 1)

    return segment_error
