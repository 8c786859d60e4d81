"""Deduplicate rows by key, keeping the first or last in a given order.

``dropDuplicates`` keeps an arbitrary row, and a window would send all rows of a key to one task.
These operators aggregate instead, which allows partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from streamtally.functions.columns import ColumnOrName


def keep_first(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: ColumnOrName,
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus any per-key ``aggregates``."""
    return _deduplicate(min_by, df, keys, order, aggregates)


def keep_last(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: ColumnOrName,
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the highest ``order`` per key, plus any per-key ``aggregates``."""
    return _deduplicate(max_by, df, keys, order, aggregates)


def _deduplicate(
    agg_func: Callable[[Column, ColumnOrName], Column],
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: ColumnOrName,
    aggregates: dict[str, Column],
) -> DataFrame:
    selected_row = agg_func(struct(*df.columns), order).alias("_kept")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys).agg(selected_row, *agg_exprs).select("_kept.*", *aggregates)
    )
