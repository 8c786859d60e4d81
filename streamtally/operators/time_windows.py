"""Trailing event-time windows whose cost is independent of the number of rows per window.

Spark's range frame rescans the entire window for every row, which is quadratic for high-frequency
sensors. This module divides time into buckets of one window length. A row's window consists of its
own bucket up to its offset, plus the previous bucket from that offset onward. Both parts are
running aggregates, one forward and one backward (van Herk 1992; Gil and Werman 1993).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, when

from streamtally.functions.numeric import floor_div
from streamtally.functions.times import MICROS_PER_MINUTE, micros_between, to_micros
from streamtally.operators.series import RunningAggregate, Series

# Each row is replicated once per role. At equal offsets, the query row (_ASKING) sorts after rows
# from its own bucket and before rows from the previous one, so both window bounds are inclusive.
_IN_OWN_BUCKET, _ASKING, _IN_NEXT_BUCKET = 0, 1, 2


def rolling_range_by_time(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    time_col: str,
    value_col: str,
    length: int,
) -> DataFrame:
    """Compute statistics over a trailing window of ``length`` microseconds, bounds inclusive.

    Adds ``n_readings``, ``earliest`` (a timestamp), ``lowest``, ``highest`` and ``spread``.
    """
    role, micros = col("_role"), col("_micros")
    bucket = floor_div(micros, length) + (role == _IN_NEXT_BUCKET).cast("long")
    bucketed_df = (
        df.withColumn("_micros", to_micros(time_col))
        .withColumn("_role", explode(lit([_IN_OWN_BUCKET, _ASKING, _IN_NEXT_BUCKET])))
        .withColumns({"_bucket": bucket, "_offset": pmod(micros, lit(length))})
    )
    agg_specs = {
        "n_readings": (RunningAggregate.sum, lit(1)),
        "earliest": (RunningAggregate.min, col(time_col)),
        "lowest": (RunningAggregate.min, col(value_col)),
        "highest": (RunningAggregate.max, col(value_col)),
    }
    partial_aggs, merged_aggs = {}, []
    for name, (agg_fn, source) in agg_specs.items():
        current_col = f"_own_{name}"
        previous_col = f"_previous_{name}"
        partial_aggs[current_col] = agg_fn(when(role == _IN_OWN_BUCKET, source))
        partial_aggs[previous_col] = agg_fn(
            when(role == _IN_NEXT_BUCKET, source), backward=True
        )
        merged_aggs.append(
            partial_aggs[current_col]
            .merge(col(current_col), col(previous_col))
            .alias(name)
        )
    return (
        Series.of(bucketed_df, [*keys, "_bucket"], ["_offset", "_role", id_col])
        .with_running(partial_aggs)
        .to_frame()
        .filter(role == _ASKING)
        .select(*df.columns, *merged_aggs)
        .withColumn("spread", col("highest") - col("lowest"))
    )


def detect_stalls_by_time(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    time_col: str,
    value_col: str,
    length: int = 10 * MICROS_PER_MINUTE,
    min_readings: int = 5,
    spread_threshold: float = 2.0,
) -> DataFrame:
    """Return rows whose trailing time window has a spread strictly below ``spread_threshold``.

    The window must contain at least ``min_readings`` readings, spanning at least half its length.
    """
    return rolling_range_by_time(df, keys, id_col, time_col, value_col, length).filter(
        (col("n_readings") >= min_readings)
        & (micros_between("earliest", time_col) * 2 >= length)
        & (col("spread") < spread_threshold)
    )
