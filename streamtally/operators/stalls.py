"""Detection of stalls: periods in which a measured value stays nearly constant.

Every operator takes the ``keys`` that identify a series (empty for a single series) and the
``order`` of the rows within a series. Values must be finite.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from streamtally.functions.numeric import safe_percent, sum_or_zero
from streamtally.operators.series import RunningAggregate, Series
from streamtally.operators.slicing import SLICE


@dataclass(frozen=True)
class StallRule:
    """Alert when the range of ``value`` over the last ``size`` rows is at most ``threshold``.

    No floating-point tolerance is applied: 142.2 - 142.0 is within 0.2, but 70.4 - 70.2 is not.
    """

    size: int = 5
    threshold: float = 0.2
    value: str = "temperature"

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"The window size must be at least 1, not {self.size}.")

    def spread(self, window: WindowSpec, rows_ago: int = 0) -> Column:
        """Return max - min over the frame ending ``rows_ago`` rows back, or null if incomplete."""
        frame = window.rowsBetween(1 - self.size - rows_ago, -rows_ago)
        is_full = row_number().over(window) >= self.size + rows_ago
        return when(
            is_full, F.max(self.value).over(frame) - F.min(self.value).over(frame)
        )

    def allows(self, spread: Column) -> Column:
        """Return whether ``spread`` triggers an alert. The result is never null."""
        return coalesce(spread <= self.threshold, lit(False))

    def alerts(self, window: WindowSpec, rows_ago: int = 0) -> Column:
        """Return whether the row ``rows_ago`` rows before the current one triggers an alert."""
        return self.allows(self.spread(window, rows_ago))


DEFAULT_RULE = StallRule()


def rolling_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str, size: int
) -> DataFrame:
    """Add ``n_readings``, ``lowest``, ``highest`` and ``spread`` over the last ``size`` rows."""
    if size < 1:
        raise ValueError(f"The window size must be at least 1, not {size}.")

    def build_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - size, Window.currentRow)
        return {
            "n_readings": count(value_col).over(frame),
            "lowest": F.min(value_col).over(frame),
            "highest": F.max(value_col).over(frame),
        }

    stats_df = (
        Series.of(df, keys, order, lookback=size - 1)
        .with_trailing(build_stats)
        .to_frame()
    )
    return stats_df.withColumn("spread", col("highest") - col("lowest"))


def flag_stalls(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: StallRule = DEFAULT_RULE,
) -> DataFrame:
    """Add a boolean ``stalled`` column."""
    series = Series.of(df, keys, order, lookback=rule.size - 1)
    return series.with_trailing(
        lambda window: {"stalled": rule.alerts(window)}
    ).to_frame()


def detect_stalls(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: StallRule = DEFAULT_RULE,
) -> DataFrame:
    """Return alert rows with their ``window_size``. Consecutive alerts are not merged."""
    alerts_df = flag_stalls(df, keys, order, rule).filter("stalled").drop("stalled")
    return alerts_df.withColumn("window_size", lit(rule.size))


def locate_stalls(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    id_col: str,
    rule: StallRule = DEFAULT_RULE,
) -> DataFrame:
    """Return alert rows with their zero-based position ``seq`` and their window's ``first_id``."""

    def build_alert_columns(window: WindowSpec) -> dict[str, Column]:
        first_id = lag(id_col, rule.size - 1).over(window)
        return {"stalled": rule.alerts(window), "first_id": first_id}

    return (
        Series.of(df, keys, order, lookback=rule.size - 1)
        .with_trailing(build_alert_columns)
        .with_running({"seq": RunningAggregate.sum(lit(1))})
        .to_frame()
        .filter("stalled")
        .withColumn("seq", col("seq") - 1)
        .drop("stalled")
    )


def stall_transitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: StallRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the rows where a stall ``began`` or ``ended``, as indicated by ``transition``."""
    return (
        _with_previous_flag(df, keys, order, rule)
        .to_frame()
        .filter(col("stalled") != col("was_stalled"))
        .withColumn("transition", when(col("stalled"), "began").otherwise("ended"))
        .drop("stalled", "was_stalled")
    )


def stall_episodes(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    time_col: str,
    rule: StallRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per run of consecutive alerts, with its count and ID, time and value ranges.

    Episodes are first aggregated within each slice. Only partial episodes that touch a slice
    boundary, at most two per slice, are then merged across slices.
    """
    series = _with_previous_flag(df, keys, [id_col], rule)
    window = series.window()
    start_id = when(col("stalled") & ~col("was_stalled"), col(id_col))
    episode_cols = {
        "episode": F.max(start_id).over(window),
        "at_end": lead(id_col).over(window).isNull(),
    }
    agg_specs = {
        "first_id": (F.min, id_col),
        "last_id": (F.max, id_col),
        "n_alerts": (F.sum, lit(1)),
        "started_at": (F.min, time_col),
        "ended_at": (F.max, time_col),
        "lowest": (F.min, rule.value),
        "highest": (F.max, rule.value),
    }
    episodes_df = (
        series.rows.withColumns(episode_cols)
        .filter("stalled")
        .groupBy(*series.slice_keys, "episode")
        .agg(
            F.max("at_end").alias("at_end"),
            *(
                agg_fn(source).alias(name)
                for name, (agg_fn, source) in agg_specs.items()
            ),
        )
    )
    if series.is_cut:
        # Forward-fill the missing ID of partial episodes that continue from an earlier slice.
        # Episodes contained in one slice each get their own window partition.
        closed_episode_id = when(~col("at_end"), col("episode"))
        merge_window = Window.partitionBy(*keys, closed_episode_id).orderBy(
            SLICE, "first_id"
        )
        episodes_df = (
            episodes_df.withColumn("episode", F.max("episode").over(merge_window))
            .groupBy(*keys, "episode")
            .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()))
        )
    return episodes_df.select(*keys, *agg_specs)


def summarize_series(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    time_col: str,
    rule: StallRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the reading count, time range, peak value and stall statistics for each series."""
    alert_id = when(col("stalled"), col(id_col))
    return (
        flag_stalls(df, keys, [id_col], rule)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_readings"),
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            F.max(rule.value).alias(f"peak_{rule.value}"),
            count_if("stalled").alias("n_alerts"),
            min_by(time_col, alert_id).alias("first_stall_at"),
            min_by(rule.value, alert_id).alias(f"stall_{rule.value}"),
        )
        .withColumn("stalled_pct", safe_percent("n_alerts", "n_readings"))
    )


def evaluate_stall_rules(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rules: Sequence[StallRule]
) -> DataFrame:
    """Count full windows, alerts and alerted series for each rule in a single sorted pass."""

    def get_spread_name(rule: StallRule) -> str:
        return f"{rule.value}_over_{rule.size}"

    spread_rules = {get_spread_name(rule): rule for rule in rules}
    spreads_df = (
        Series.of(df, keys, order, lookback=max(rule.size for rule in rules) - 1)
        .with_trailing(
            lambda window: {
                name: rule.spread(window) for name, rule in spread_rules.items()
            }
        )
        .to_frame()
    )
    alert_counts = [
        count_if(col(get_spread_name(rule)) <= rule.threshold) for rule in rules
    ]
    series_counts_df = spreads_df.groupBy(*keys).agg(
        array(*alert_counts).alias("alerts"),
        *(count(name).alias(name) for name in spread_rules),
    )
    rule_metrics = [
        struct(
            lit(rule.size).alias("window_size"),
            lit(float(rule.threshold)).alias("threshold"),
            sum_or_zero(get_spread_name(rule)).alias("full_windows"),
            sum_or_zero(get("alerts", index)).alias("alerts"),
            count_if(get("alerts", index) > 0).alias("series_alerted"),
        )
        for index, rule in enumerate(rules)
    ]
    return series_counts_df.agg(array(*rule_metrics).alias("results")).select(
        inline("results")
    )


def _with_previous_flag(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rule: StallRule
) -> Series:
    def build_flags(window: WindowSpec) -> dict[str, Column]:
        return {
            "stalled": rule.alerts(window),
            "was_stalled": rule.alerts(window, rows_ago=1),
        }

    return Series.of(df, keys, order, lookback=rule.size).with_trailing(build_flags)
