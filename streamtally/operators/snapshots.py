"""Cumulative leaderboard snapshots at each report time, computed from stored events.

Ranking every key for every report would require keys x reports rows. Since counts never decrease,
a key can enter the top k only in an interval in which it changed, and only if it is in the top k
of that interval's changed keys. Each interval therefore reduces to at most k entries, which are
merged into the previous snapshot. The merge is associative, so blocks of intervals are processed
in parallel, each seeded with the merged state of the preceding blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from streamtally.functions.columns import let
from streamtally.functions.numeric import floor_div
from streamtally.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from streamtally.operators.leaderboard import (
    sum_outcome_counts,
    ranking_key,
    count_outcomes,
    top_k,
    unpack_ranking_key,
    with_success_rate,
)
from streamtally.operators.ranking import DEFAULT_TOP_K
from streamtally.session import checkpoint, parallelism

REPORT_INTERVAL_SECONDS = 15

# Spark copies a fold's accumulator at every step, so state arrays are built in chunks of this size.
_RUN_LENGTH = 12


def leaderboard_snapshots(
    outcomes_df: DataFrame,
    key: str,
    time_col: str,
    interval_seconds: int = REPORT_INTERVAL_SECONDS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` keys and overall totals for events strictly before each ``report_at``.

    Reports run from the end of the first non-empty interval to the end of the last, including any
    empty intervals in between.
    """
    interval_micros = interval_seconds * MICROS_PER_SECOND
    tick = (floor_div(to_micros(time_col), interval_micros) + 1).alias("tick")
    deltas_df = checkpoint(count_outcomes(outcomes_df, [key, tick]))
    min_tick, max_tick = deltas_df.agg(F.min("tick"), F.max("tick")).first()
    ticks = range(min_tick, max_tick + 1) if min_tick is not None else range(0)

    snapshots_df = _accumulate_states(_aggregate_by_tick(deltas_df, key, k), ticks, k)
    state = col("state")
    ranked_df = snapshots_df.select(
        "tick", "state", posexplode(state["leaders"]).alias("at", "leader")
    )
    leaderboard_df = ranked_df.select(
        from_micros(col("tick") * interval_micros).alias("report_at"),
        (col("at") + 1).cast("long").alias("place"),
        *unpack_ranking_key(col("leader"), key),
        "state",
    )
    totals = {"total": state["attempts"], "total_successes": state["successes"]}
    return with_success_rate(leaderboard_df).withColumns(totals).drop("state")


def _aggregate_by_tick(deltas_df: DataFrame, key: str, k: int) -> DataFrame:
    """Return each non-empty tick's totals and its top ``k`` changed keys by cumulative counts."""
    # The window processes one row per key and interval, regardless of the key's event count.
    running_window = Window.partitionBy(key).orderBy("tick")
    cumulative_df = deltas_df.withColumns(
        {name: F.sum(name).over(running_window) for name in ("attempts", "successes")}
    )
    top_k_df = top_k(cumulative_df, key, k, within=["tick"]).select(
        "tick", ranking_key(key).alias("best")
    )
    combined_df = deltas_df.drop(key).unionByName(top_k_df, allowMissingColumns=True)
    states_df = sum_outcome_counts(
        combined_df, ["tick"], leaders=sort_array(collect_list("best"))
    )
    return states_df.select(
        "tick", struct("attempts", "successes", "leaders").alias("state")
    )


def _accumulate_states(states_df: DataFrame, ticks: range, k: int) -> DataFrame:
    """Return the cumulative state at each tick. Array sizes are O(sqrt(len(ticks)))."""
    block_size = math.isqrt(len(ticks)) + 1
    block_start = col("tick") - pmod(col("tick") - ticks.start, lit(block_size))
    sorted_steps = sort_array(collect_list(struct("tick", "state"))).alias("steps")
    blocks_df = checkpoint(
        states_df.groupBy(block_start.alias("block")).agg(sorted_steps)
    )

    block_totals_df = blocks_df.select(
        (col("block") + block_size).alias("tick"),
        _reduce_states(col("steps")["state"], k).alias("state"),
    )
    carryover_df = _forward_fill_states(
        block_totals_df.agg(sorted_steps), lit(ticks.stop), block_size, k
    ).select(
        col("tick").alias("block"), array(struct("tick", "state")).alias("inherited")
    )

    seeded_steps = flatten(array_compact(array("inherited", "steps")))
    seeded_blocks_df = (
        blocks_df.join(carryover_df, "block", "full")
        .select("block", seeded_steps.alias("steps"))
        .repartition(parallelism(states_df.sparkSession), "block")
    )
    return _forward_fill_states(
        seeded_blocks_df, least(col("block") + block_size, lit(ticks.stop)), 1, k
    )


def _forward_fill_states(df: DataFrame, stop: Column, stride: int, k: int) -> DataFrame:
    """Accumulate each ``steps`` array and forward-fill each state to the next step or ``stop``."""

    def build_tick_range(state: Column, index: Column) -> Column:
        tick = get("steps", index)["tick"]
        end_tick = coalesce(get("steps", index + 1)["tick"], stop)
        return struct(tick.alias("tick"), end_tick.alias("until"), state.alias("state"))

    cumulative_states = _scan(col("steps")["state"], k)
    ranges_df = df.filter(size("steps") > 0).select(
        inline(transform(cumulative_states, build_tick_range))
    )
    fill_ticks = sequence("tick", col("until") - 1, lit(stride))
    return ranges_df.filter(col("tick") < col("until")).select(
        explode(fill_ticks).alias("tick"), "state"
    )


def _reduce_states(states: Column, k: int) -> Column:
    """Merge an array of states into a single state."""
    tail = F.slice(states, 2, size(states))
    return aggregate(tail, states[0], lambda acc, state: _merge_states(acc, state, k))


def _scan(states: Column, k: int) -> Column:
    """Return the cumulative merge of ``states``, using a chunked inclusive prefix scan."""

    def scan_chunks(states: Column) -> Column:
        starts = sequence(lit(1), size(states), lit(_RUN_LENGTH))
        return transform(
            starts,
            lambda start: _prefix_scan_states(F.slice(states, start, _RUN_LENGTH), k),
        )

    def apply_prefixes(chunks: Column, prefixes: Column) -> Column:
        def merge_prefix(chunk: Column, index: Column) -> Column:
            merged = transform(
                chunk, lambda state: _merge_states(prefixes[index - 1], state, k)
            )
            return when(index == 0, chunk).otherwise(merged)

        return flatten(transform(chunks, merge_prefix))

    def combine_chunks(chunks: Column) -> Column:
        prefixes = _prefix_scan_states(
            transform(chunks, lambda chunk: element_at(chunk, -1)), k
        )
        return let(prefixes, lambda prefixes: apply_prefixes(chunks, prefixes))

    return let(let(states, scan_chunks), combine_chunks)


def _prefix_scan_states(states: Column, k: int) -> Column:
    def append_merged(acc: Column, state: Column) -> Column:
        return concat(acc, array(_merge_states(element_at(acc, -1), state, k)))

    return aggregate(
        F.slice(states, 2, size(states)), F.slice(states, 1, 1), append_merged
    )


def _merge_states(earlier: Column, later: Column, k: int) -> Column:
    def is_unchanged(old: Column) -> Column:
        return ~exists(later["leaders"], lambda new: new["key"].eqNullSafe(old["key"]))

    unchanged = F.filter(earlier["leaders"], is_unchanged)
    return struct(
        (earlier["attempts"] + later["attempts"]).alias("attempts"),
        (earlier["successes"] + later["successes"]).alias("successes"),
        F.slice(sort_array(concat(unchanged, later["leaders"])), 1, k).alias("leaders"),
    )
