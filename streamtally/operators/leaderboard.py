"""Aggregate attempts and successes, and build rankings and reports from the counts.

Outcome counts have one row per key with ``attempts`` and ``successes``. Keys are ranked by
successes, then attempts, both descending; success rate is not used. Ties are broken by ascending
key, nulls first, so rankings are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from streamtally.functions.columns import ColumnOrName
from streamtally.functions.numeric import safe_percent, scale_to, sum_or_zero
from streamtally.functions.report_text import (
    BAR_WIDTH,
    format_bar_line,
    format_ranking_line,
)
from streamtally.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from streamtally.operators.sequences import assign_sequence
from streamtally.session import checkpoint


def count_outcomes(
    outcomes: DataFrame,
    keys: Sequence[ColumnOrName],
    success_col: ColumnOrName = "is_valid",
    **aggregates: Column,
) -> DataFrame:
    """Count attempts and successes per key, in batch or streaming. Null outcomes are failures."""
    return outcomes.groupBy(*keys).agg(
        count("*").alias("attempts"),
        count_if(success_col).alias("successes"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def sum_outcome_counts(
    counts: DataFrame, keys: Sequence[ColumnOrName], **aggregates: Column
) -> DataFrame:
    """Sum outcome counts by ``keys``. With no keys, return one row, with zeros for empty input."""
    return counts.groupBy(*keys).agg(
        sum_or_zero("attempts").alias("attempts"),
        sum_or_zero("successes").alias("successes"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def with_success_rate(counts: DataFrame) -> DataFrame:
    """Add ``success_rate_pct``."""
    return counts.withColumn("success_rate_pct", safe_percent("successes", "attempts"))


def success_rollup(
    outcomes: DataFrame,
    keys: Sequence[ColumnOrName],
    success_col: ColumnOrName = "is_valid",
) -> DataFrame:
    """Compute attempts, successes and success rate per key."""
    return with_success_rate(count_outcomes(outcomes, keys, success_col))


def overall_stats(
    outcomes: DataFrame, success_col: ColumnOrName = "is_valid"
) -> DataFrame:
    """Return one row of total, success and failure counts and rates, all zero for empty input."""
    return _with_failures(count_outcomes(outcomes, [], success_col)).toDF(
        "total", "success", "fail", "success_pct", "fail_pct"
    )


def ranking_key(key: str) -> Column:
    """Build a struct that sorts outcome counts from best to worst."""
    return struct(
        (-col("successes")).alias("minus_successes"),
        (-col("attempts")).alias("minus_attempts"),
        col(key).alias("key"),
    )


def unpack_ranking_key(sort_key: Column, key: str) -> list[Column]:
    """Extract the key, attempts and successes from a ``ranking_key`` struct."""
    return [
        sort_key["key"].alias(key),
        (-sort_key["minus_attempts"]).alias("attempts"),
        (-sort_key["minus_successes"]).alias("successes"),
    ]


def rank_all(counts: DataFrame, key: str) -> DataFrame:
    """Add each key's rank as ``place``, avoiding a single-partition sort."""
    return rank_materialized(checkpoint(counts), key)


def rank_materialized(counts: DataFrame, key: str) -> DataFrame:
    """Rank like ``rank_all``, for stored or cached counts that are cheap to scan repeatedly."""
    with_sort_key = counts.withColumn("_standing", ranking_key(key))
    ranked = assign_sequence(with_sort_key, ["_standing"], "place", start=1)
    return ranked.select("place", *counts.columns)


def top_k(
    counts: DataFrame, key: str, k: int = DEFAULT_TOP_K, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` keys, overall or per group, with their rank as ``place``."""
    order = [desc("successes"), desc("attempts"), asc(key)]
    other_cols = [name for name in counts.columns if name not in within]
    return top_k_per_group(counts, order, k, within).select(
        *within, "place", *other_cols
    )


def best_and_worst(
    counts: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the highest- and lowest-ranked key per group.

    A group's only key is returned as both. Empty input produces no rows.
    """
    extremes = create_map(
        lit("best"), F.min(ranking_key(key)), lit("worst"), F.max(ranking_key(key))
    )
    return (
        counts.groupBy(*within)
        .agg(extremes.alias("_ends"))
        .select(*within, explode("_ends").alias("standing", "_end"))
        .filter(col("_end").isNotNull())
        .select(*within, "standing", *unpack_ranking_key(col("_end"), key))
    )


def scale_to_max(
    top_keys: DataFrame, within: Sequence[str] = (), width: int = BAR_WIDTH
) -> DataFrame:
    """Add ``bar_len`` to a ``top_k`` result, scaling successes so the maximum is ``width``."""
    max_successes = F.max("successes").over(Window.partitionBy(*within))
    return top_keys.withColumn("bar_len", scale_to("successes", max_successes, width))


def format_leaderboard(top_keys: DataFrame, key: str) -> DataFrame:
    """Add ``line`` to a ``top_k`` result, formatting each row as fixed-width text."""
    return top_keys.withColumn(
        "line", format_ranking_line(key, "attempts", "successes")
    )


def format_bars(
    top_keys: DataFrame, key: str, within: Sequence[str] = (), width: int = BAR_WIDTH
) -> DataFrame:
    """Add ``bar_len`` and ``line`` to a ``top_k`` result, formatting each row as a text bar."""
    line = format_bar_line(key, "attempts", "successes", "bar_len", width)
    return scale_to_max(top_keys, within, width).withColumn("line", line)


def build_report(
    counts: DataFrame, key: str, k: int = DEFAULT_TOP_K, width: int = BAR_WIDTH
) -> DataFrame:
    """Build a report of at most ``k + 3`` rows, each labelled with its ``section``.

    ``overall`` covers all attempts and is always present, with ``place`` 0. ``top`` holds the top
    ``k`` keys with their ``bar_len``; ``best`` and ``worst`` rank first and last among all keys.
    """

    def build_section(name: str, rank: Column, *cols: ColumnOrName) -> Column:
        return struct(
            lit(name).alias("section"), rank.cast("long").alias("place"), *cols
        )

    summary = sum_outcome_counts(
        counts,
        [],
        n_keys=count("*"),
        best=F.min(ranking_key(key)),
        worst=F.max(ranking_key(key)),
    )
    sections = array(
        build_section("overall", lit(0), lit(None).alias(key), "attempts", "successes"),
        build_section("best", lit(1), *unpack_ranking_key(col("best"), key)),
        build_section("worst", col("n_keys"), *unpack_ranking_key(col("worst"), key)),
    )
    top_keys = top_k(counts.select(key, "attempts", "successes"), key, k)
    top_rows = scale_to_max(top_keys, width=width).withColumn("section", lit("top"))
    summary_rows = summary.select(inline(sections)).filter(col("attempts").isNotNull())
    report = _with_failures(
        summary_rows.unionByName(top_rows, allowMissingColumns=True)
    )
    return report.select(
        *(name for name in report.columns if name != "bar_len"), "bar_len"
    )


def _with_failures(counts: DataFrame) -> DataFrame:
    failures = col("attempts") - col("successes")
    return counts.withColumns(
        {
            "failures": failures,
            "success_pct": safe_percent("successes", "attempts"),
            "fail_pct": safe_percent(failures, "attempts"),
        }
    )
