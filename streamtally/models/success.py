"""Success models: adjusted historical rates and predicted probabilities for new attempts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from streamtally.functions.text import normalize_match_key
from streamtally.operators.joins import null_safe_join
from streamtally.operators.leaderboard import sum_outcome_counts, count_outcomes
from streamtally.session import checkpoint, stage

# Effects are broadcast only if their measured size is below this many bytes.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_EFFECT = 64


def estimate_adjusted_rates(
    outcomes_df: DataFrame,
    factors: tuple[str, str],
    n_iterations: int = 10,
    damping: float = 10,
) -> DataFrame:
    """Estimate smoothed success rates per level of two string factors, each adjusted for the other.

    Success is modelled as the global mean plus one effect per factor. Each backfitting iteration
    fits the first factor's effects to the residuals of the second, then vice versa. Every level is
    smoothed with ``damping`` pseudo-attempts at the average success rate. The input is scanned
    once; the iterations run on one row per pair of levels.
    """
    pair_counts_df = checkpoint(count_outcomes(outcomes_df, factors))
    first, second = factors
    totals = {
        factor: sum_outcome_counts(pair_counts_df, [factor]) for factor in factors
    }
    stats = {
        factor: _collect_factor_stats(totals[factor], factor) for factor in factors
    }
    global_mean = stats[first].successes / max(stats[first].attempts, 1)

    def refit_effects(
        factor: str, other_factor: str, other_effects_df: DataFrame
    ) -> DataFrame:
        lookup_df = other_effects_df.select(other_factor, "effect")
        can_broadcast = (stats[other_factor].n_bytes or 0) <= MAX_BROADCAST_BYTES
        joined_df = null_safe_join(
            pair_counts_df,
            lookup_df.hint("broadcast" if can_broadcast else "merge"),
            [other_factor],
        )
        residual = F.sum(
            col("successes") - col("attempts") * (global_mean + col("effect"))
        )
        return joined_df.groupBy(factor).agg(
            F.sum("attempts").alias("attempts"),
            (residual / (F.sum("attempts") + damping)).alias("effect"),
        )

    effects = {
        factor: totals[factor].withColumn("effect", lit(0.0)) for factor in factors
    }
    for _ in range(n_iterations):
        effects[first] = checkpoint(refit_effects(first, second, effects[second]))
        effects[second] = refit_effects(second, first, effects[first])
    first_rates_df, second_rates_df = (
        effects[factor].select(
            lit(factor).alias("kind"),
            col(factor).alias("name"),
            "attempts",
            (global_mean + col("effect")).alias("adjusted_rate"),
        )
        for factor in factors
    )
    return first_rates_df.union(second_rates_df)


def predict_success(
    history_df: DataFrame,
    attempts: DataFrame,
    predictors: Sequence[str],
    prior_weight: float = 0.5,
) -> DataFrame:
    """Add ``p_success``, estimated from the outcomes in ``history_df`` without using a rule sheet.

    Each predictor combination, ignoring case and surrounding whitespace, gets its historical success
    rate, smoothed towards a prior with ``prior_weight`` pseudo-attempts. Unseen combinations fall
    back to the prior: the rate among combinations seen exactly once, a proxy for unseen ones.
    """
    join_keys = {f"_{name}": normalize_match_key(name) for name in predictors}
    labeled_df = history_df.filter(col("is_valid").isNotNull())
    counts_df = stage(
        count_outcomes(labeled_df.withColumns(join_keys), list(join_keys)),
        "success-model",
    )
    singleton_totals = sum_outcome_counts(
        counts_df.filter(col("attempts") == 1), []
    ).first()
    prior = (singleton_totals.successes + 1) / (singleton_totals.attempts + 2)
    smoothed_rate = (col("successes") + prior * prior_weight) / (
        col("attempts") + prior_weight
    )
    return (
        attempts.withColumns(join_keys)
        .join(
            counts_df.select(*join_keys, smoothed_rate.alias("p_success")),
            list(join_keys),
            "left",
        )
        .select(*attempts.columns, coalesce("p_success", lit(prior)).alias("p_success"))
    )


def _collect_factor_stats(totals_df: DataFrame, factor: str) -> Row:
    name_bytes = coalesce(octet_length(factor), lit(0))
    return sum_outcome_counts(
        totals_df, [], n_bytes=F.sum(name_bytes + _BYTES_PER_EFFECT)
    ).first()
