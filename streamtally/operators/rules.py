"""Validate events against the rule sheet, which maps each evolution to its correct action.

A sheet has ``line_no``, ``evolution`` and ``correct_action``. Evolutions and actions are matched
ignoring case and surrounding whitespace.

These joins use no broadcast hints. Spark automatically broadcasts a sheet below its size
threshold, so events are validated without a shuffle. Larger sheets use a shuffle join, where
adaptive query execution (AQE) splits partitions skewed by a popular evolution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from streamtally.functions.text import normalize_key, normalize_match_key, null_to_empty
from streamtally.operators.dedup import keep_first, keep_last
from streamtally.operators.joins import null_safe_join
from streamtally.operators.leaderboard import count_outcomes, with_success_rate
from streamtally.operators.ranking import DEFAULT_TOP_K, top_k_with_share

# Required columns of a rule sheet.
RULE_COLUMNS = ("evolution", "correct_action")

# Plausible distractor actions that are offered to players but not required by any rule.
EXTRA_ACTIONS = (
    "Threw a Poké Ball",
    "Ate a berry",
    "Took a nap",
    "Went for a walk",
    "Practiced Quick Attack",
)


def deduplicate_rules(rule_sheet: DataFrame) -> DataFrame:
    """Keep the first line for each exact ``evolution`` value."""
    required_cols = ["line_no", *RULE_COLUMNS]
    missing_cols = [name for name in required_cols if name not in rule_sheet.columns]
    if missing_cols:
        raise ValueError(f"The rule sheet lacks the columns {missing_cols}.")
    return keep_first(rule_sheet.select(*required_cols), ["evolution"], "line_no")


def get_effective_rules(rule_sheet: DataFrame) -> DataFrame:
    """Keep the first line per exact ``evolution``, then the last of those per ``match_key``."""
    keyed_rules = deduplicate_rules(rule_sheet).withColumn(
        "match_key", normalize_match_key("evolution")
    )
    return keep_last(keyed_rules, ["match_key"], "line_no")


def explain_rule_status(rule_sheet: DataFrame, rules: DataFrame) -> DataFrame:
    """Report whether each line is one of the effective ``rules``, and if not, why.

    A line is ``repeated`` if an earlier line has exactly the same evolution, and ``overridden`` if
    a later line has a different spelling with the same match key. It is ``conflicting`` if the
    effective rule requires a different action.
    """
    first_lines = rule_sheet.groupBy("evolution").agg(
        F.min("line_no").alias("first_line_no")
    )
    effective_rules = rules.select(
        "match_key",
        col("line_no").alias("effective_line_no"),
        normalize_match_key("correct_action").alias("effective_action"),
    )
    line_no = col("line_no")
    status = (
        when(line_no == col("effective_line_no"), "effective")
        .when(line_no == col("first_line_no"), "overridden")
        .otherwise("repeated")
    )
    is_conflicting = normalize_match_key("correct_action") != col("effective_action")
    return (
        null_safe_join(rule_sheet, first_lines, ["evolution"])
        .withColumn("match_key", normalize_match_key("evolution"))
        .join(effective_rules, "match_key")
        .withColumns({"status": status, "conflicting": is_conflicting})
        .select("line_no", *RULE_COLUMNS, "status", "effective_line_no", "conflicting")
    )


def lookup_rule(
    events: DataFrame, rule_sheet: DataFrame, key: str = "chosen_evolution"
) -> DataFrame:
    """Add ``rule_found``, ``rule_line_no`` and ``expected_action`` (empty if no rule matches)."""
    rules = get_effective_rules(rule_sheet).select(
        "match_key",
        col("line_no").alias("rule_line_no"),
        col("correct_action").alias("expected_action"),
    )
    keyed_events = events.withColumn("match_key", normalize_match_key(key))
    return keyed_events.join(rules, "match_key", "left").select(
        *events.columns,
        col("rule_line_no").isNotNull().alias("rule_found"),
        "rule_line_no",
        null_to_empty("expected_action").alias("expected_action"),
    )


def validate_actions(
    events: DataFrame,
    rule_sheet: DataFrame,
    key: str = "chosen_evolution",
    action_col: str = "chosen_action",
    verdict: str = "is_valid",
) -> DataFrame:
    """Look up each event's rule and add a ``verdict`` column that is true if the action matches.

    If no rule matches, the expected action is empty, so only a blank action is valid.
    """
    is_match = normalize_match_key(action_col) == normalize_match_key("expected_action")
    return lookup_rule(events, rule_sheet, key).withColumn(verdict, is_match)


def build_action_pool(
    rule_sheet: DataFrame, extras: Sequence[str] = EXTRA_ACTIONS
) -> DataFrame:
    """Return each distinct available ``action`` with its rule count ``n_rules`` and ``is_extra``."""
    rule_actions = deduplicate_rules(rule_sheet).select(
        col("correct_action").alias("action"), lit(False).alias("is_extra")
    )
    extra_actions = rule_sheet.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(extras)).cast("array<string>")), lit(True)
    )
    return (
        rule_actions.union(extra_actions)
        .groupBy("action")
        .agg(
            count_if(~col("is_extra")).alias("n_rules"),
            F.max("is_extra").alias("is_extra"),
        )
    )


def with_times_chosen(action_pool: DataFrame, choices: DataFrame) -> DataFrame:
    """Add ``times_chosen``, the number of choices that exactly match each action in the pool."""
    choice_counts = choices.groupBy(col("chosen_action").alias("action")).count()
    return null_safe_join(action_pool, choice_counts, ["action"], "left").select(
        *action_pool.columns, coalesce("count", lit(0)).alias("times_chosen")
    )


def audit_verdicts(
    attempts: DataFrame, rule_sheet: DataFrame, group_col: str = "run_id"
) -> DataFrame:
    """Revalidate attempts and return the groups whose stored verdicts disagree with the rules."""
    stored = col("is_valid")
    expected = col("deserved")
    return (
        validate_actions(
            attempts.filter(stored.isNotNull()), rule_sheet, verdict="deserved"
        )
        .groupBy(group_col)
        .agg(
            count("*").alias("checked"),
            count_if(stored & ~expected).alias("false_successes"),
            count_if(~stored & expected).alias("false_failures"),
            F.min(when(stored != expected, col("attempt_id"))).alias(
                "first_attempt_id"
            ),
        )
        .filter(col("first_attempt_id").isNotNull())
    )


def rule_coverage(choices: DataFrame, rule_sheet: DataFrame) -> DataFrame:
    """Label rules as ``used`` or ``unused``, and unmatched chosen evolutions as ``no_rule``."""
    stats_by_raw_key = choices.groupBy("chosen_evolution").agg(
        F.min("choice_id").alias("first_id"),
        count("*").alias("times"),
        F.max("chosen_at").alias("latest"),
    )
    stats_by_match_key = keep_first(
        stats_by_raw_key.withColumn(
            "match_key", normalize_match_key("chosen_evolution")
        ),
        ["match_key"],
        "first_id",
        choices=F.sum("times"),
        last_chosen_at=F.max("latest"),
    )
    no_rule = col("line_no").isNull()
    unused = col("choices").isNull()
    return (
        get_effective_rules(rule_sheet)
        .join(stats_by_match_key, "match_key", "full")
        .select(
            when(no_rule, col("chosen_evolution"))
            .otherwise(col("evolution"))
            .alias("evolution"),
            "line_no",
            when(no_rule, "no_rule")
            .when(unused, "unused")
            .otherwise("used")
            .alias("status"),
            coalesce("choices", lit(0)).alias("choices"),
            "last_chosen_at",
        )
    )


def top_wrong_actions(outcomes: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each label's top ``k`` actions by failure count, with their share of its failures."""
    failure_counts = (
        outcomes.filter(~col("is_valid").eqNullSafe(True))
        .groupBy("label", normalize_key("chosen_action").alias("action"))
        .agg(count("*").alias("failures"))
    )
    top_failures = top_k_with_share(failure_counts, "action", "failures", ["label"], k)
    return top_failures.select("label", "place", "action", "failures", "share_pct")


def infer_rules(outcomes: DataFrame) -> DataFrame:
    """Return the action with the most successes for each label with at least one success.

    Ties are broken by fewest attempts. ``other_successes`` counts the successes of the label's
    other actions, which contradict the inferred rule.
    """
    action_counts = count_outcomes(
        outcomes, ["label", normalize_key("chosen_action").alias("action")]
    )
    best_actions = keep_first(
        action_counts.filter(col("successes") > 0),
        ["label"],
        struct(-col("successes"), "attempts", "action"),
        all_successes=F.sum("successes"),
    )
    other_successes = col("all_successes") - col("successes")
    return (
        with_success_rate(best_actions)
        .withColumn("other_successes", other_successes)
        .drop("all_successes")
    )
