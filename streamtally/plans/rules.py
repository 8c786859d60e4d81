"""Plans that load the rule sheet, validate choices and audit the rules against player activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtally.operators import rules
from streamtally.operators.attempts import (
    ATTEMPT_FIELDS,
    build_envelope_fields,
    validate_choices,
)
from streamtally.operators.counts import latest_per_normalized_key
from streamtally.plans.common import load_outcomes
from streamtally.session import stage
from streamtally.sources.files import read_rule_sheet
from streamtally.sources.tables import read_table


def load_rules(
    spark: SparkSession,
    data_dir: str,
    rule_file: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write the effective rules and return each sheet line with its status and effective line.

    Reads the CSV file ``rule_file`` if given, otherwise the stored rule sheet.
    """
    sheet = read_rule_sheet(spark, rule_file or _load_rule_sheet(spark, data_dir))
    return rules.explain_rule_status(
        sheet, stage(rules.get_effective_rules(sheet), "effective-rules", table)
    )


def lookup_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rule that applies to each stored attempt."""
    attempts = load_outcomes(spark, data_dir).select("attempt_id", "chosen_evolution")
    return rules.lookup_rule(attempts, _load_rule_sheet(spark, data_dir))


def validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored choice with its matching rule and validation result."""
    return rules.validate_actions(
        _load_choices(spark, data_dir), _load_rule_sheet(spark, data_dir)
    ).select("choice_id", "rule_found", "rule_line_no", "expected_action", "is_valid")


def build_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored choice and build its nine-field attempt record."""
    validated = validate_choices(
        _load_choices(spark, data_dir), _load_rule_sheet(spark, data_dir)
    )
    return validated.withColumns(build_envelope_fields()).select(
        "choice_id", *ATTEMPT_FIELDS
    )


def action_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available actions (rule actions and extras) and how often each was chosen."""
    pool = rules.build_action_pool(_load_rule_sheet(spark, data_dir))
    return rules.with_times_chosen(pool, _load_choices(spark, data_dir))


def action_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count choices and spelling variants per normalized action, keeping the latest spelling."""
    actions = _load_choices(spark, data_dir).select("choice_id", "chosen_action")
    return latest_per_normalized_key(actions, "chosen_action", "choice_id").select(
        "chosen_action", col("n_rows").alias("choices"), "spellings"
    )


def audit_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producer runs whose recorded validation results disagree with the current rules."""
    return rules.audit_verdicts(
        load_outcomes(spark, data_dir), _load_rule_sheet(spark, data_dir)
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used rules, unused rules and chosen evolutions with no matching rule."""
    return rules.rule_coverage(
        _load_choices(spark, data_dir), _load_rule_sheet(spark, data_dir)
    )


def top_wrong_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five actions that fail most often for each evolution."""
    return rules.top_wrong_actions(load_outcomes(spark, data_dir))


def infer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the rule sheet from outcomes alone."""
    return rules.infer_rules(load_outcomes(spark, data_dir))


def _load_rule_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "evolution_rules")


def _load_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attempt_choices")
