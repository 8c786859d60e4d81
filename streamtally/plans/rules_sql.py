"""DuckDB SQL equivalents of the rule plans."""

from streamtally.operators.rules import EXTRA_ACTIONS
from streamtally.plans.common_sql import (
    ACTION_MATCHES_RULE,
    DEDUPLICATED_RULES,
    OUTCOMES,
    SUCCESS_RATE,
    EFFECTIVE_RULES,
    JOIN_RULES,
    casefold,
    trim_lower,
    percent,
    tally,
)

_RULE_COLUMNS = """line_no IS NOT NULL AS rule_found, line_no AS rule_line_no,
    coalesce(correct_action, '') AS expected_action"""

_ACTION_TALLY = tally(OUTCOMES, f"label, {trim_lower('chosen_action')} AS action")

LOAD_RULES = f"""
SELECT line.*,
    CASE
        WHEN line.line_no NOT IN (SELECT line_no FROM {DEDUPLICATED_RULES}) THEN 'repeated'
        WHEN line.line_no < winner.line_no THEN 'overridden'
        ELSE 'effective'
    END AS status,
    winner.line_no AS effective_line_no,
    {casefold("line.correct_action")} <> {casefold("winner.correct_action")} AS conflicting
FROM evolution_rules line JOIN {EFFECTIVE_RULES} winner ON match_key = {casefold("line.evolution")}"""

LOOKUP_RULE = (
    f"SELECT attempt_id, chosen_evolution, {_RULE_COLUMNS} FROM {OUTCOMES} {JOIN_RULES}"
)

VALIDATE_RULES = f"""
SELECT choice_id, {_RULE_COLUMNS}, {ACTION_MATCHES_RULE} AS is_valid
FROM attempt_choices {JOIN_RULES}"""

ACTION_POOL = f"""
SELECT action, count(*) FILTER (origin = 'rule') AS n_rules, bool_or(origin = 'extra') AS is_extra,
    count(*) FILTER (origin = 'choice') AS times_chosen
FROM (
    SELECT correct_action AS action, 'rule' AS origin FROM {DEDUPLICATED_RULES}
    UNION ALL SELECT unnest({list(EXTRA_ACTIONS)}), 'extra'
    UNION ALL SELECT chosen_action, 'choice' FROM attempt_choices)
GROUP BY action HAVING n_rules > 0 OR is_extra"""

ACTION_SPELLINGS = f"""
SELECT last(chosen_action ORDER BY choice_id) AS chosen_action, count(*) AS choices,
    count(DISTINCT [chosen_action]) AS spellings
FROM attempt_choices GROUP BY {casefold("attempt_choices.chosen_action")}"""

AUDIT_VERDICTS = f"""
SELECT run_id, count(*) AS checked,
    count(*) FILTER (is_valid AND NOT deserved) AS false_successes,
    count(*) FILTER (deserved AND NOT is_valid) AS false_failures,
    min(attempt_id) FILTER (is_valid <> deserved) AS first_attempt_id
FROM (SELECT *, {ACTION_MATCHES_RULE} AS deserved FROM {OUTCOMES} {JOIN_RULES})
WHERE is_valid IS NOT NULL GROUP BY run_id HAVING false_successes + false_failures > 0"""

RULE_COVERAGE = f"""
WITH chosen AS (
    SELECT {casefold("chosen_evolution")} AS match_key, count(*) AS times,
        first(chosen_evolution ORDER BY choice_id) AS spelling, max(chosen_at) AS last_chosen_at
    FROM attempt_choices GROUP BY ALL)
SELECT if(line_no IS NULL, spelling, evolution) AS evolution, line_no,
    CASE WHEN line_no IS NULL THEN 'no_rule' WHEN times > 0 THEN 'used' ELSE 'unused' END AS status,
    coalesce(times, 0) AS choices, last_chosen_at
FROM {EFFECTIVE_RULES} FULL JOIN chosen USING (match_key)"""

TOP_WRONG_ACTIONS = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY failures DESC, action) AS place,
    action, failures, {percent("failures", "sum(failures) OVER (PARTITION BY label)")} AS share_pct
FROM (SELECT *, attempts - successes AS failures FROM {_ACTION_TALLY})
WHERE failures > 0 QUALIFY place <= 5"""

INFER_RULES = f"""
SELECT *, {SUCCESS_RATE}, (sum(successes) OVER (PARTITION BY label) - successes)::BIGINT AS other_successes
FROM {_ACTION_TALLY} WHERE successes > 0
QUALIFY row_number() OVER (PARTITION BY label ORDER BY successes DESC, attempts, action) = 1"""
