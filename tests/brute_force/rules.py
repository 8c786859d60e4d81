from collections import Counter

from streamtally.operators.rules import EXTRA_ACTIONS
from tests.brute_force import basics as b
from tests.comparing import ANY_IDLE_PHRASE


def load_rules(db):
    effective_rules = b.rules(db)
    first_rules = b.get_first_rule_per_evolution(db)
    for rule in db.evolution_rules:
        effective_rule = effective_rules[b.folded(rule.evolution)]
        status = (
            "effective"
            if rule == effective_rule
            else "overridden" if rule in first_rules else "repeated"
        )
        has_conflict = b.folded(rule.correct_action) != b.folded(
            effective_rule.correct_action
        )
        yield *rule, status, effective_rule.line_no, has_conflict


def _match_rule(row, effective_rules):
    rule = effective_rules.get(b.folded(row.chosen_evolution))
    return (
        (True, rule.line_no, rule.correct_action or "") if rule else (False, None, "")
    )


def lookup_rule(db):
    rules = b.rules(db)
    return [
        (row.attempt_id, row.chosen_evolution, *_match_rule(row, rules))
        for row in b.attempts(db)
    ]


def validate_rules(db):
    rules = b.rules(db)
    return [
        (row.choice_id, *_match_rule(row, rules), b.is_correct_action(row, rules))
        for row in db.attempt_choices
    ]


def build_envelope(db):
    rules = b.rules(db)
    for event_id, row in enumerate(db.attempt_choices):
        is_valid = b.is_correct_action(row, rules)
        species = row.species or ""
        success_message = (
            f"Your {species} is evolving into {row.chosen_evolution or ''}!"
        )
        message = success_message if is_valid else f"{species} {ANY_IDLE_PHRASE}."
        choice_fields = row.species, row.chosen_evolution, row.chosen_action
        ts = b.iso_seconds(row.chosen_at)
        yield row.choice_id, b.EVENT_TYPE, *choice_fields, is_valid, message, f"{species} Engine", ts, event_id


def action_pool(db):
    rule_counts = Counter(
        rule.correct_action for rule in b.get_first_rule_per_evolution(db)
    )
    choice_counts = Counter(row.chosen_action for row in db.attempt_choices)
    return [
        (a, rule_counts[a], a in EXTRA_ACTIONS, choice_counts[a])
        for a in {*rule_counts, *EXTRA_ACTIONS}
    ]


def action_spellings(db):
    groups = b.group_by((row.chosen_action for row in db.attempt_choices), b.folded)
    return [
        (actions[-1], len(actions), len(set(actions))) for actions in groups.values()
    ]


def audit_verdicts(db):
    rules = b.rules(db)
    rows_with_verdict = [row for row in b.attempts(db) if row.is_valid is not None]
    for run_id, rows in b.group_by(rows_with_verdict, lambda row: row.run_id).items():
        mismatches = [
            row for row in rows if row.is_valid != b.is_correct_action(row, rules)
        ]
        mismatch_counts = Counter(row.is_valid for row in mismatches)
        if mismatches:
            yield run_id, len(rows), mismatch_counts[True], mismatch_counts[
                False
            ], mismatches[0].attempt_id


def rule_coverage(db):
    rules = b.rules(db)
    groups = b.group_by(db.attempt_choices, lambda row: b.folded(row.chosen_evolution))
    for key in {*rules, *groups}:
        rule, rows = rules.get(key), groups.get(key, [])
        usage_stats = len(rows), max((row.chosen_at for row in rows), default=None)
        if rule:
            yield rule.evolution, rule.line_no, (
                "used" if rows else "unused"
            ), *usage_stats
        else:
            yield rows[0].chosen_evolution, None, "no_rule", *usage_stats


def _group_attempts_by_label(db):
    return b.group_by(
        b.attempts(db), lambda row: b.normalize_label(row.chosen_evolution)
    ).items()


def top_wrong_actions(db):
    for label, rows in _group_attempts_by_label(db):
        failures = Counter(
            b.normalize_text(row.chosen_action) for row in rows if not row.is_valid
        )
        top_failures = sorted(failures.items(), key=lambda pair: (-pair[1], pair[0]))[
            :5
        ]
        for rank, (action, n) in enumerate(top_failures, 1):
            yield label, rank, action, n, b.percent(n, failures.total())


def infer_rules(db):
    for label, rows in _group_attempts_by_label(db):
        action_stats = b.tally_outcomes(
            (b.normalize_text(row.chosen_action), row.is_valid) for row in rows
        )
        action, n, successes = min(
            action_stats, key=lambda row: (-row[2], row[1], row[0])
        )
        if successes:
            yield label, action, n, successes, b.percent(successes, n), sum(
                row[2] for row in action_stats
            ) - successes
