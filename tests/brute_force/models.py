from collections import defaultdict

from tests.brute_force import basics as b


def adjusted_success_rates(db):
    rows = [
        (b.normalize_label(r.chosen_evolution), r.author, bool(r.is_valid))
        for r in b.attempts(db)
    ]
    mean = sum(row[2] for row in rows) / max(len(rows), 1)
    groups = [
        b.group_by(rows, lambda row: row[0]),
        b.group_by(rows, lambda row: row[1]),
    ]
    effects = [defaultdict(float), defaultdict(float)]
    for factor in [0, 1] * 10:
        for level, level_rows in groups[factor].items():
            residual_sum = sum(
                row[2] - mean - effects[1 - factor][row[1 - factor]]
                for row in level_rows
            )
            effects[factor][level] = residual_sum / (len(level_rows) + 10)
    return [
        (factor_name, level, len(level_rows), mean + effects[factor][level])
        for factor, factor_name in enumerate(["label", "author"])
        for level, level_rows in groups[factor].items()
    ]
