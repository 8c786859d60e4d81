from collections import Counter
from datetime import datetime, timedelta

from tests.brute_force import basics as b


def success_rollup(db):
    return [row[1:] for row in b.rank_outcomes(b.extract_outcomes(b.attempts(db)))]


def overall_stats(db):
    return [publish_report(db)[0][3:8]]


def top_evolutions(db):
    return b.rank_outcomes(b.extract_outcomes(b.attempts(db)))[:5]


def rank_leaderboard(db):
    return b.rank_outcomes((row.author, row.is_valid) for row in b.attempts(db))


def top_k_per_species(db):
    return [
        (species, *entry)
        for species, rows in b.group_by(b.attempts(db), lambda row: row.species).items()
        for entry in b.rank_outcomes((row.author, row.is_valid) for row in rows)[:5]
    ]


def best_and_worst(db):
    attempts_by_hour = b.group_by(
        b.attempts(db),
        lambda row: row.arrived_at.replace(minute=0, second=0, microsecond=0),
    )
    return [
        (hour, standing, *b.rank_outcomes(b.extract_outcomes(rows))[index][1:])
        for hour, rows in attempts_by_hour.items()
        for standing, index in [("best", 0), ("worst", -1)]
    ]


def _get_top_labels_by_group(db, column):
    for group, rows in b.group_by(
        b.attempts(db), lambda row: getattr(row, column)
    ).items():
        top_rows = b.rank_outcomes(b.extract_outcomes(rows))[:5]
        for rank, label, n, successes, rate in top_rows:
            yield group, rank, label, n, successes, b.bar_len(
                successes, top_rows[0][3]
            ), rate


def scaled_species_leaders(db):
    return [row[:-1] for row in _get_top_labels_by_group(db, "species")]


def format_leaderboard(db):
    return [
        (
            run_id,
            rank,
            label,
            f"- {label:9}  attempts={n:<4}  successes={successes:<4}  rate={rate:5}%",
        )
        for run_id, rank, label, n, successes, _, rate in _get_top_labels_by_group(
            db, "run_id"
        )
    ]


def format_bars(db):
    return [
        (
            run_id,
            rank,
            label,
            bar_length,
            f"{label:9} | {'█' * bar_length:40} | {successes} ({rate}%)",
        )
        for run_id, rank, label, _, successes, bar_length, rate in _get_top_labels_by_group(
            db, "run_id"
        )
    ]


def verdict_shares(db):
    for run_id, rows in b.group_by(db.attempts, lambda row: row.run_id).items():
        verdicts = [row.is_valid for row in rows if row.is_valid is not None]
        n = len(verdicts)
        yield run_id, len(rows), n, b.percent(n, len(rows)), b.percent(sum(verdicts), n)


def label_spellings(db):
    counts = Counter(row.chosen_evolution for row in b.attempts(db))
    return [
        (raw_label, b.normalize_label(raw_label), n) for raw_label, n in counts.items()
    ]


def one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def merge_misspelled_labels(db):
    unvisited = sorted(
        b.tally_outcomes(b.extract_outcomes(b.attempts(db))),
        key=lambda row: (-row[1], row[0]),
    )
    while unvisited:
        component = [unvisited.pop(0)]
        for node in component:
            neighbors = [row for row in unvisited if one_edit_apart(node[0], row[0])]
            component += neighbors
            unvisited = [row for row in unvisited if row not in neighbors]
        totals = sum(row[1] for row in component), sum(row[2] for row in component)
        yield from ((label, n, component[0][0], *totals) for label, n, _ in component)


def leaderboard_snapshots(db):
    interval = timedelta(seconds=15)
    attempts_by_tick = b.group_by(
        b.attempts(db), lambda row: (row.arrived_at - datetime.min) // interval + 1
    )
    attempts, successes, rows = Counter(), Counter(), []
    for tick in range(
        min(attempts_by_tick, default=0), max(attempts_by_tick, default=-1) + 1
    ):
        if tick in attempts_by_tick:
            for label, is_valid in b.extract_outcomes(attempts_by_tick[tick]):
                attempts[label] += 1
                successes[label] += bool(is_valid)
            top_labels = sorted(
                attempts, key=lambda label: (-successes[label], -attempts[label], label)
            )[:5]
            totals = attempts.total(), successes.total()
            rows = [
                (
                    rank,
                    label,
                    attempts[label],
                    successes[label],
                    b.percent(successes[label], attempts[label]),
                    *totals,
                )
                for rank, label in enumerate(top_labels, 1)
            ]
        yield from ((datetime.min + tick * interval, *row) for row in rows)


def leaderboard_from_logs(db):
    distinct_logs = {
        (row.process_id, row.logged_at, row.message or "") for row in db.process_logs
    }
    sent_records = [
        b.parse_csv_fields(text[6:])
        for *_, text in distinct_logs
        if text.startswith("sent: ")
    ]
    return b.rank_outcomes(
        (b.normalize_label(fields[2]), b.parse_bool(fields[4]))
        for fields in sent_records
    )


def publish_report(db):
    return b.build_report(b.extract_outcomes(b.attempts(db)))


def append_batches(db):
    return [
        (
            row.arrived_at.date(),
            b.normalize_label(row.chosen_evolution),
            bool(row.is_valid),
            row.ts,
        )
        for row in b.attempts(db)
    ]


def upsert_leaderboard(db):
    groups = b.group_by(
        b.attempts(db),
        lambda row: (row.author, b.normalize_label(row.chosen_evolution)),
    )
    for (author, _), rows in groups.items():
        days = [row.arrived_at.date() for row in rows]
        yield author, *b.rank_outcomes(b.extract_outcomes(rows))[0][1:], min(days), max(
            days
        )
