from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

from tests.brute_force import basics as b
from tests.brute_force import messages


def post_files_to_author_counts(db):
    posts = [post for file in db.post_files * 2 for post in b.parse_json_array(file)]
    authors = [
        post.get("author", "unknown") for post in posts if isinstance(post, dict)
    ]
    return Counter(
        b.as_text(a) for a in authors if not isinstance(a, list | dict)
    ).items()


def cook_files_to_stall_alerts(db):
    for file in db.cook_files:
        temperatures = b.parse_temperatures(file) * 2
        for seq, stalled in enumerate(b.stall_flags(temperatures)):
            if stalled:
                sent_at = file.modified_at + timedelta(seconds=seq)
                yield file.file_id, file.smoker_id, seq, sent_at, temperatures[seq]


def _rank_choices(db, null_as):
    rules = b.rules(db)
    keys = (row.chosen_evolution for row in db.attempt_choices)
    labels = (b.normalize_label(null_as if key is None else key) for key in keys)
    return b.rank_outcomes(
        zip(labels, (b.is_correct_action(row, rules) for row in db.attempt_choices))
    )


def choices_to_json_leaderboard(db):
    return _rank_choices(db, null_as="None")


def choices_to_csv_leaderboard(db):
    ranked = _rank_choices(db, null_as="")
    return [
        (*row, b.bar_len(row[3], ranked[0][3]) if row[0] <= 5 else None)
        for row in ranked
    ]


def follow_producer_restarts(db):
    running_totals = Counter()
    for day, day_messages in sorted(
        b.group_by(db.post_topic, lambda m: m.arrived_at.date()).items()
    ):
        run_messages = [
            message._replace(msg_offset=offset)
            for offset, message in enumerate(day_messages)
        ]
        author_rows = messages.post_authors(SimpleNamespace(post_topic=run_messages))
        for author, rows in b.group_by(author_rows, lambda row: row[1]).items():
            running_totals[author] += len(rows)
            yield day, author, len(rows), rows[-1][0], running_totals[author]
