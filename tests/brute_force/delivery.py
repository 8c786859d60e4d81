from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.brute_force import basics as b


def group_duplicates(rows):
    def dedup_key(row):
        return (
            row.attempt_id
            if None in (row.run_id, row.event_id)
            else (row.run_id, row.event_id)
        )

    return b.group_by(rows, dedup_key).values()


def dedup_keep_first(db):
    for duplicates in group_duplicates(db.attempts):
        row = duplicates[0]
        choice_fields = row.chosen_evolution, row.chosen_action
        yield row.attempt_id, row.run_id, row.event_id, *choice_fields, row.is_valid, row.ts, len(
            duplicates
        )


def assign_sequence(db):
    sorted_choices = sorted(db.attempt_choices, key=lambda row: row.chosen_at)
    return [
        (row.choice_id, row.chosen_at, seq) for seq, row in enumerate(sorted_choices)
    ]


def _runs(db):
    return b.group_by(
        (r for r in db.attempts if r.run_id is not None), lambda r: r.run_id
    ).items()


def event_id_gaps(db):
    for run_id, rows in _runs(db):
        event_ids = {
            row.event_id
            for row in rows
            if row.event_id is not None and row.event_id >= 0
        }
        for prev_id, next_id in pairwise([-1, *sorted(event_ids)]):
            if next_id - prev_id > 1:
                yield run_id, prev_id + 1, next_id - 1, next_id - prev_id - 1


def late_arrivals(db):
    for run_id, rows in _runs(db):
        max_ts = None
        for attempt_id, ts in sorted(
            {(row.attempt_id, row.ts) for row in rows if row.ts}
        ):
            max_ts = max(max_ts or ts, ts)
            if ts < max_ts:
                yield attempt_id, run_id, ts, max_ts, (max_ts - ts) // timedelta(
                    seconds=1
                )


def topic_health(db):
    for topic in [
        "post_topic",
        "reading_topic",
        "attempt_json_topic",
        "attempt_csv_topic",
    ]:
        seen, daily_counts = set(), defaultdict(Counter)
        for message in getattr(db, topic):
            payload = message.payload
            text = b.decode_payload(message.payload)
            conditions = [
                payload is None,
                text is None,
                not b.normalize_text(text),
                payload in seen,
                True,
            ]
            day = daily_counts[message.arrived_at.date()]
            day.update(
                {"messages": 1, "bytes": len(payload or b""), conditions.index(True): 1}
            )
            seen.add(payload)
        for day, counts in daily_counts.items():
            yield topic, day, *(
                counts[name] for name in ["messages", "bytes", 0, 1, 2, 3]
            )


def redact_text(db):
    for row in db.process_logs:
        text = row.message
        targets = [row.user_name, row.home_dir, row.work_dir, "\\"]
        for target, replacement in zip(targets, ["USER", "~", "PROJECT_ROOT", "/"]):
            text = text.replace(target, replacement) if text and target else text
        yield row.log_id, row.log_level, text
