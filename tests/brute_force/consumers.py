import re
from collections import Counter
from datetime import datetime, timedelta

from tests.brute_force import basics as b
from tests.brute_force import (
    delivery,
    leaderboards,
    messages,
    posts,
    producers,
    readings,
)

stream_count_by_key = posts.count_by_key
stream_detect_stalls = readings.detect_stalls
stream_leaderboard = leaderboards.publish_report


def read_topic(db):
    return [(row.msg_offset, row.arrived_at, row.payload) for row in db.reading_topic]


def stream_transcode_csv_to_json(db):
    for message, fields in b.parse_csv_messages(db):
        fields[4] = b.parse_bool(fields[4])
        fields[8] = (
            int(fields[8]) if re.fullmatch("[0-9]{1,18}", fields[8] or "") else None
        )
        if fields[0] == b.EVENT_TYPE:
            yield message.msg_offset, producers.attempt_to_json(fields), fields[
                2
            ], fields[4], fields[8]


def consume_author_counts(db):
    return Counter(author for _, author, _ in messages.post_authors(db)).items()


def get_topic_outcomes(db, *sources):
    return [row[2:4] for row in messages.project_outcomes(db) if row[0] in sources]


def consume_json_leaderboard(db):
    return [row[:-1] for row in b.build_report(get_topic_outcomes(db, "json"))]


def consume_csv_leaderboard(db):
    return [
        row
        for row in b.build_report(get_topic_outcomes(db, "csv"))
        if row[0] in ("overall", "top")
    ]


def stream_combined_leaderboard(db):
    csv_counts = Counter(label for label, _ in get_topic_outcomes(db, "csv"))
    ranked = b.rank_outcomes(get_topic_outcomes(db, "json", "csv"))
    return [
        (rank, label, n, csv_counts[label], successes)
        for rank, label, n, successes, _ in ranked
    ]


def stream_sliding_leaderboard(db):
    def get_window_starts(ts):
        latest_start = ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0)
        return [latest_start - timedelta(minutes=offset) for offset in (0, 15, 30, 45)]

    windowed_rows = [
        (start, row)
        for row in b.attempts(db)
        if row.ts
        for start in get_window_starts(row.ts)
    ]
    for start, pairs in b.group_by(windowed_rows, lambda pair: pair[0]).items():
        yield from (
            (start, *entry)
            for entry in b.rank_outcomes(b.extract_outcomes(r for _, r in pairs))[:5]
        )


def stream_dedup_leaderboard(db):
    deduplicated = [
        duplicates[0] for duplicates in delivery.group_duplicates(b.attempts(db))
    ]
    return [row[1:] for row in b.rank_outcomes(b.extract_outcomes(deduplicated))]


def consume_stall_alerts(db):
    valid_readings = [
        (
            message.msg_offset,
            message.smoker_id,
            b.as_text(doc["timestamp"]),
            doc["temperature"],
            5,
        )
        for message, doc in b.parse_json_objects(db.reading_topic)
        if not messages.get_reading_error(message)
    ]
    for rows in b.group_by(valid_readings, lambda row: row[1]).values():
        flags = b.stall_flags([float(row[3]) for row in rows])
        yield from (row for row, stalled in zip(rows, flags) if stalled)


def stall_alert_lines(db):
    for offset, smoker_id, ts, value, size in consume_stall_alerts(db):
        detail = f"Temp stable at {value!r}°F over last {size} readings."
        yield offset, smoker_id, f"STALL DETECTED at {ts}: {detail}"


def stream_stall_transitions(db):
    for smoker_id, rows in b.group_readings_by_smoker(db).items():
        stall_no, was_stalled = 0, False
        for row, stalled in b.flag_stalls(rows):
            if stalled != was_stalled:
                stall_no = stall_no + stalled
                was_stalled = stalled
                transition = "began" if stalled else "ended"
                yield row.reading_id, smoker_id, stall_no, transition, row.taken_at, row.temperature


def stream_smoker_status(db):
    for smoker_id, rows in b.group_readings_by_smoker(db).items():
        latest, stalled = b.flag_stalls(sorted(rows, key=lambda row: row.taken_at))[-1]
        yield smoker_id, latest.reading_id, latest.taken_at, latest.temperature, len(
            rows
        ), stalled


def stream_cook_sessions(db):
    return _sessionize(db.reading_topic)


def stream_close_cook_sessions(db):
    on_time_messages, watermark = [], datetime.min
    for message in db.reading_topic:
        if message.arrived_at >= watermark:
            on_time_messages.append(message)
        watermark = max(watermark, message.arrived_at - timedelta(minutes=10))
    return [
        row
        for row in _sessionize(on_time_messages)
        if watermark - row[2] > timedelta(minutes=30)
    ]


def _sessionize(topic):
    for smoker_id, rows in b.group_by(topic, lambda row: row.smoker_id).items():
        sessions = []
        for ts in sorted(row.arrived_at for row in rows):
            if not sessions or ts - sessions[-1][-1] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(ts)
        yield from (
            (smoker_id, session[0], session[-1], len(session)) for session in sessions
        )
