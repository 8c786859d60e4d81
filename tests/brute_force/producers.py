import base64
import csv
import io
import json

from tests.brute_force import basics as b
from tests.brute_force import files, rules


def _to_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def attempt_to_json(values):
    return json.dumps(dict(zip(b.FIELDS, values)))


def publish_post_files(db):
    for file_id, pos, text in files.scan_json_array(db):
        doc = json.loads(text) if text.startswith("{") else {}
        values = doc.get("author"), doc.get("message")
        yield file_id, pos, text, *(
            value if isinstance(value, str) else None for value in values
        )


def publish_cook_files(db):
    smoker_id_by_file = {file.file_id: file.smoker_id for file in db.cook_files}
    for file_id, seq, sent_at, temperature in files.project_readings(db):
        payload = json.dumps({"timestamp": sent_at, "temperature": temperature})
        yield file_id, smoker_id_by_file[file_id], seq, sent_at, temperature, payload


def publish_attempts_json(db):
    return [
        (row[-1], *row[:-1], attempt_to_json(row))
        for _, *row in rules.build_envelope(db)
    ]


def publish_attempts_csv(db):
    for _, *row in rules.build_envelope(db):
        yield row[8], *(text or "" for text in row[1:4]), str(row[4]), row[
            7
        ], _to_csv_line(row)


def _iter_attempt_values(db):
    for row in db.attempts:
        formatted_row = row._replace(ts=b.iso_seconds(row.ts))
        yield row.attempt_id, [getattr(formatted_row, name) for name in b.FIELDS]


def encode_json(db):
    return [
        (attempt_id, attempt_to_json(values))
        for attempt_id, values in _iter_attempt_values(db)
    ]


def encode_csv(db):
    return [
        (attempt_id, _to_csv_line(values))
        for attempt_id, values in _iter_attempt_values(db)
    ]


def write_topic(db):
    return [
        (p.post_id, json.dumps({"message": p.message, "author": p.author}))
        for p in db.posts
    ]


def custom_codec(db):
    for post in db.posts:
        encoded = post.message and base64.b64encode(post.message.encode()).decode()
        yield post.post_id, encoded, post.message
