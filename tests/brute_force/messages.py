import math
import re
from collections import Counter
from datetime import datetime, timedelta

from tests.brute_force import basics as b

ISO_FORM = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"


def decode_text(db):
    for message in db.post_topic:
        payload = message.payload
        text = b.decode_payload(message.payload)
        if payload is None:
            yield message.msg_offset, None, None, None, None
        else:
            n_chars = None if text is None else len(text)
            yield message.msg_offset, text is not None, text, len(payload), n_chars


def decode_json(db):
    for message, doc in b.parse_json_objects(db.attempt_json_topic):
        row = {name: b.as_text(doc.get(name)) for name in b.FIELDS}
        flag = doc.get("is_valid")
        event_id = doc.get("event_id")
        row["is_valid"] = flag if isinstance(flag, bool) else None
        row["event_id"] = (
            event_id if type(event_id) is int and -(2**63) <= event_id < 2**63 else None
        )
        yield message.msg_offset, *row.values()


def drop_blank(db):
    return [
        (message.msg_offset, message.payload.decode())
        for message, _ in b.parse_csv_messages(db)
    ]


def decode_csv(db):
    return [
        (message.msg_offset, *fields) for message, fields in b.parse_csv_messages(db)
    ]


def _parse_json_attempts(db):
    objects = b.parse_json_objects(db.attempt_json_topic)
    return [
        (message, doc) for message, doc in objects if doc.get("event") == b.EVENT_TYPE
    ]


def filter_event_type(db):
    return [
        (message.msg_offset, message.payload.decode())
        for message, _ in _parse_json_attempts(db)
    ]


def complete_readings(db):
    for message, doc in b.parse_json_objects(db.reading_topic):
        if get_reading_error(message) != "missing_field":
            yield message.msg_offset, b.json_type(doc, "timestamp"), b.json_type(
                doc, "temperature"
            )


def post_authors(db):
    for message, doc in b.parse_json_objects(db.post_topic):
        if not isinstance(doc.get("author"), list | dict):
            yield message.msg_offset, b.as_text(
                doc.get("author", "unknown")
            ), "author" not in doc


def get_reading_error(message):
    if message.payload is None:
        return "null_payload"
    if b.decode_payload(message.payload) is None:
        return "invalid_utf8"
    doc = b.json_value(message.payload.decode())
    if not isinstance(doc, dict):
        return "invalid_json" if doc is b.INVALID else "not_object"
    value = doc.get("temperature")
    if value is None or doc.get("timestamp") is None:
        return "missing_field"
    return (
        None
        if type(value) in (int, b.RawJsonNumber) and math.isfinite(value)
        else "bad_temperature"
    )


def rejected_records(db):
    rows = [
        (m.msg_offset, m.smoker_id, m.payload, get_reading_error(m))
        for m in db.reading_topic
    ]
    return [row for row in rows if row[-1]]


def parse_utc_timestamp(text):
    if not (isinstance(text, str) and re.fullmatch(ISO_FORM, text, re.ASCII)):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    return ts.replace(tzinfo=None) - (ts.utcoffset() or timedelta())


def iso_timestamp(db):
    for message, doc in b.parse_json_objects(db.attempt_json_topic):
        ts = parse_utc_timestamp(doc.get("ts"))
        yield message.msg_offset, ts, b.iso_seconds(ts), ts and ts.isoformat()


def project_outcomes(db):
    def get_field_text(doc, name):
        value = b.as_text(doc.get(name, ""))
        return "None" if value is None else value

    for message, doc in _parse_json_attempts(db):
        label = b.normalize_label(get_field_text(doc, "chosen_evolution"))
        is_valid = bool(doc.get("is_valid"))
        yield "json", message.msg_offset, label, is_valid, get_field_text(doc, "ts")
    for message, fields in b.parse_csv_messages(db):
        yield "csv", message.msg_offset, b.normalize_label(fields[2]), b.parse_bool(
            fields[4]
        ), fields[7] or ""


def csv_flag_readings(db):
    flag_counts = Counter(fields[4] for _, fields in b.parse_csv_messages(db))
    return [(flag, n, b.parse_bool(flag)) for flag, n in flag_counts.items()]


def json_flag_readings(db):
    for message, doc in b.parse_json_objects(db.attempt_json_topic):
        yield message.msg_offset, b.json_type(doc, "is_valid"), bool(
            doc.get("is_valid")
        )


def flag_coercion_audit(db):
    def get_coercions(doc):
        flag = doc.get("is_valid")
        parsed_flag = b.parse_bool(flag) if isinstance(flag, str) else flag == 1
        return b.json_type(doc, "is_valid"), bool(flag), parsed_flag

    return [
        (*key, n)
        for key, n in Counter(
            get_coercions(d) for _, d in _parse_json_attempts(db)
        ).items()
    ]
