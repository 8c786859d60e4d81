"""Shared helpers for the brute-force plans, based on Python's built-in string methods."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from fractions import Fraction

FIELDS = "event species chosen_evolution chosen_action is_valid message author ts event_id".split()
EVENT_TYPE = "evolution_attempt"
INVALID = object()
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def normalize_text(text):
    return (text or "").strip(WHITESPACE).lower()


def normalize_label(text):
    return normalize_text(text).capitalize()


def folded(text):
    return (text or "").strip(WHITESPACE).casefold()


def parse_bool(text):
    return normalize_text(text) in {"1", "true", "t", "yes", "y"}


def percent(count, total):
    return float(round(Fraction(100 * count, total), 1)) if total else 0.0


def bar_len(successes, max_successes):
    return round(successes / max_successes * 40) if max_successes else 0


def nulls_first_key(value):
    return (value is not None, value)


def iso_seconds(ts):
    return ts and ts.isoformat(timespec="seconds") + "+00:00"


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def tally_outcomes(outcomes):
    """Aggregate ``(key, is_valid)`` pairs into ``(key, attempts, successes)`` rows in rank order."""
    groups = group_by(outcomes, lambda pair: pair[0])
    rows = [
        (key, len(pairs), sum(bool(is_valid) for _, is_valid in pairs))
        for key, pairs in groups.items()
    ]
    return sorted(rows, key=lambda row: (-row[2], -row[1], nulls_first_key(row[0])))


def rank_outcomes(outcomes):
    """Return a ``(rank, key, attempts, successes, rate)`` row for each key."""
    return [
        (rank, *row, percent(row[2], row[1]))
        for rank, row in enumerate(tally_outcomes(outcomes), 1)
    ]


def build_report(outcomes):
    def build_row(section, rank, key, n, successes, bar_length=None):
        return (
            section,
            rank,
            key,
            n,
            successes,
            n - successes,
            percent(successes, n),
            percent(n - successes, n),
            bar_length,
        )

    ranked = [row[:4] for row in rank_outcomes(outcomes)]
    return [
        build_row(
            "overall",
            0,
            None,
            sum(row[2] for row in ranked),
            sum(row[3] for row in ranked),
        ),
        *(build_row("best", *row) for row in ranked[:1]),
        *(build_row("worst", *row) for row in ranked[-1:]),
        *(build_row("top", *row, bar_len(row[3], ranked[0][3])) for row in ranked[:5]),
    ]


def attempts(db):
    return [row for row in db.attempts if row.event == EVENT_TYPE]


def extract_outcomes(rows):
    return [(normalize_label(row.chosen_evolution), row.is_valid) for row in rows]


def get_first_rule_per_evolution(db):
    return [
        rows[0]
        for rows in group_by(db.evolution_rules, lambda row: row.evolution).values()
    ]


def rules(db):
    return {folded(rule.evolution): rule for rule in get_first_rule_per_evolution(db)}


def is_correct_action(row, effective_rules):
    rule = effective_rules.get(folded(row.chosen_evolution))
    return folded(row.chosen_action) == folded(rule and rule.correct_action)


def decode_payload(payload):
    try:
        return payload.decode()
    except (AttributeError, UnicodeDecodeError):
        return None


class RawJsonNumber(float):
    """A JSON number that preserves its source text."""

    def __init__(self, text):
        self.text = text


def json_value(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_constant=reject_constant, parse_float=RawJsonNumber
        )
    except (TypeError, ValueError):
        return INVALID


def parse_json_objects(topic):
    parsed = (
        (message, json_value(decode_payload(message.payload))) for message in topic
    )
    return [(message, value) for message, value in parsed if isinstance(value, dict)]


def as_json(value):
    if isinstance(value, list):
        return f"[{','.join(map(as_json, value))}]"
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{as_json(k)}:{as_json(v)}" for k, v in value.items()) + "}"
        )
    return (
        value.text
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return value if value is None or isinstance(value, str) else as_json(value)


def json_type(doc, field):
    type_names = {
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    return type_names.get(type(doc[field]), "number") if field in doc else "absent"


def parse_csv_fields(text):
    """Parse a CSV message into nine fields. Line breaks do not end the record, even if unquoted."""
    newlines, placeholders = "\r\n", "\ue000\ue001"
    (fields,) = csv.reader(
        [text.rstrip(newlines).translate(str.maketrans(newlines, placeholders))]
    )
    return (
        [field.translate(str.maketrans(placeholders, newlines)) for field in fields]
        + [None] * 9
    )[:9]


def parse_csv_messages(db):
    decoded = (
        (message, decode_payload(message.payload)) for message in db.attempt_csv_topic
    )
    return [
        (message, parse_csv_fields(text))
        for message, text in decoded
        if normalize_text(text)
    ]


def parse_csv_columns(text, *columns):
    """Return the given columns of each data record, or None if any is missing from the header."""
    reader = csv.reader(io.StringIO(text or "", newline=""))
    header, *records = [row for row in reader if row] or [[]]
    col_index = {name: i for i, name in enumerate(header)}
    if not set(columns) <= set(col_index):
        return None
    return [
        [(row + [""] * len(header))[col_index[name]] or None for name in columns]
        for row in records
    ]


def parse_decimal(text):
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_temperatures(file):
    numbers = (
        parse_decimal(field)
        for (field,) in parse_csv_columns(file.file_text, "temperature") or []
    )
    return [number for number in numbers if number is not None]


def parse_json_array(file):
    value = json_value(file.file_text)
    return value if isinstance(value, list) else []


def readings(db):
    return [
        row
        for row in db.readings
        if row.taken_at
        and row.temperature is not None
        and math.isfinite(row.temperature)
    ]


def group_readings_by_smoker(db):
    return group_by(readings(db), lambda row: row.smoker_id)


def stall_flags(values, size=5, threshold=0.2):
    windows = (values[max(0, i + 1 - size) : i + 1] for i in range(len(values)))
    return [
        len(window) == size and max(window) - min(window) <= threshold
        for window in windows
    ]


def flag_stalls(rows):
    return list(zip(rows, stall_flags([row.temperature for row in rows])))
