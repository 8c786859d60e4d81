"""Shared SQL fragments for the DuckDB queries.

DuckDB maps case one code point at a time. The queries special-case ß, but not other letters with
multi-character or context-dependent mappings, such as İ and the Greek final sigma.
"""

from __future__ import annotations

from streamtally.functions.text import TRUE_TOKENS
from streamtally.operators.attempts import ATTEMPT_EVENT, ATTEMPT_FIELDS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_QUOTED_FIELD_PATTERN = '(?:"(?:[^"]|"")*"?)?'


def trim_lower(text: str) -> str:
    """Return SQL that trims and lowercases text, treating null as an empty string."""
    return f"lower(regexp_replace(coalesce({text}, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'))"


def normalize_label(text: str) -> str:
    """Return SQL that trims and capitalizes text for use as a grouping label."""
    return f"replace(upper({trim_lower(text)}[1]), 'ẞ', 'Ss') || {trim_lower(text)}[2:]"


def casefold(text: str) -> str:
    """Return SQL that trims and case-folds text for case-insensitive matching."""
    return f"replace({trim_lower(text)}, 'ß', 'ss')"


def is_yes(text: str) -> str:
    """Return a predicate that checks whether the normalized text is in ``TRUE_TOKENS``."""
    return f"({trim_lower(text)} IN {TRUE_TOKENS})"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half to even at one decimal place."""
    return f"coalesce(round_even(1000 * ({numerator})::DOUBLE / nullif({denominator}, 0), 0) / 10, 0)"


def place(key: str, partition_by: str = "NULL") -> str:
    """Return SQL for the ``place`` column, ranking by successes, attempts and then key."""
    order_by = f"successes DESC, attempts DESC, {key} NULLS FIRST"
    return (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place"
    )


def bar_len(partition_by: str = "NULL") -> str:
    """Return SQL that scales successes to a bar length, with the partition maximum at 40."""
    ratio = f"successes / nullif(max(successes) OVER (PARTITION BY {partition_by}), 0)"
    return f"coalesce(round_even({ratio} * 40, 0), 0)::INTEGER"


def tally(outcomes: str, keys: str = "label") -> str:
    """Return a subquery that counts attempts and successes per key."""
    return f"""(
        SELECT {keys}, count(*) AS attempts, count(*) FILTER (is_valid) AS successes
        FROM {outcomes} GROUP BY ALL)"""


def ranking_query(outcomes: str, key: str = "label") -> str:
    """Return a query for each key's rank, counts and success rate."""
    return f"SELECT {place(key)}, *, {SUCCESS_RATE} FROM {tally(outcomes, key)}"


def report_query(outcomes: str) -> str:
    """Return a query for the top, best, worst and overall report sections."""
    return f"""
    WITH ranked AS (SELECT {place("label")}, *, {bar_len()} AS bar_len FROM {tally(outcomes)}),
    sections AS (
        SELECT 'top' AS section, * FROM ranked WHERE place <= 5
        UNION ALL SELECT 'best', * REPLACE (NULL AS bar_len) FROM ranked WHERE place = 1
        UNION ALL SELECT 'worst', * REPLACE (NULL AS bar_len) FROM ranked
            WHERE place = (SELECT count(*) FROM ranked)
        UNION ALL SELECT 'overall', 0, NULL, count(*), count(*) FILTER (is_valid), NULL
            FROM {outcomes})
    SELECT * EXCLUDE (bar_len), attempts - successes AS failures,
        {percent("successes", "attempts")} AS success_pct,
        {percent("attempts - successes", "attempts")} AS fail_pct, bar_len
    FROM sections"""


def iso_seconds(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601 with whole seconds and a UTC offset."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S+00:00')"


def iso_micros(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601 with no offset, omitting zero microseconds."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def with_stall_flag(
    readings: str, key: str = "smoker_id", order: str = "reading_id"
) -> str:
    """Return a subquery that adds ``stalled`` and ``nth``, the 1-based row number per key."""
    return f"""(
        SELECT *, row_number() OVER five AS nth,
            count(*) OVER five = 5
            AND max(temperature) OVER five - min(temperature) OVER five <= 0.2::DOUBLE AS stalled
        FROM {readings} WINDOW five AS (PARTITION BY {key} ORDER BY {order} ROWS 4 PRECEDING))"""


def decoded_messages(topic: str) -> str:
    """Return a subquery that decodes each payload into ``text``, or null for invalid UTF-8."""
    return f"(SELECT *, try(decode(payload)) AS text FROM {topic})"


def strict_json(text: str) -> str:
    """Return SQL that parses text as strict JSON, yielding null if it is invalid.

    NaN and trailing commas are rejected explicitly because DuckDB would accept them.
    """
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text}::JSON END"
    )


def json_objects(topic: str) -> str:
    """Return a subquery that parses messages into ``doc`` and keeps only JSON objects."""
    parsed = f"SELECT *, {strict_json('text')} AS doc FROM {decoded_messages(topic)}"
    return f"(SELECT * FROM ({parsed}) WHERE json_type(doc) = 'OBJECT')"


def field(name: str) -> str:
    """Return SQL that extracts a field of ``doc`` as JSON text, null only if it is absent.

    For duplicate keys, the last value is used.
    """
    index_from_end = f"list_position(list_reverse(json_keys(doc)), '{name}')"
    return f"json_extract(doc, '$.*')[-{index_from_end}]"


def field_text(name: str, absent: str = "NULL", null_default: str = "NULL") -> str:
    """Return SQL that extracts a string field unquoted, or any other type as compact JSON.

    Missing fields fall back to ``absent`` and JSON nulls to ``null_default``.
    """
    value = field(name)
    return f"CASE WHEN {value} IS NULL THEN {absent} ELSE coalesce({value} ->> '$', {null_default}) END"


def field_type(name: str) -> str:
    """Return SQL for the JSON type name of a field."""
    return f"""replace(regexp_replace(lower(coalesce(json_type({field(name)}), 'absent')),
        'u?bigint|double', 'number'), 'varchar', 'string')"""


def is_truthy(name: str) -> str:
    """Return a predicate that is true unless the field is missing, null, false, zero or empty."""
    falsy = """('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')"""
    return f"coalesce({field(name)}::VARCHAR NOT IN {falsy}, false)"


def split_csv_record(record: str) -> str:
    """Return SQL that splits a CSV record into a list of unquoted fields."""
    raw_fields = f"regexp_extract_all(',' || rtrim({record}, chr(13) || chr(10)), ',({_QUOTED_FIELD_PATTERN}[^,]*)', 1)"
    unquoted = """replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')"""
    return f"""list_transform({raw_fields}, lambda cell: if(cell[1] = '"', {unquoted}, cell))"""


def csv_field_by_header(name: str) -> str:
    """Return SQL that looks up a ``COOK_RECORDS`` field by header name, using the last match."""
    return f"cells[len(header) + 1 - list_position(list_reverse(header), '{name}')]"


def author_counts(documents: str) -> str:
    """Return a query that counts messages per author in a subquery of JSON objects."""
    return f"""
    SELECT {field_text("author", absent="'unknown'")} AS author, count(*) AS messages
    FROM {documents} WHERE {field_type("author")} NOT IN ('array', 'object') GROUP BY ALL"""


SUCCESS_RATE = f"{percent('successes', 'attempts')} AS success_rate_pct"

OUTCOMES = f"""(
    SELECT *, {normalize_label("chosen_evolution")} AS label FROM attempts WHERE event = '{ATTEMPT_EVENT}')"""

READINGS = (
    "(SELECT * FROM readings WHERE taken_at IS NOT NULL AND isfinite(temperature))"
)

DEDUPLICATED_RULES = """(
    SELECT * FROM evolution_rules QUALIFY line_no = min(line_no) OVER (PARTITION BY evolution))"""

EFFECTIVE_RULES = f"""(
    SELECT *, {casefold("evolution")} AS match_key FROM {DEDUPLICATED_RULES}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY match_key))"""

JOIN_RULES = (
    f"LEFT JOIN {EFFECTIVE_RULES} ON match_key = {casefold('chosen_evolution')}"
)

ACTION_MATCHES_RULE = f"({casefold('chosen_action')} = {casefold('correct_action')})"

_CSV_ATTEMPT_COLUMNS = ", ".join(
    f"cells[{index}] AS {name}" for index, name in enumerate(ATTEMPT_FIELDS, 1)
)

CSV_ATTEMPTS = f"""(
    SELECT msg_offset, {_CSV_ATTEMPT_COLUMNS}
    FROM (SELECT *, {split_csv_record("text")} AS cells FROM {decoded_messages("attempt_csv_topic")})
    WHERE {trim_lower("text")} <> '')"""

CSV_OUTCOMES = f"""(
    SELECT 'csv' AS source, msg_offset, {normalize_label("chosen_evolution")} AS label,
        {is_yes("is_valid")} AS is_valid, coalesce(ts, '') AS ts_text
    FROM {CSV_ATTEMPTS})"""

JSON_ATTEMPTS = f"""(
    SELECT * FROM {json_objects("attempt_json_topic")}
    WHERE {field_text("event")} = '{ATTEMPT_EVENT}')"""

JSON_OUTCOMES = f"""(
    SELECT 'json' AS source, msg_offset,
        {normalize_label(field_text("chosen_evolution", "''", "'None'"))} AS label,
        {is_truthy("is_valid")} AS is_valid, {field_text("ts", "''", "'None'")} AS ts_text
    FROM {JSON_ATTEMPTS})"""

VALIDATED_READINGS = f"""(
    SELECT *, {field_text("timestamp")} AS reading_ts,
        try_cast({field_text("temperature")} AS DOUBLE) AS temperature,
        CASE
            WHEN payload IS NULL THEN 'null_payload'
            WHEN text IS NULL THEN 'invalid_utf8'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN reading_ts IS NULL OR {field_text("temperature")} IS NULL THEN 'missing_field'
            WHEN {field_type("temperature")} <> 'number' OR isfinite(temperature) IS NOT TRUE
                THEN 'bad_temperature'
        END AS reason
    FROM (SELECT *, {strict_json("text")} AS doc FROM {decoded_messages("reading_topic")}))"""

POST_DOCUMENTS = f"(SELECT *, {strict_json('file_text')} AS whole FROM post_files)"

POST_ELEMENTS = f"""(
    SELECT file_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS doc
    FROM (SELECT file_id, json_extract(whole, '$[*]') AS items FROM {POST_DOCUMENTS}))"""

_CSV_FIELD_PATTERN = rf"{_QUOTED_FIELD_PATTERN}[^,\r\n]*"

COOK_LINES = f"""(
    SELECT * EXCLUDE (file_text), coalesce(file_text, '') = '' AS is_empty,
        list_filter(regexp_extract_all(file_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*'),
            lambda line: line <> '') AS lines,
        {split_csv_record("lines[1]")} AS header
    FROM cook_files)"""

COOK_RECORDS = f"""(
    SELECT *, {split_csv_record("line")} AS cells
    FROM (
        SELECT * EXCLUDE (lines), generate_subscripts(lines[2:], 1) AS row_no,
            unnest(lines[2:]) AS line
        FROM {COOK_LINES}))"""

COOK_TEMPERATURES = rf"""(
    SELECT file_id, smoker_id, modified_at, try_cast(cell AS DOUBLE) AS temperature,
        row_number() OVER (PARTITION BY file_id ORDER BY row_no) - 1 AS pos,
        count(*) OVER (PARTITION BY file_id) AS n_in_file
    FROM (SELECT *, {csv_field_by_header("temperature")} AS cell FROM {COOK_RECORDS})
    WHERE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(cell AS DOUBLE)))"""
