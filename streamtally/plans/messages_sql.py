"""DuckDB SQL equivalents of the message plans."""

from streamtally.plans import common_sql as sql
from streamtally.plans.common_sql import (
    field,
    field_text,
    field_type,
    json_objects,
    decoded_messages,
)

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
)

DECODE_TEXT = f"""
SELECT msg_offset, if(payload IS NULL, NULL, text IS NOT NULL) AS is_utf8, text AS decoded,
    octet_length(payload) AS n_bytes, length(text) AS n_chars
FROM {decoded_messages("post_topic")}"""

DECODE_JSON = f"""
SELECT msg_offset, {field_text("event")} AS event, {field_text("species")} AS species,
    {field_text("chosen_evolution")} AS chosen_evolution,
    {field_text("chosen_action")} AS chosen_action,
    CASE {field("is_valid")}::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS is_valid,
    {field_text("message")} AS message, {field_text("author")} AS author, {field_text("ts")} AS ts,
    try_cast(regexp_extract({field("event_id")}::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS event_id
FROM {json_objects("attempt_json_topic")}"""

DROP_BLANK = f"""
SELECT msg_offset, text FROM {decoded_messages("attempt_csv_topic")} WHERE {sql.trim_lower("text")} <> ''"""

DECODE_CSV = f"SELECT * FROM {sql.CSV_ATTEMPTS}"

FILTER_EVENT_TYPE = f"SELECT msg_offset, text FROM {sql.JSON_ATTEMPTS}"

COMPLETE_READINGS = f"""
SELECT msg_offset, {field_type("timestamp")} AS timestamp_type,
    {field_type("temperature")} AS temperature_type
FROM {json_objects("reading_topic")}
WHERE timestamp_type NOT IN ('absent', 'null') AND temperature_type NOT IN ('absent', 'null')"""

POST_AUTHORS = f"""
SELECT msg_offset, {field_text("author", absent="'unknown'")} AS author,
    {field("author")} IS NULL AS is_default
FROM {json_objects("post_topic")} WHERE {field_type("author")} NOT IN ('array', 'object')"""

REJECTED_RECORDS = f"""
SELECT msg_offset, smoker_id, payload, reason
FROM {sql.VALIDATED_READINGS} WHERE reason IS NOT NULL"""

ISO_TIMESTAMP = rf"""
WITH parts AS (
    SELECT msg_offset, regexp_extract({field_text("ts")}, '^{_ISO_TIMESTAMP_PATTERN}$') AS ts,
        regexp_extract(ts, '[+-]\d\d:\d\d$') AS zone
    FROM {json_objects("attempt_json_topic")})
SELECT msg_offset,
    try_cast(rtrim(left(ts, length(ts) - length(zone)), 'Z') AS TIMESTAMP)
        - coalesce(try_cast(nullif(ltrim(zone, '+'), '') || ':00' AS INTERVAL), INTERVAL 0 HOURS)
        AS event_time,
    {sql.iso_seconds("event_time")} AS iso_seconds, {sql.iso_micros("event_time")} AS iso_micros
FROM parts"""

PROJECT_OUTCOMES = (
    f"SELECT * FROM {sql.JSON_OUTCOMES} UNION ALL SELECT * FROM {sql.CSV_OUTCOMES}"
)

CSV_FLAG_READINGS = f"""
SELECT is_valid AS flag, count(*) AS messages, {sql.is_yes("is_valid")} AS succeeds
FROM {sql.CSV_ATTEMPTS} GROUP BY is_valid"""

JSON_FLAG_READINGS = f"""
SELECT msg_offset, {field_type("is_valid")} AS json_type, {sql.is_truthy("is_valid")} AS succeeds
FROM {json_objects("attempt_json_topic")}"""

FLAG_COERCION_AUDIT = f"""
SELECT json_type, json_truthy,
    if(json_type = 'number', try_cast(flag AS DOUBLE) = 1, {sql.is_yes("flag")}) AS bool_token,
    count(*) AS messages
FROM (
    SELECT {field_type("is_valid")} AS json_type, {sql.is_truthy("is_valid")} AS json_truthy,
        {field_text("is_valid")} AS flag
    FROM {sql.JSON_ATTEMPTS})
GROUP BY ALL"""
