"""DuckDB SQL for the final results of the streaming plans."""

from streamtally.plans import common_sql as sql
from streamtally.plans.common_sql import (
    OUTCOMES,
    SUCCESS_RATE,
    READINGS,
    with_stall_flag,
    place,
    tally,
)
from streamtally.plans.delivery_sql import PARTITION_BY_EVENT
from streamtally.plans.messages_sql import PROJECT_OUTCOMES
from streamtally.plans.posts_sql import COUNT_BY_KEY
from streamtally.plans.producers_sql import ATTEMPT_AS_JSON
from streamtally.plans.readings_sql import DETECT_STALLS

READ_TOPIC = "SELECT msg_offset, arrived_at, payload FROM reading_topic"

STREAM_TRANSCODE_CSV_TO_JSON = f"""
SELECT msg_offset, {ATTEMPT_AS_JSON} AS payload, chosen_evolution, is_valid, event_id
FROM (
    SELECT * REPLACE (
        {sql.is_yes("is_valid")} AS is_valid,
        try_cast(regexp_extract(event_id, '^[0-9]{{1,18}}$') AS BIGINT) AS event_id)
    FROM {sql.CSV_ATTEMPTS} WHERE event = 'evolution_attempt')"""

CONSUME_AUTHOR_COUNTS = sql.author_counts(sql.json_objects("post_topic"))

STREAM_COUNT_BY_KEY = COUNT_BY_KEY

CONSUME_JSON_LEADERBOARD = (
    f"SELECT * EXCLUDE (bar_len) FROM ({sql.report_query(sql.JSON_OUTCOMES)})"
)

CONSUME_CSV_LEADERBOARD = f"""
SELECT * FROM ({sql.report_query(sql.CSV_OUTCOMES)}) WHERE section IN ('overall', 'top')"""

STREAM_LEADERBOARD = sql.report_query(OUTCOMES)

STREAM_COMBINED_LEADERBOARD = f"""
SELECT {place("label")}, *
FROM (
    SELECT label, count(*) AS attempts, count(*) FILTER (source = 'csv') AS csv_attempts,
        count(*) FILTER (is_valid) AS successes
    FROM ({PROJECT_OUTCOMES}) GROUP BY label)"""

_WINDOWED_OUTCOMES = f"""(
    SELECT *,
        time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {OUTCOMES} WHERE ts IS NOT NULL)"""

STREAM_SLIDING_LEADERBOARD = f"""
SELECT window_start, {place("label", "window_start")}, label, attempts, successes, {SUCCESS_RATE}
FROM {tally(_WINDOWED_OUTCOMES, "window_start, label")} QUALIFY place <= 5"""

_DEDUPLICATED_OUTCOMES = f"""(
    SELECT * FROM {OUTCOMES} QUALIFY row_number() OVER ({PARTITION_BY_EVENT} ORDER BY attempt_id) = 1)"""

STREAM_DEDUP_LEADERBOARD = (
    f"SELECT *, {SUCCESS_RATE} FROM {tally(_DEDUPLICATED_OUTCOMES)}"
)

_ACCEPTED_READINGS = f"(SELECT * FROM {sql.VALIDATED_READINGS} WHERE reason IS NULL)"

CONSUME_STALL_ALERTS = f"""
SELECT msg_offset, smoker_id, reading_ts, temperature, 5 AS window_size
FROM {with_stall_flag(_ACCEPTED_READINGS, order="msg_offset")} WHERE stalled"""

_TEMPERATURE_TEXT = sql.field_text("temperature")

STALL_ALERT_LINES = f"""
SELECT msg_offset, smoker_id, 'STALL DETECTED at ' || reading_ts || ': Temp stable at '
    || if(regexp_full_match({_TEMPERATURE_TEXT}, '-?[0-9]+'), {_TEMPERATURE_TEXT}, temperature::VARCHAR)
    || '°F over last 5 readings.' AS line
FROM {with_stall_flag(_ACCEPTED_READINGS, order="msg_offset")} WHERE stalled"""

STREAM_DETECT_STALLS = DETECT_STALLS

STREAM_STALL_TRANSITIONS = f"""
SELECT reading_id, smoker_id,
    (row_number() OVER (PARTITION BY smoker_id ORDER BY reading_id) + 1) // 2 AS stall_no,
    if(stalled, 'began', 'ended') AS transition, taken_at, temperature
FROM (
    SELECT * FROM {with_stall_flag(READINGS)}
    QUALIFY stalled <> lag(stalled, 1, false) OVER (PARTITION BY smoker_id ORDER BY reading_id))"""

STREAM_SMOKER_STATUS = f"""
SELECT smoker_id, reading_id, taken_at, temperature, nth AS n_readings, stalled
FROM {with_stall_flag(READINGS, order="taken_at, reading_id")}
QUALIFY nth = count(*) OVER (PARTITION BY smoker_id)"""

_SESSIONS_TEMPLATE = """
WITH marked AS (
    SELECT *, arrived_at - lag(arrived_at) OVER in_time > INTERVAL 30 MINUTES AS follows_silence
    FROM {messages} WINDOW in_time AS (PARTITION BY smoker_id ORDER BY arrived_at)),
numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER in_time AS session_no
    FROM marked WINDOW in_time AS (PARTITION BY smoker_id ORDER BY arrived_at))
SELECT smoker_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS messages
FROM numbered GROUP BY smoker_id, session_no"""

STREAM_COOK_SESSIONS = _SESSIONS_TEMPLATE.format(messages="reading_topic")

_ON_TIME_MESSAGES = """(
    SELECT * FROM reading_topic
    QUALIFY arrived_at >= max(arrived_at) OVER (ORDER BY msg_offset) - INTERVAL 10 MINUTES)"""

STREAM_CLOSE_COOK_SESSIONS = f"""
SELECT * FROM ({_SESSIONS_TEMPLATE.format(messages=_ON_TIME_MESSAGES)})
WHERE ended_at + INTERVAL 40 MINUTES < (SELECT max(arrived_at) FROM reading_topic)"""
