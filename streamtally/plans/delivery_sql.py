"""DuckDB SQL equivalents of the delivery plans."""

from streamtally.plans.common_sql import trim_lower, decoded_messages
from streamtally.plans.delivery import TOPICS

PARTITION_BY_EVENT = "PARTITION BY run_id, event_id, if(run_id IS NULL OR event_id IS NULL, attempt_id, 0)"

DEDUP_KEEP_FIRST = f"""
SELECT attempt_id, run_id, event_id, chosen_evolution, chosen_action, is_valid, ts,
    count(*) OVER ({PARTITION_BY_EVENT}) AS copies
FROM attempts QUALIFY row_number() OVER ({PARTITION_BY_EVENT} ORDER BY attempt_id) = 1"""

ASSIGN_SEQUENCE = """
SELECT choice_id, chosen_at, row_number() OVER (ORDER BY chosen_at, choice_id) - 1 AS event_id
FROM attempt_choices"""

EVENT_ID_GAPS = """
SELECT run_id,
    lag(event_id, 1, -1) OVER (PARTITION BY run_id ORDER BY event_id) + 1 AS first_missing,
    event_id - 1 AS last_missing, event_id - first_missing AS n_missing
FROM (SELECT DISTINCT run_id, event_id FROM attempts WHERE run_id IS NOT NULL AND event_id >= 0)
QUALIFY n_missing > 0"""

LATE_ARRIVALS = """
SELECT *, max(ts) OVER (PARTITION BY run_id ORDER BY attempt_id) AS newest_ts,
    (epoch_us(newest_ts) - epoch_us(ts)) // 1000000 AS behind_seconds
FROM (SELECT DISTINCT attempt_id, run_id, ts FROM attempts WHERE run_id IS NOT NULL)
QUALIFY ts < newest_ts"""

_ALL_MESSAGES = " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, msg_offset, arrived_at, payload, text FROM {decoded_messages(topic)}"
    for topic in TOPICS
)

TOPIC_HEALTH = f"""
SELECT topic, arrived_at::DATE AS arrival_day, count(*) AS messages,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS total_bytes,
    count(*) - count(payload) AS null_payloads, count(payload) - count(text) AS invalid_utf8,
    count(text) FILTER (is_blank) AS blank_payloads,
    count(text) FILTER (nth > 1 AND NOT is_blank) AS repeats
FROM (
    SELECT *, {trim_lower("text")} = '' AS is_blank,
        row_number() OVER (PARTITION BY topic, payload ORDER BY msg_offset) AS nth
    FROM ({_ALL_MESSAGES}))
GROUP BY ALL"""

REDACT_TEXT = r"""
SELECT log_id, log_level,
    replace(replace(replace(replace(message,
        coalesce(user_name, ''), 'USER'),
        coalesce(home_dir, ''), '~'),
        coalesce(work_dir, ''), 'PROJECT_ROOT'),
        '\', '/') AS redacted
FROM process_logs"""
