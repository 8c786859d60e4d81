"""DuckDB SQL equivalents of the producer plans that have deterministic payloads."""

from streamtally.operators.attempts import ATTEMPT_FIELDS
from streamtally.plans.common_sql import COOK_TEMPERATURES, iso_micros, iso_seconds

_STORED_ATTEMPTS = f"(SELECT * REPLACE ({iso_seconds('ts')} AS ts) FROM attempts)"

ATTEMPT_AS_JSON = f"to_json(struct_pack({', '.join(ATTEMPT_FIELDS)}))::VARCHAR"

PUBLISH_COOK_FILES = f"""
SELECT file_id, smoker_id, pos AS seq, {iso_micros("modified_at + to_seconds(pos)")} AS sent_ts,
    temperature, json_object('timestamp', sent_ts, 'temperature', temperature)::VARCHAR AS payload
FROM {COOK_TEMPERATURES}"""

ENCODE_JSON = f"SELECT attempt_id, {ATTEMPT_AS_JSON} AS payload FROM {_STORED_ATTEMPTS}"

ENCODE_CSV = rf"""
SELECT attempt_id, array_to_string(list_transform(
    [event, species, chosen_evolution, chosen_action,
        CASE WHEN is_valid THEN 'True' WHEN NOT is_valid THEN 'False' END,
        message, author, ts, event_id::VARCHAR],
    lambda cell: if(regexp_matches(cell, '[,"\r\n]'),
        '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))), ',') AS line
FROM {_STORED_ATTEMPTS}"""

WRITE_TOPIC = "SELECT post_id, to_json(struct_pack(message, author))::VARCHAR AS payload FROM posts"

CUSTOM_CODEC = (
    "SELECT post_id, base64(encode(message)) AS wire_text, message FROM posts"
)
