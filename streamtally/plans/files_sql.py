"""DuckDB SQL equivalents of the source file plans."""

from streamtally.plans.common_sql import (
    COOK_LINES,
    COOK_RECORDS,
    COOK_TEMPERATURES,
    POST_DOCUMENTS,
    csv_field_by_header,
    iso_micros,
)

SCAN_CSV = f"""
SELECT file_id, row_no, nullif({csv_field_by_header("timestamp")}, '') AS ts_text,
    nullif({csv_field_by_header("temperature")}, '') AS temperature_text
FROM {COOK_RECORDS} WHERE list_has_all(header, ['timestamp', 'temperature'])"""

PROJECT_READINGS = f"""
SELECT file_id, pos, {iso_micros("modified_at + to_seconds(pos)")} AS timestamp, temperature
FROM {COOK_TEMPERATURES}"""

CHECK_SOURCE_FILES = f"""
WITH checked AS (
    SELECT 'post_files' AS source, file_id,
        CASE
            WHEN coalesce(file_text, '') = '' THEN 'empty'
            WHEN whole IS NULL THEN 'invalid_json'
            WHEN json_type(whole) <> 'ARRAY' THEN 'not_array'
            ELSE 'ok'
        END AS status,
        json_array_length(whole)::BIGINT AS total,
        len(list_filter(json_type(whole, '$[*]'), lambda kind: kind = 'OBJECT')) AS good
    FROM {POST_DOCUMENTS}
    UNION ALL
    SELECT 'cook_files', file_id,
        CASE
            WHEN is_empty THEN 'empty'
            WHEN list_contains(header, 'temperature') THEN 'ok'
            ELSE 'missing_column'
        END,
        len(lines) - 1, coalesce(n_in_file, 0)
    FROM {COOK_LINES}
    LEFT JOIN (SELECT DISTINCT file_id, n_in_file FROM {COOK_TEMPERATURES}) USING (file_id))
SELECT source, file_id, status, if(status = 'ok', total, NULL) AS records,
    if(status = 'ok', total - good, NULL) AS bad_records
FROM checked"""
