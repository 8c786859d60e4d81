"""DuckDB SQL equivalents of the thermometer reading plans."""

from streamtally.plans.common_sql import READINGS, with_stall_flag, percent
from streamtally.plans.readings import SWEPT_SIZES, SWEPT_THRESHOLDS

ROLLING_RANGE = f"""
SELECT reading_id, smoker_id, count(*) OVER five AS n_readings,
    min(temperature) OVER five AS min_temperature, max(temperature) OVER five AS max_temperature,
    max_temperature - min_temperature AS temp_range
FROM {READINGS} WINDOW five AS (PARTITION BY smoker_id ORDER BY reading_id ROWS 4 PRECEDING)"""

DETECT_STALLS = f"""
SELECT reading_id, smoker_id, taken_at, temperature, 5 AS window_size
FROM {with_stall_flag(READINGS)} WHERE stalled"""

DETECT_STALLS_SINGLE_SERIES = f"""
SELECT nth - 1 AS seq, reading_id, lag(reading_id, 4) OVER (ORDER BY nth) AS first_reading_id,
    temperature
FROM {with_stall_flag(READINGS, "NULL", "cook_id NULLS FIRST, reading_id")} QUALIFY stalled"""

STALL_EPISODES = f"""
SELECT smoker_id, min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id,
    count(*) AS n_alerts, min(taken_at) AS started_at, max(taken_at) AS ended_at,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM (
    SELECT *, nth - row_number() OVER (PARTITION BY smoker_id ORDER BY nth) AS episode
    FROM {with_stall_flag(READINGS)} WHERE stalled)
GROUP BY smoker_id, episode"""

STALL_PARAMETER_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {size} AS window_size, {threshold}::DOUBLE AS threshold, count(*) AS full_windows,
        count(*) FILTER (is_flat) AS alerts,
        count(DISTINCT [smoker_id]) FILTER (is_flat) AS series_alerted
    FROM (
        SELECT smoker_id,
            max(temperature) OVER w - min(temperature) OVER w <= {threshold}::DOUBLE AS is_flat
        FROM {READINGS}
        WINDOW w AS (PARTITION BY smoker_id ORDER BY reading_id ROWS {size - 1} PRECEDING)
        QUALIFY count(*) OVER w = {size})"""
    for size in SWEPT_SIZES
    for threshold in SWEPT_THRESHOLDS
)

STALLS_BY_TIME_WINDOW = f"""
SELECT reading_id, smoker_id, taken_at, count(*) OVER w AS n_readings,
    max(temperature) OVER w - min(temperature) OVER w AS temp_range
FROM {READINGS}
WINDOW w AS (PARTITION BY smoker_id ORDER BY taken_at RANGE INTERVAL 10 MINUTES PRECEDING)
QUALIFY n_readings >= 5 AND temp_range < 2
    AND min(taken_at) OVER w <= taken_at - INTERVAL 5 MINUTES"""

COOK_SUMMARY = f"""
SELECT cook_id, count(*) AS n_readings, min(taken_at) AS started_at, max(taken_at) AS ended_at,
    max(temperature) AS peak_temperature, count(*) FILTER (stalled) AS n_alerts,
    arg_min(taken_at, reading_id) FILTER (stalled) AS first_stall_at,
    arg_min(temperature, reading_id) FILTER (stalled) AS stall_temperature,
    {percent("n_alerts", "n_readings")} AS stalled_pct
FROM {with_stall_flag(READINGS, "cook_id")} WHERE cook_id IS NOT NULL GROUP BY cook_id"""
