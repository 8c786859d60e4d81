"""DuckDB SQL equivalents of the leaderboard plans."""

from streamtally.plans import common_sql as sql
from streamtally.plans.common_sql import OUTCOMES, SUCCESS_RATE, percent, place, tally

SUCCESS_ROLLUP = f"SELECT *, {SUCCESS_RATE} FROM {tally(OUTCOMES)}"

OVERALL_STATS = f"""
SELECT count(*) AS total, count(*) FILTER (is_valid) AS success, total - success AS fail,
    {percent("success", "total")} AS success_pct, {percent("fail", "total")} AS fail_pct
FROM {OUTCOMES}"""

TOP_EVOLUTIONS = f"{sql.ranking_query(OUTCOMES)} QUALIFY place <= 5"

RANK_LEADERBOARD = sql.ranking_query(OUTCOMES, "author")

TOP_K_PER_SPECIES = f"""
SELECT species, {place("author", "species")}, author, attempts, successes, {SUCCESS_RATE}
FROM {tally(OUTCOMES, "species, author")} QUALIFY place <= 5"""

BEST_AND_WORST = f"""
WITH ranked AS (
    SELECT *, {place("label", "hour_start")}, count(*) OVER (PARTITION BY hour_start) AS places
    FROM {tally(OUTCOMES, "date_trunc('hour', arrived_at) AS hour_start, label")})
SELECT hour_start, 'best' AS standing, label, attempts, successes, {SUCCESS_RATE}
FROM ranked WHERE place = 1
UNION ALL
SELECT hour_start, 'worst', label, attempts, successes, {SUCCESS_RATE} FROM ranked WHERE place = places"""

SCALED_SPECIES_LEADERS = f"""
SELECT species, {place("label", "species")}, label, attempts, successes,
    {sql.bar_len("species")} AS bar_len
FROM {tally(OUTCOMES, "species, label")} QUALIFY place <= 5"""

_RUN_LEADERS = f"""(
    SELECT *, {place("label", "run_id")}, {sql.bar_len("run_id")} AS bar_len, {SUCCESS_RATE},
        label || repeat(' ', 9 - length(label)) AS padded
    FROM {tally(OUTCOMES, "run_id, label")} QUALIFY place <= 5)"""

FORMAT_LEADERBOARD = f"""
SELECT run_id, place, label,
    printf('- %s  attempts=%-4d  successes=%-4d  rate=%5.1f%%',
        padded, attempts, successes, success_rate_pct) AS line
FROM {_RUN_LEADERS}"""

FORMAT_BARS = f"""
SELECT run_id, place, label, bar_len,
    printf('%s | %s%s | %d (%.1f%%)',
        padded, repeat('█', bar_len), repeat(' ', 40 - bar_len),
        successes, success_rate_pct) AS line
FROM {_RUN_LEADERS}"""

VERDICT_SHARES = f"""
SELECT run_id, count(*) AS messages, count(is_valid) AS verdicts,
    {percent("verdicts", "messages")} AS verdict_pct,
    {percent("count(*) FILTER (is_valid)", "verdicts")} AS success_pct
FROM attempts GROUP BY run_id"""

LABEL_SPELLINGS = f"""
SELECT chosen_evolution, label, count(*) AS attempts FROM {OUTCOMES} GROUP BY ALL"""

MERGE_MISSPELLED_LABELS = f"""
WITH RECURSIVE labels AS (
    SELECT *, row_number() OVER (ORDER BY attempts DESC, label) AS node FROM {tally(OUTCOMES)}),
shortened AS (
    SELECT node, cut, left(label, cut) || substr(label, cut + 2) AS rest
    FROM (SELECT *, unnest(range(length(label))) AS cut FROM labels)),
links AS (
    SELECT one.node, other.node AS neighbour
    FROM shortened one JOIN shortened other USING (cut, rest)
    UNION SELECT shortened.node, labels.node FROM shortened JOIN labels ON rest = label
    UNION SELECT labels.node, shortened.node FROM shortened JOIN labels ON rest = label),
reached AS (
    SELECT node AS origin, node FROM labels
    UNION SELECT origin, neighbour FROM reached JOIN links USING (node) WHERE origin < neighbour)
SELECT label, attempts, arg_min(label, node) OVER kin AS family,
    (sum(attempts) OVER kin)::BIGINT AS family_attempts,
    (sum(successes) OVER kin)::BIGINT AS family_successes
FROM labels JOIN (SELECT node, min(origin) AS root FROM reached GROUP BY node) USING (node)
WINDOW kin AS (PARTITION BY root)"""

LEADERBOARD_SNAPSHOTS = f"""
WITH changes AS {tally(OUTCOMES, "label, epoch_us(arrived_at) // 15000000 + 1 AS tick")},
totals AS (
    SELECT tick, (sum(sum(attempts)) OVER (ORDER BY tick))::BIGINT AS total,
        (sum(sum(successes)) OVER (ORDER BY tick))::BIGINT AS total_successes
    FROM changes GROUP BY tick),
standings AS (
    SELECT label, tick AS since, lead(tick) OVER own AS until, max(tick) OVER () AS last_tick,
        (sum(attempts) OVER own)::BIGINT AS attempts, (sum(successes) OVER own)::BIGINT AS successes
    FROM changes WINDOW own AS (PARTITION BY label ORDER BY tick)),
leaders AS (
    SELECT *, {place("label", "tick")}
    FROM (
        SELECT label, attempts, successes,
            unnest(range(since, coalesce(until, last_tick + 1))) AS tick
        FROM standings)
    QUALIFY place <= 5)
SELECT make_timestamp(leaders.tick * 15000000) AS report_at, place, label, attempts, successes,
    {SUCCESS_RATE}, total, total_successes
FROM leaders ASOF JOIN totals ON leaders.tick >= totals.tick"""

_LOGGED_OUTCOMES = f"""(
    SELECT {sql.normalize_label("cells[3]")} AS label, {sql.is_yes("cells[5]")} AS is_valid
    FROM (
        SELECT DISTINCT process_id, logged_at, message, {sql.split_csv_record("message[7:]")} AS cells
        FROM process_logs WHERE starts_with(message, 'sent: ')))"""

LEADERBOARD_FROM_LOGS = sql.ranking_query(_LOGGED_OUTCOMES)

PUBLISH_REPORT = sql.report_query(OUTCOMES)

APPEND_BATCHES = f"""
SELECT arrived_at::DATE AS batch_day, label, is_valid IS TRUE AS is_valid, ts FROM {OUTCOMES}"""

UPSERT_LEADERBOARD = f"""
SELECT author, label, count(*) AS attempts, count(*) FILTER (is_valid) AS successes, {SUCCESS_RATE},
    min(arrived_at::DATE) AS first_day, max(arrived_at::DATE) AS last_day
FROM {OUTCOMES} GROUP BY author, label"""
