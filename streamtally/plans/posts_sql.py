"""DuckDB SQL equivalents of the post plans."""

from streamtally.plans.common_sql import casefold, percent

COUNT_BY_KEY = "SELECT author, count(*) AS messages FROM posts GROUP BY author"

RUNNING_COUNT = """
SELECT post_id, author, row_number() OVER (PARTITION BY author ORDER BY post_id) AS messages_so_far
FROM posts"""

DEDUP_KEEP_LAST = f"""
SELECT post_id, author, message, count(*) OVER alike AS n_posts,
    count(DISTINCT [author]) OVER alike AS spellings
FROM posts WINDOW alike AS (PARTITION BY {casefold("author")})
QUALIFY row_number() OVER (alike ORDER BY post_id DESC) = 1"""

TOP_AUTHORS_DAILY = f"""
SELECT post_day,
    row_number() OVER (PARTITION BY post_day ORDER BY messages DESC, author NULLS FIRST) AS place,
    author, messages,
    (sum(messages) OVER (PARTITION BY author ORDER BY post_day))::BIGINT AS messages_to_date,
    {percent("messages", "sum(messages) OVER (PARTITION BY post_day)")} AS share_pct
FROM (
    SELECT posted_at::DATE AS post_day, author, count(*) AS messages
    FROM posts WHERE posted_at IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""

REPLAY_TABLE = """
SELECT pass_no * n + place AS tick, pass_no, post_id, author, message
FROM (
    SELECT *, unnest(range(3)) AS pass_no
    FROM (
        SELECT *, row_number() OVER (ORDER BY post_id) - 1 AS place, count(*) OVER () AS n
        FROM posts))
WHERE tick < n * 5 // 2"""
