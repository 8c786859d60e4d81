"""DuckDB SQL for the final results of the end-to-end plans, with no intermediate topic."""

from streamtally.plans import common_sql as sql

_REPLAYED_POSTS = f"""(
    SELECT doc, unnest([0, 1]) FROM {sql.POST_ELEMENTS} WHERE json_type(doc) = 'OBJECT')"""

POST_FILES_TO_AUTHOR_COUNTS = sql.author_counts(_REPLAYED_POSTS)

_REPLAYED_READINGS = (
    f"(SELECT *, unnest([pos, pos + n_in_file]) AS seq FROM {sql.COOK_TEMPERATURES})"
)

COOK_FILES_TO_STALL_ALERTS = f"""
SELECT file_id, smoker_id, seq, modified_at + to_seconds(seq) AS sent_at, temperature
FROM {sql.with_stall_flag(_REPLAYED_READINGS, "file_id", "seq")} WHERE stalled"""


def _ranked_choices(label_expr: str) -> str:
    return sql.ranking_query(f"""(
        SELECT {sql.normalize_label(label_expr)} AS label, {sql.ACTION_MATCHES_RULE} AS is_valid
        FROM attempt_choices {sql.JOIN_RULES})""")


CHOICES_TO_JSON_LEADERBOARD = _ranked_choices("coalesce(chosen_evolution, 'None')")

CHOICES_TO_CSV_LEADERBOARD = f"""
SELECT *, if(place <= 5, {sql.bar_len()}, NULL) AS bar_len
FROM ({_ranked_choices("chosen_evolution")})"""
