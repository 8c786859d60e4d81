"""Brute-force DuckDB reference queries for the corpus plans that can be fully expressed in SQL."""

import string

_LOWER_CASED = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_ALPHANUMERIC = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, coalesce({_ALPHANUMERIC}, []) AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC} AS words, least(len(words), 13) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS content
    FROM items, range(1, len(words) - width + 2) AS starts(start) WHERE len(words) > 0),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM docs),
doc_windows AS (
    SELECT doc_id, width, start, string_agg(word, ' ') OVER ahead AS content
    FROM placed, (SELECT DISTINCT width FROM item_windows)
    WINDOW ahead AS (
        PARTITION BY doc_id, width ORDER BY start
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM doc_windows JOIN item_windows USING (width, content),
        range(start, start + width) AS places(place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([w[1] * w[2] FOR w IN list_zip(query.weights, other.weights)]), 0) score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10"""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), []) AS words
    FROM documents),
placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, if(count(*) OVER fifty = 50, md5(string_agg(word, ' ') OVER fifty), NULL) AS content
    FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
