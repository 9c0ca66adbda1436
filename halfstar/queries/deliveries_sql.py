"""DuckDB reference SQL for the `deliveries` queries."""

from halfstar.queries.inputs_sql import (
    CATALOGUE_ENTRIES_CTE,
    CHECKED_LINES_CTES,
    HISTORY_CTE,
    IS_VALID_RATING,
)

REPLACE_DELIMITER = """
SELECT line_id, file_name, replace(l.line, '::', chr(9)) AS line,
    CAST(len(string_split(l.line, '::')) - 1 AS INT) AS n_replaced
FROM rating_lines l"""

VALIDATE_RATING_FILES = f"""
WITH {CHECKED_LINES_CTES}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'blank') AS n_blank,
    count(*) FILTER (verdict = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (verdict = 'bad_id') AS n_bad_id,
    count(*) FILTER (verdict = 'bad_rating') AS n_bad_rating,
    count(*) FILTER (verdict = 'off_scale') AS n_off_scale,
    count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM checked_lines GROUP BY file_name"""

UPSERT_CATALOGUE = f"""
WITH {CATALOGUE_ENTRIES_CTE},
winners AS (
    SELECT * FROM entries WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1)
SELECT coalesce(w.item_id, m.item_id) AS item_id, coalesce(w.title, m.title) AS title,
    coalesce(w.genres, m.genres) AS genres,
    CASE WHEN m.item_id IS NULL THEN 'inserted'
        WHEN w.item_id IS NOT NULL AND (w.title IS DISTINCT FROM m.title OR w.genres IS DISTINCT FROM m.genres)
        THEN 'updated' ELSE 'unchanged' END AS action
FROM movies m FULL JOIN winners w ON m.item_id = w.item_id"""

MERGE_RATING_FEED = f"""
WITH {HISTORY_CTE},
candidates AS (
    SELECT *, false AS from_feed, 0 AS event_id FROM history
    UNION ALL SELECT user_id, item_id, rating, ts, true, event_id FROM rating_feed WHERE {IS_VALID_RATING})
SELECT user_id, item_id, rating, ts,
    CASE WHEN NOT from_feed THEN 'kept'
        WHEN bool_and(from_feed) OVER (PARTITION BY user_id, item_id) THEN 'inserted' ELSE 'updated' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, from_feed DESC, event_id DESC, rating DESC) = 1"""

ENRICH_RATINGS = "SELECT user_id, item_id, rating, ts, title, genres FROM ratings LEFT JOIN movies USING (item_id)"
