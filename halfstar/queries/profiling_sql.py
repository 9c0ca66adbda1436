"""DuckDB reference queries that reproduce the exact results of `profiling`."""

from halfstar.queries.inputs_sql import HISTORY_CTE, RATING_DATE

RATINGS_PROFILE = """
SELECT count(*) AS n_rows, 4 AS n_columns, 'user_id,item_id,rating,ts' AS column_names,
    count(*) FILTER (rating = 0) AS n_zero,
    count(*) FILTER (rating IS NULL OR isnan(rating)) AS n_missing,
    (SELECT count(*) FROM (SELECT DISTINCT item_id FROM ratings)) AS n_items,
    (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings)) AS n_users
FROM ratings"""

AUDIT_RATING_INTEGRITY = """
SELECT 'null_id' AS finding, count(*) AS n FROM ratings WHERE user_id IS NULL OR item_id IS NULL
UNION ALL SELECT 'missing_rating', count(*) FILTER (rating IS NULL OR isnan(rating)) FROM ratings
UNION ALL SELECT 'off_scale', count(*) FILTER (NOT isnan(rating) AND (rating < 0 OR rating > 5)) FROM ratings
UNION ALL SELECT 'off_step',
    count(*) FILTER (rating BETWEEN 0 AND 5 AND 2 * rating NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) FROM ratings
UNION ALL SELECT 'extra_copy', (SELECT count(*) FROM ratings) - count(*) FROM (SELECT DISTINCT * FROM ratings)
UNION ALL SELECT 'repeated_pair', count(*) FROM (
    SELECT 1 FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id HAVING count(*) > 1)
UNION ALL SELECT 'unlisted_item', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (item_id)
UNION ALL SELECT 'light_user', count(user_id) FROM (
    SELECT user_id FROM ratings GROUP BY user_id HAVING count(DISTINCT item_id) < 20)"""

ITEM_COUNTS = """
SELECT item_id, title, count(*) AS n FROM ratings LEFT JOIN movies USING (item_id)
WHERE item_id IS NOT NULL GROUP BY item_id, title"""

DISTINCT_TITLES = """
SELECT DISTINCT item_id, title FROM ratings LEFT JOIN movies USING (item_id) WHERE item_id IS NOT NULL"""

RATING_HISTOGRAM = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, rating) AS INT) AS place, rating, count(*) AS n
FROM ratings WHERE NOT isnan(rating) GROUP BY rating"""

TOP_RATING_VALUES = f"SELECT * FROM ({RATING_HISTOGRAM}) WHERE place <= 10"

FILTER_LARGE_GROUPS = """
SELECT * FROM ratings WHERE item_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY item_id) > 2000"""

TOP_ITEMS_BY_COUNT = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INT) AS place, item_id, title, n
FROM ({ITEM_COUNTS}) WHERE n > 2000 QUALIFY place <= 10"""

QQ_LINE = f"""
WITH {HISTORY_CTE}
SELECT n, q1, q3, (q3 - q1) / (2 * 0.6744897501960817) AS slope, (q1 + q3) / 2 AS intercept
FROM (SELECT count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.75) AS q3 FROM history)"""

VARIABLE_IMPORTANCE = f"""
WITH {HISTORY_CTE},
variables AS (SELECT unnest(['item', 'user', 'genres', 'release_year', 'rating_year']) AS variable),
enriched AS (SELECT * FROM history LEFT JOIN movies USING (item_id)),
valued AS (
    SELECT 'item' AS variable, CAST(item_id AS TEXT) AS value, rating FROM enriched
    UNION ALL SELECT 'user', CAST(user_id AS TEXT), rating FROM enriched
    UNION ALL SELECT 'genres', genres, rating FROM enriched
    UNION ALL SELECT 'release_year', nullif(regexp_extract(title, '[(]([0-9]{{4}})[)]$', 1), ''), rating FROM enriched
    UNION ALL SELECT 'rating_year', CAST(year({RATING_DATE}) AS TEXT), rating FROM enriched),
grouped AS (SELECT variable, count(*) AS n, avg(rating) AS mean FROM valued GROUP BY variable, value),
overall AS (
    SELECT avg(rating) AS mu, CASE WHEN min(rating) < max(rating) THEN var_pop(rating) * count(*) END AS squares
    FROM history)
SELECT variable, count(n) AS n_groups,
    sum(n * pow(mean - (SELECT mu FROM overall), 2)) / (SELECT squares FROM overall) AS explained
FROM variables LEFT JOIN grouped USING (variable) GROUP BY variable"""
