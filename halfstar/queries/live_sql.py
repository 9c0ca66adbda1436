"""DuckDB reference queries that compute the final tables of `live` in a single batch."""

from halfstar.queries.inputs_sql import (
    CHECKED_LINES_CTES,
    FEED_CTE,
    HISTORY_CTE,
    IS_PLAUSIBLE_TS,
    RATING_DATE,
    IS_VALID_RATING,
    attach_effects_cte,
    cross_validation_ctes,
    fit_ctes,
    prediction_expr,
    rmse,
)

_ACCEPTED_CTES = f"{FEED_CTE}, accepted AS (SELECT * FROM feed WHERE {IS_VALID_RATING})"


def _epoch_seconds(timestamp: str) -> str:
    return f"CAST(floor(epoch_us({timestamp}) / 1000000) AS BIGINT)"


STREAM_INGEST_RATING_LINES = f"""
WITH {CHECKED_LINES_CTES}
SELECT line_id, user_id, item_id, rating, ts, title, genres
FROM checked_lines LEFT JOIN movies USING (item_id) WHERE verdict = 'accepted'"""

STREAM_DEDUP_FEED = f"""
WITH {FEED_CTE}
SELECT event_id, user_id, item_id, rating, ts,
    CASE WHEN {IS_PLAUSIBLE_TS} THEN {_epoch_seconds("received_at")} - ts END AS delay_seconds
FROM feed"""

STREAM_LATEST_RATINGS = f"""
WITH {_ACCEPTED_CTES}
SELECT user_id, item_id, rating, ts, event_id, count(*) OVER (PARTITION BY user_id, item_id) AS n_events FROM accepted
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1"""

STREAM_DAILY_PROFILE = f"""
WITH {FEED_CTE}
SELECT {RATING_DATE} AS rating_date, count(*) AS n_events, count(*) FILTER (rating = 0) AS n_zero,
    count(*) FILTER (rating IS NULL OR isnan(rating)) AS n_missing,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    avg(rating) FILTER (rating BETWEEN 0 AND 5) AS mean_rating
FROM feed WHERE {IS_PLAUSIBLE_TS} GROUP BY rating_date"""

STREAM_ITEM_EFFECTS = f"""
WITH {_ACCEPTED_CTES}, {fit_ctes("accepted")}
SELECT item_id, n_i, (SELECT mu FROM accepted_mean) AS mu, b_i FROM accepted_items"""

STREAM_USER_EFFECTS = f"""
WITH {HISTORY_CTE}, {fit_ctes()}, {_ACCEPTED_CTES},
together AS (
    SELECT user_id, item_id, rating, NULL AS event_id FROM history
    UNION ALL SELECT user_id, item_id, rating, event_id FROM accepted)
SELECT user_id, count(event_id) AS n_events, count(*) AS n_u,
    sum(rating - (SELECT mu FROM history_mean) - b_i) / (count(*) + 4) AS b_u
FROM together JOIN history_items USING (item_id) GROUP BY user_id HAVING n_events > 0"""

STREAM_SCORE_REQUESTS = f"""
WITH {HISTORY_CTE}, {fit_ctes()}, {attach_effects_cte("score_requests")}
SELECT request_id, user_id, item_id, {prediction_expr()} AS prediction FROM score_requests_attached"""

STREAM_ROLLING_RMSE = f"""
WITH {HISTORY_CTE}, {fit_ctes()}, {_ACCEPTED_CTES}, {attach_effects_cte("accepted")}
SELECT DATE '1970-01-01' + CAST(floor({_epoch_seconds("received_at")} / 86400) + days AS INT) AS end_date,
    count(b_i + b_u) AS n_scored, count(*) - count(b_i + b_u) AS n_cold, {rmse(prediction_expr())} AS rmse
FROM (SELECT *, unnest(range(7)) AS days FROM accepted_attached) GROUP BY end_date"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {_ACCEPTED_CTES}
SELECT request_id, event_id, user_id, item_id, rating, ts - asked AS wait_seconds
FROM (SELECT *, {_epoch_seconds("requested_at")} AS asked FROM score_requests) JOIN accepted USING (user_id, item_id)
WHERE ts BETWEEN asked AND asked + 604800"""

STREAM_FILES_TO_MODEL = f"""
WITH {CHECKED_LINES_CTES},
history AS MATERIALIZED (
    SELECT user_id, item_id, rating, ts FROM typed_lines
    WHERE n_fields = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, line_id DESC) = 1),
{cross_validation_ctes()},
best AS MATERIALIZED (SELECT lam, rmse FROM lam_curve ORDER BY rmse, lam LIMIT 1),
{fit_ctes(lams="SELECT lam FROM best")}
SELECT *, (SELECT mu FROM history_mean) AS mu, (SELECT lam FROM best) AS lam, (SELECT rmse FROM best) AS cv_rmse
FROM (
    SELECT 'item' AS kind, item_id AS id, n_i AS n, b_i AS effect FROM history_items
    UNION ALL SELECT 'user', user_id, n_u, b_u FROM history_users)"""
