"""DuckDB reference queries that reproduce the exact results of `serving`."""

from halfstar.queries.inputs_sql import (
    FEED_CTE,
    HISTORY_CTE,
    IS_VALID_RATING,
    attach_effects_cte,
    fit_ctes,
    prediction_expr,
    rmse,
    cold_start_expr,
)


def _effects(train: str) -> str:
    return f"""
    {fit_ctes(train)},
    {train}_effects AS (
        SELECT 'item' AS kind, item_id AS id, n_i AS n, b_i AS effect FROM {train}_items
        UNION ALL SELECT 'user', user_id, n_u, b_u FROM {train}_users)"""


def _trial_score_query(model_name: str, train: str) -> str:
    return f"""
    SELECT '{model_name}' AS model, (SELECT count(*) FROM {train}) AS n_train, count(*) AS n_trial,
        count(*) FILTER (is_cold) AS n_cold, {rmse(prediction_expr())} AS rmse
    FROM (
        SELECT rating, (SELECT mu FROM {train}_mean) AS mu, i.b_i IS NULL OR u.b_u IS NULL AS is_cold,
            coalesce(i.b_i, 0) AS b_i, coalesce(u.b_u, 0) AS b_u
        FROM trial LEFT JOIN {train}_items i USING (item_id) LEFT JOIN {train}_users u USING (user_id))"""


PUBLISH_BIAS_MODEL = f"""
WITH {HISTORY_CTE}, {_effects("history")}
SELECT *, (SELECT mu FROM history_mean) AS mu, CAST(4 AS DOUBLE) AS lam, CAST(-0.3 AS DOUBLE) AS c
FROM history_effects"""

SCORE_REQUESTS_BATCH = f"""
WITH {HISTORY_CTE}, {fit_ctes()}, {attach_effects_cte("score_requests")}
SELECT request_id, user_id, item_id, {cold_start_expr("b_u IS NOT NULL", "b_i IS NOT NULL", "'scored'")} AS status,
    {prediction_expr()} AS prediction
FROM score_requests_attached"""

REFRESH_BIAS_MODEL = f"""
WITH {HISTORY_CTE}, {FEED_CTE},
grown AS (SELECT * FROM history UNION ALL SELECT user_id, item_id, rating, ts FROM feed WHERE {IS_VALID_RATING}),
{_effects("history")}, {_effects("grown")}
SELECT kind, id, g.n, g.effect, h.effect AS old_effect
FROM grown_effects g LEFT JOIN history_effects h USING (kind, id)"""

RETRAIN_AND_PROMOTE = f"""
WITH {HISTORY_CTE}, {FEED_CTE},
dated AS (SELECT *, floor(epoch(received_at) / 86400) AS day FROM feed WHERE {IS_VALID_RATING}),
trial AS (SELECT * FROM dated WHERE day >= (SELECT max(day) - 6 FROM dated)),
grown AS (
    SELECT * FROM history
    UNION ALL SELECT user_id, item_id, rating, ts FROM dated WHERE event_id NOT IN (SELECT event_id FROM trial)),
{fit_ctes()}, {fit_ctes("grown")},
scores AS ({_trial_score_query("deployed", "history")} UNION ALL {_trial_score_query("candidate", "grown")}),
decision AS (
    SELECT round(max(rmse) FILTER (model = 'candidate'), 9) < round(max(rmse) FILTER (model = 'deployed'), 9) AS wins
    FROM scores)
SELECT *, model = (SELECT if(wins, 'candidate', 'deployed') FROM decision) AS is_live FROM scores"""
