"""DuckDB reference queries that reproduce the exact results of `evaluation`."""

from halfstar.queries.inputs_sql import (
    HISTORY_CTE,
    PROBE_CTE,
    RATING_DATE,
    attach_effects_cte,
    clamped,
    stratified_sample_ctes,
    fit_ctes,
    prediction_expr,
    rmse,
    scored,
    cold_start_expr,
)

_SCORED_CTES = f"{HISTORY_CTE}, {PROBE_CTE}, {fit_ctes()}, {scored()}"
_SCORED_BOTH_LAMS_CTES = f"{HISTORY_CTE}, {PROBE_CTE}, {fit_ctes(lams='SELECT unnest([0, 4]) AS lam')}, {scored()}"
_SEEDS = range(2020, 2025)


def _holdout_ctes(seed: int) -> str:
    return f"""
    {stratified_sample_ctes(f"draw{seed}", "history", 5, seed)},
    train{seed} AS (SELECT * FROM draw{seed} WHERE NOT is_drawn),
    test{seed} AS (SELECT * FROM draw{seed} WHERE is_drawn),
    {fit_ctes(f"train{seed}")}, {scored(f"test{seed}", f"train{seed}")},
    result{seed} AS (
        SELECT {seed} AS seed, count(*) FILTER (NOT is_drawn) AS n_train,
            count(*) FILTER (is_drawn AND is_known) AS n_test, count(*) FILTER (NOT is_known) AS n_dropped,
            (SELECT {rmse(prediction_expr())} FROM test{seed}_scored) AS rmse
        FROM draw{seed})"""


def _effect_step_cte(step: int, *keys: str) -> str:
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    effect = f"sum(if(is_train, rating - p.score, 0)) {window} / (count(*) FILTER (is_train) {window} + 4)"
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"step{step} AS (SELECT * REPLACE (p.score + if({keys_not_null}, {effect}, 0) AS score) FROM step{step - 1} p)"


EVALUATE_MODEL_LADDER = f"""
WITH {_SCORED_BOTH_LAMS_CTES}
SELECT 1 AS step, 'global_mean' AS method, count(*) AS n_scored, {rmse("mu")} AS rmse FROM probe_scored WHERE lam = 0
UNION ALL SELECT 2, 'item_effect', count(*), {rmse("mu + b_i")} FROM probe_scored WHERE lam = 0
UNION ALL SELECT 3, 'item_user_effect', count(*), {rmse("mu + b_i + b_u")} FROM probe_scored WHERE lam = 0
UNION ALL SELECT 4, 'regularized', count(*), {rmse("mu + b_i + b_u")} FROM probe_scored WHERE lam = 4
UNION ALL SELECT 5, 'clamped', count(*), {rmse(clamped("mu + b_i + b_u"))} FROM probe_scored WHERE lam = 4
UNION ALL SELECT 6, 'interaction', count(*), {rmse(prediction_expr())} FROM probe_scored WHERE lam = 4"""

LADDER_GAIN_SIGNIFICANCE = f"""
WITH {_SCORED_BOTH_LAMS_CTES},
predicted AS (
    SELECT p.user_id, rating, mu + i.b_i + u.b_u AS shrunken,
        [mu, mu + p.b_i, mu + p.b_i + p.b_u, shrunken, {clamped("shrunken")},
            {clamped("shrunken - 0.3 * i.b_i * u.b_u")}] AS steps
    FROM probe_scored p
    JOIN history_items i ON p.item_id = i.item_id AND i.lam = 4
    JOIN history_users u ON p.user_id = u.user_id AND u.lam = 4
    WHERE p.lam = 0),
gains AS (
    SELECT step, user_id, pow(rating - steps[step - 1], 2) - pow(rating - steps[step], 2) AS gain,
        avg(gain) OVER (PARTITION BY step) AS mean
    FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS step FROM predicted)),
per_user AS (
    SELECT step, any_value(mean) AS mean, sum(gain - mean) AS excess, count(*) AS n FROM gains GROUP BY step, user_id)
SELECT step, method, any_value(mean) AS mse_gain, sqrt(sum(excess * excess)) / sum(n) AS standard_error,
    abs(mse_gain) > 1.959963984540054 * standard_error AS is_significant
FROM (VALUES (2, 'item_effect'), (3, 'item_user_effect'), (4, 'regularized'), (5, 'clamped'), (6, 'interaction'))
    methods(step, method)
LEFT JOIN per_user USING (step) GROUP BY step, method"""

FURTHER_EFFECTS_RMSE = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}, {fit_ctes()},
together AS (SELECT *, true AS is_train FROM history UNION ALL SELECT *, false FROM probe), {scored("together")},
step1 AS (
    SELECT is_train, user_id, rating, genres, nullif(regexp_extract(title, '[(]([0-9]{{4}})[)]$', 1), '') AS released,
        {RATING_DATE} AS rated_on, year(rated_on) AS rated_in, mu + b_i + b_u AS score
    FROM together_scored LEFT JOIN movies USING (item_id)),
{_effect_step_cte(2, "genres")}, {_effect_step_cte(3, "released")}, {_effect_step_cte(4, "rated_in")},
{_effect_step_cte(5, "user_id", "genres")}, {_effect_step_cte(6, "user_id", "rated_on")}
SELECT 1 AS step, 'item_user' AS method, count(*) AS n_scored, {rmse("score")} AS rmse FROM step1 WHERE NOT is_train
UNION ALL SELECT 2, 'genres', count(*), {rmse("score")} FROM step2 WHERE NOT is_train
UNION ALL SELECT 3, 'release_year', count(*), {rmse("score")} FROM step3 WHERE NOT is_train
UNION ALL SELECT 4, 'rating_year', count(*), {rmse("score")} FROM step4 WHERE NOT is_train
UNION ALL SELECT 5, 'user_genres', count(*), {rmse("score")} FROM step5 WHERE NOT is_train
UNION ALL SELECT 6, 'user_day', count(*), {rmse("score")} FROM step6 WHERE NOT is_train"""

REPEATED_HOLDOUT_RMSE = f"""
WITH {HISTORY_CTE}, {", ".join(map(_holdout_ctes, _SEEDS))}
{" UNION ALL ".join(f"SELECT * FROM result{seed}" for seed in _SEEDS)}"""

TEMPORAL_BACKTEST = f"""
WITH {HISTORY_CTE},
dated AS (SELECT *, CAST(year({RATING_DATE}) AS INT) AS rated_in FROM history WHERE rated_in IS NOT NULL),
past AS (SELECT * FROM dated JOIN (SELECT DISTINCT rated_in AS test_year FROM dated) ON rated_in < test_year),
means AS (SELECT test_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY test_year),
items AS (
    SELECT test_year, item_id, sum(rating - mu) / (count(*) + 4) AS b_i
    FROM past JOIN means USING (test_year) GROUP BY test_year, item_id),
users AS (
    SELECT test_year, user_id, sum(rating - mu - b_i) / (count(*) + 4) AS b_u
    FROM past JOIN means USING (test_year) JOIN items USING (test_year, item_id) GROUP BY test_year, user_id)
SELECT test_year, n_train, count(b_i + b_u) AS n_scored, count(*) - count(b_i + b_u) AS n_cold,
    {rmse(prediction_expr())} AS rmse
FROM (SELECT *, rated_in AS test_year FROM dated) JOIN means USING (test_year)
LEFT JOIN items USING (test_year, item_id) LEFT JOIN users USING (test_year, user_id)
GROUP BY test_year, n_train"""

RMSE_BY_SUPPORT = f"""
WITH {_SCORED_BOTH_LAMS_CTES}
SELECT CAST(pow(10, floor(log10(n_i + 0.5))) AS BIGINT) AS item_support,
    CAST(pow(10, floor(log10(n_u + 0.5))) AS BIGINT) AS user_support,
    count(*) FILTER (lam = 0) AS n_scored,
    {rmse("if(lam = 0, mu + b_i + b_u, NULL)")} AS rmse_raw,
    {rmse("if(lam = 4, mu + b_i + b_u, NULL)")} AS rmse_regularized
FROM probe_scored GROUP BY item_support, user_support"""

RMSE_BY_GENRE = f"""
WITH {_SCORED_CTES},
pieces AS (
    SELECT DISTINCT item_id, trim(piece, ' ') AS piece
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies) WHERE trim(piece, ' ') <> '')
SELECT coalesce(piece, '(none)') AS genre, count(*) AS n_scored, avg(rating - {prediction_expr()}) AS mean_residual,
    {rmse(prediction_expr())} AS rmse
FROM probe_scored LEFT JOIN pieces USING (item_id) GROUP BY genre"""

PREDICTION_CALIBRATION = f"""
WITH {_SCORED_CTES}
SELECT CAST(floor(round(2 * prediction, 9)) AS INT) AS half_stars, count(*) AS n_scored,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {rmse("prediction")} AS rmse
FROM (SELECT rating, {prediction_expr()} AS prediction FROM probe_scored) GROUP BY half_stars"""

COLD_START_RMSE = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}, {fit_ctes()}, {attach_effects_cte("probe")}
SELECT segment, count(*) AS n_scored, {rmse(prediction_expr())} AS rmse
FROM (
    SELECT {cold_start_expr("p.b_u IS NOT NULL", "p.b_i IS NOT NULL", "'known'")} AS segment,
        rating, mu, coalesce(p.b_i, 0) AS b_i, coalesce(p.b_u, 0) AS b_u
    FROM probe_attached p)
GROUP BY segment"""
