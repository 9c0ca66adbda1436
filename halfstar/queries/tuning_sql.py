"""DuckDB SQL reference queries that reproduce the results of `tuning` exactly."""

from halfstar.queries.inputs_sql import (
    HISTORY_CTE,
    LAM_GRID,
    PROBE_CTE,
    clamped,
    cross_validation_ctes,
    fit_ctes,
    prediction_expr,
    rmse,
    scored,
    tuning_ctes,
)

_SWEEP_CTES = f"{HISTORY_CTE}, {PROBE_CTE}, {fit_ctes(lams=LAM_GRID)}, {scored()}"
_TUNED_CTES = f"{_SWEEP_CTES}, {tuning_ctes()}"
_WIDE_GRID = "unnest(CAST([0.5, 1, 2, 4, 8, 16] AS DOUBLE[]))"

_LAM_CURVE_QUERY = """
SELECT CAST(row_number() OVER (ORDER BY lam) AS INT) AS grid_no, lam, n_scored, rmse,
    rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam) = 1 AS is_best
FROM lam_curve"""

TUNE_LAMBDA = f"WITH {_TUNED_CTES} {_LAM_CURVE_QUERY}"

TUNE_INTERACTION = f"""
WITH {_TUNED_CTES}
SELECT CAST(row_number() OVER (ORDER BY c) AS INT) AS grid_no, (SELECT lam FROM best_lam) AS lam, c, rmse,
    rmse IS NOT NULL AND c = (SELECT c FROM best_c) AS is_best
FROM c_curve"""

BEST_PARAMETER = f"""
WITH {_TUNED_CTES} SELECT 'lam' AS parameter, lam AS value, rmse FROM best_lam UNION ALL SELECT 'c', c, rmse FROM best_c"""

PREDICT_CLAMPED = f"""
WITH {_TUNED_CTES}
SELECT user_id, item_id, rating, ts, lam, mu + b_i + b_u AS raw_prediction, {clamped("mu + b_i + b_u")} AS prediction
FROM at_best_lam"""

PREDICT_INTERACTION = f"""
WITH {_TUNED_CTES}
SELECT user_id, item_id, rating, ts, lam, c, {prediction_expr("c")} AS prediction, rating - prediction AS residual
FROM (SELECT *, (SELECT c FROM best_c) AS c FROM at_best_lam)"""

TUNE_JOINT_GRID = f"""
WITH {_SWEEP_CTES},
points AS (SELECT lam, unnest(range(-10, 11)) AS tick FROM ({LAM_GRID})),
measured AS (
    SELECT lam, tick, {rmse(prediction_expr("tick / 10"))} AS rmse
    FROM (SELECT *, unnest(range(-10, 11)) AS tick FROM probe_scored) GROUP BY lam, tick)
SELECT CAST(round(10 * lam) AS INT) AS lam_tenths, CAST(tick AS INT) AS c_tenths, rmse,
    rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam, tick) = 1 AS is_best
FROM points LEFT JOIN measured USING (lam, tick)"""

CROSS_VALIDATE_LAMBDA = (
    f"WITH {HISTORY_CTE}, {cross_validation_ctes()} {_LAM_CURVE_QUERY}"
)

TUNE_SEPARATE_LAMBDAS = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}, {fit_ctes(lams=f"SELECT {_WIDE_GRID} AS lam")},
points AS (SELECT lam, {_WIDE_GRID} AS user_lam FROM (SELECT {_WIDE_GRID} AS lam)),
users AS (
    SELECT lam, user_lam, user_id, sum(rating - (SELECT mu FROM history_mean) - b_i) / (count(*) + user_lam) AS b_u
    FROM history JOIN history_items USING (item_id) JOIN points USING (lam) GROUP BY lam, user_lam, user_id),
measured AS (
    SELECT lam, user_lam, {rmse("(SELECT mu FROM history_mean) + b_i + b_u")} AS rmse
    FROM probe JOIN history_items USING (item_id) JOIN users USING (user_id, lam) GROUP BY lam, user_lam)
SELECT lam AS item_lam, user_lam, rmse,
    rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam, user_lam) = 1 AS is_best
FROM points LEFT JOIN measured USING (lam, user_lam)"""

ESTIMATE_SHRINKAGE = f"""
WITH {HISTORY_CTE}, {fit_ctes()},
observed AS (
    SELECT 'item' AS kind, item_id AS id, rating AS value FROM history
    UNION ALL SELECT 'user', user_id, rating - b_i FROM history JOIN history_items USING (item_id)),
placed AS (
    SELECT *, count(*) OVER own AS n, avg(value) OVER own AS own_mean, avg(value) OVER (PARTITION BY kind) AS mean
    FROM observed WINDOW own AS (PARTITION BY kind, id)),
components AS (
    SELECT kind, count(DISTINCT id) AS n_keys,
        sum(pow(value - own_mean, 2)) / nullif(count(id) - n_keys, 0) AS noise_variance,
        (sum(pow(own_mean - mean, 2)) - (n_keys - 1) * noise_variance) / nullif(count(id) - avg(n), 0)
            AS effect_variance
    FROM (SELECT unnest(['item', 'user']) AS kind) LEFT JOIN placed USING (kind) GROUP BY kind)
SELECT *, CASE WHEN effect_variance > 1e-9 THEN noise_variance / effect_variance END AS lam FROM components"""
