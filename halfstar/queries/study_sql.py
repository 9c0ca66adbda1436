"""DuckDB reference queries that reproduce the results of `study`."""

from halfstar.queries.inputs_sql import (
    C_GRID,
    DATASETS_CTES,
    DEV_AND_VALIDATION_CTES,
    LAM_GRID,
    SCALE,
    clamped,
    fit_ctes,
    prediction_expr,
    rmse,
    scored,
    tuning_ctes,
)

_BEST_LAM = "(SELECT lam FROM best_lam)"
_BEST_C = "(SELECT c FROM best_c)"


def _study_ctes(dataset_ctes: str, lams: str, cs: str, scale: tuple[int, int]) -> str:
    return f"""{dataset_ctes},
    {fit_ctes("train", f"{lams} UNION ALL SELECT 0")}, {scored("test", "train")}, {tuning_ctes("test", lams, cs, scale)},
    {fit_ctes("dev", "SELECT lam FROM best_lam")}, {scored("validation", "dev")}"""


def leaderboard(dataset_ctes: str, lams: str, cs: str, scale: tuple[int, int]) -> str:
    """Build the eight-stage leaderboard query for the given splits. `lams` must include the untuned value, 4."""
    clamped_expr = clamped("mu + b_i + b_u", scale)
    interaction_expr = prediction_expr(_BEST_C, scale)
    return f"""
WITH {_study_ctes(dataset_ctes, lams, cs, scale)}
SELECT 1 AS step, 'global_mean' AS method, CAST(NULL AS DOUBLE) AS lam, CAST(NULL AS DOUBLE) AS c,
    count(*) AS n_scored, {rmse("mu")} AS rmse FROM at_best_lam
UNION ALL SELECT 2, 'item_effect', 0, NULL, count(*), {rmse("mu + b_i")} FROM test_scored WHERE lam = 0
UNION ALL SELECT 3, 'item_user_effect', 0, NULL, count(*), {rmse("mu + b_i + b_u")} FROM test_scored WHERE lam = 0
UNION ALL SELECT 4, 'regularized', 4, NULL, count(*), {rmse("mu + b_i + b_u")} FROM test_scored WHERE lam = 4
UNION ALL SELECT 5, 'tuned_lambda', {_BEST_LAM}, NULL, count(*), {rmse("mu + b_i + b_u")} FROM at_best_lam
UNION ALL SELECT 6, 'clamped', {_BEST_LAM}, NULL, count(*), {rmse(clamped_expr)} FROM at_best_lam
UNION ALL SELECT 7, 'interaction', {_BEST_LAM}, {_BEST_C}, count(*), {rmse(interaction_expr)} FROM at_best_lam
UNION ALL SELECT 8, 'final_validation', {_BEST_LAM}, {_BEST_C}, count(*), {rmse(interaction_expr)} FROM validation_scored"""


def _snap_to_zero(expr: str) -> str:
    return f"if(abs({expr}) <= 1e-9, 0, {expr})"


_STUDY_CTES = _study_ctes(DATASETS_CTES, LAM_GRID, C_GRID, SCALE)

DEV_PROFILE_REPORT = f"""
WITH {DEV_AND_VALIDATION_CTES},
sizes AS (
    SELECT [count(*), 6, count(*) FILTER (rating = 0), 0, count(DISTINCT item_id), count(DISTINCT user_id)] AS counts
    FROM dev),
top_items AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, item_id) AS place, item_id, count(*) AS n
    FROM dev GROUP BY item_id HAVING count(*) > 2000),
top_ratings AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, rating) AS place, rating, count(*) AS n FROM dev GROUP BY rating)
SELECT 'size' AS section, unnest([1, 2, 3, 4, 5, 6]) AS place,
    unnest(['rows', 'columns', 'zero_ratings', 'missing_ratings', 'items', 'users']) AS label,
    CAST(NULL AS BIGINT) AS item_id, CAST(NULL AS DOUBLE) AS rating, unnest(counts) AS n
FROM sizes
UNION ALL SELECT 'top_items', CAST(place AS INT), title, item_id, NULL, n
    FROM top_items LEFT JOIN movies USING (item_id) WHERE place <= 10
UNION ALL SELECT 'top_ratings', CAST(place AS INT), NULL, NULL, rating, n FROM top_ratings WHERE place <= 10"""

FORMAT_LABELS = f"""
SELECT translate(concat_ws(' ', section, item_id, label, rating), chr(13) || chr(10), '  ') || ': ' || n AS line
FROM ({DEV_PROFILE_REPORT})
UNION ALL SELECT 'column: ' || unnest(['user_id', 'item_id', 'rating', 'ts', 'title', 'genres'])"""

FIT_PREDICT_EVALUATE = f"""
WITH {DATASETS_CTES}, {fit_ctes("train", "SELECT unnest([0, 4]) AS lam")}, {scored("test", "train")}
SELECT t.user_id, t.item_id, rating, ts, {_snap_to_zero("mu")} AS pred_mean, {_snap_to_zero("mu + t.b_i")} AS pred_item,
    {_snap_to_zero("mu + t.b_i + t.b_u")} AS pred_item_user, {_snap_to_zero("mu + i.b_i + u.b_u")} AS pred_regularized
FROM test_scored t
JOIN train_items i ON t.item_id = i.item_id AND i.lam = 4
JOIN train_users u ON t.user_id = u.user_id AND u.lam = 4
WHERE t.lam = 0"""

TUNE_REFIT_VALIDATE = f"""
WITH {_STUDY_CTES}
SELECT user_id, item_id, rating, ts, lam, {_BEST_C} AS c, {prediction_expr(_BEST_C)} AS prediction FROM validation_scored"""

FINAL_VALIDATION = f"""
WITH {_STUDY_CTES}
SELECT {_BEST_LAM} AS lam, {_BEST_C} AS c, count(*) AS n_scored, {rmse(prediction_expr(_BEST_C))} AS rmse FROM validation_scored"""

MODEL_LEADERBOARD = leaderboard(DATASETS_CTES, LAM_GRID, C_GRID, SCALE)

APPEND_RESULTS = f"SELECT * FROM ({MODEL_LEADERBOARD}) WHERE step <= 4"
