"""DuckDB reference queries that reproduce the exact results of `holdouts`."""

from halfstar.queries.inputs_sql import (
    DATASETS_CTES,
    HISTORY_CTE,
    PROBE_CTE,
    stratified_sample_ctes,
    cold_start_expr,
)

_IS_USER_SEEN = "user_id IN (SELECT user_id FROM history)"
_IS_ITEM_SEEN = "item_id IN (SELECT item_id FROM history)"

STRATIFIED_SPLIT = f"""
WITH {HISTORY_CTE}, {stratified_sample_ctes("draw", "history", 10, 1)}
SELECT user_id, item_id, rating, ts, band, is_drawn AS is_holdout FROM draw"""

VALIDATION_SPLIT = f"""
WITH {HISTORY_CTE}, {stratified_sample_ctes("draw", "history", 10, 1)}
SELECT user_id, item_id, rating, ts, if(is_drawn AND is_known, 'validation', 'dev') AS role,
    is_drawn AND NOT is_known AS was_returned
FROM draw"""

TRAIN_TEST_SPLIT = f"""
WITH {HISTORY_CTE}, {stratified_sample_ctes("draw", "history", 5, 2020)}
SELECT user_id, item_id, rating, ts, if(is_drawn, 'test', 'train') AS role FROM draw WHERE is_known"""

PREPARE_DATASETS = f"""
WITH {DATASETS_CTES},
roles AS (
    SELECT *, 'validation' AS role FROM validation UNION ALL SELECT *, 'train' FROM train
    UNION ALL SELECT *, 'test' FROM test UNION ALL SELECT *, 'dropped' FROM dropped)
SELECT user_id, item_id, rating, ts, title, genres, role FROM roles LEFT JOIN movies USING (item_id)"""

SEMI_JOIN_KNOWN = f"WITH {HISTORY_CTE}, {PROBE_CTE} SELECT * FROM probe WHERE {_IS_USER_SEEN} AND {_IS_ITEM_SEEN}"

ANTI_JOIN_REMOVED = f"""
WITH {HISTORY_CTE}, {PROBE_CTE},
checked AS (SELECT *, {cold_start_expr(_IS_USER_SEEN, _IS_ITEM_SEEN, "NULL")} AS reason FROM probe)
SELECT user_id, item_id, rating, ts, title, genres, reason
FROM checked LEFT JOIN movies USING (item_id) WHERE reason IS NOT NULL"""

UNION_RETURNED_ROWS = f"""
WITH {HISTORY_CTE}, {PROBE_CTE}
SELECT * FROM history UNION ALL SELECT * FROM probe WHERE NOT ({_IS_USER_SEEN} AND {_IS_ITEM_SEEN})"""

AUDIT_HOLDOUT_LEAKAGE = f"""
WITH {HISTORY_CTE}, {PROBE_CTE},
trained AS (SELECT user_id, item_id, count(*) AS n_train, list(rating) AS given FROM history GROUP BY user_id, item_id)
SELECT user_id, item_id, n_train, count(*) AS n_probe, count(*) FILTER (list_contains(given, rating)) AS n_same_rating
FROM probe JOIN trained USING (user_id, item_id) GROUP BY user_id, item_id, n_train"""
