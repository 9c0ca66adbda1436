"""DuckDB reference SQL for the exact `effects` queries."""

from halfstar.queries.inputs_sql import HISTORY_CTE, attach_effects_cte, fit_ctes

_UNREGULARIZED_CTES = f"{HISTORY_CTE}, {fit_ctes(lams='SELECT 0 AS lam')}"
_REGULARIZED_CTES = f"{HISTORY_CTE}, {fit_ctes()}"
_TOP_TEN_QUERY = """
SELECT CAST(row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id) AS INT) AS place, item_id, title, b_i, n_i AS n
FROM history_items LEFT JOIN movies USING (item_id) QUALIFY place <= 10"""

GLOBAL_MEAN = f"WITH {HISTORY_CTE} SELECT count(*) AS n, avg(rating) AS mu FROM history"

CENTER_RATINGS = f"""
WITH {HISTORY_CTE} SELECT *, avg(rating) OVER () AS mu, rating - avg(rating) OVER () AS centered FROM history"""

ITEM_EFFECTS = f"WITH {_UNREGULARIZED_CTES} SELECT item_id, n_i, b_i FROM history_items"

USER_EFFECTS = f"WITH {_UNREGULARIZED_CTES} SELECT user_id, n_u, if(abs(b_u) <= 1e-9, 0, b_u) AS b_u FROM history_users"

ITEM_EFFECTS_REGULARIZED = (
    f"WITH {_REGULARIZED_CTES} SELECT item_id, n_i, b_i FROM history_items"
)

USER_EFFECTS_REGULARIZED = (
    f"WITH {_REGULARIZED_CTES} SELECT user_id, n_u, b_u FROM history_users"
)

ATTACH_EFFECTS = f"WITH {_REGULARIZED_CTES}, {attach_effects_cte('probe_ratings')} SELECT * FROM probe_ratings_attached"

TOP_ITEMS_BY_EFFECT = f"WITH {_UNREGULARIZED_CTES} {_TOP_TEN_QUERY}"

TOP_ITEMS_BY_REGULARIZED_EFFECT = f"WITH {_REGULARIZED_CTES} {_TOP_TEN_QUERY}"

SHRINKAGE_COMPARISON = f"""
SELECT item_id, count(*) AS n, sqrt(count(*)) AS sqrt_n, avg(centered) AS original,
    sum(centered) / (count(*) + 4) AS regularized
FROM ({CENTER_RATINGS}) GROUP BY item_id"""
