"""DuckDB common table expressions (CTEs) shared by the `*_sql` modules.

These are deliberately naive, with one window partition per stratum and one fit per regularization
strength, so that they verify the library's distributed algorithms independently.
"""

IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0 AND 5"
IS_PLAUSIBLE_TS = "ts BETWEEN 1 AND 4102444799"
RATING_DATE = (
    f"CASE WHEN {IS_PLAUSIBLE_TS} THEN DATE '1970-01-01' + CAST(ts // 86400 AS INT) END"
)

HISTORY_CTE = f"history AS (SELECT user_id, item_id, rating, ts FROM ratings WHERE {IS_VALID_RATING})"
PROBE_CTE = f"probe AS (SELECT user_id, item_id, rating, ts FROM probe_ratings WHERE {IS_VALID_RATING})"
FEED_CTE = "feed AS (SELECT DISTINCT * FROM rating_feed)"

SCALE = (0, 5)
LAM_GRID = "SELECT tick / 10 AS lam FROM range(30, 61) ticks(tick)"
C_GRID = "SELECT tick / 10 AS c FROM range(-10, 11) ticks(tick)"


def clamped(expr: str, scale: tuple[int, int] = SCALE) -> str:
    """Build an expression that clamps `expr` to the rating scale, preserving nulls."""
    low, high = scale
    return f"CASE WHEN {expr} < {low} THEN {low} WHEN {expr} > {high} THEN {high} ELSE {expr} END"


def prediction_expr(c: str = "-0.3", scale: tuple[int, int] = SCALE) -> str:
    """Build the clamped prediction expression with interaction weight `c`."""
    return clamped(f"mu + b_i + b_u + {c} * b_i * b_u", scale)


def rmse(prediction: str) -> str:
    """Build an aggregate expression for the root mean squared error of `prediction`."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def cold_start_expr(is_user_known: str, is_item_known: str, known_label: str) -> str:
    """Build an expression that labels a pair by which IDs are unknown, or `known_label` if both are known."""
    return f"""CASE WHEN {is_user_known} AND {is_item_known} THEN {known_label} WHEN {is_item_known} THEN 'unknown_user'
        WHEN {is_user_known} THEN 'unknown_item' ELSE 'unknown_both' END"""


def fit_ctes(train: str = "history", lams: str = "SELECT 4 AS lam") -> str:
    """Build `<train>_mean`, `<train>_items` and `<train>_users`, fitting each `lam` in the `lams` subquery."""
    return f"""
    {train}_mean AS (SELECT avg(rating) AS mu FROM {train}),
    {train}_items AS (
        SELECT lam, item_id, count(*) AS n_i, sum(rating - (SELECT mu FROM {train}_mean)) / (count(*) + lam) AS b_i
        FROM (SELECT *, unnest((SELECT list(CAST(lam AS DOUBLE)) FROM ({lams}))) AS lam FROM {train})
        GROUP BY lam, item_id),
    {train}_users AS (
        SELECT lam, user_id, count(*) AS n_u,
            sum(rating - (SELECT mu FROM {train}_mean) - b_i) / (count(*) + lam) AS b_u
        FROM {train} JOIN {train}_items USING (item_id) GROUP BY lam, user_id)"""


def scored(test: str = "probe", train: str = "history") -> str:
    """Build `<test>_scored`: test rows inner-joined to item and user effects, once per fitted `lam`."""
    return f"""
    {test}_scored AS (
        SELECT *, (SELECT mu FROM {train}_mean) AS mu
        FROM {test} JOIN {train}_items USING (item_id) JOIN {train}_users USING (user_id, lam))"""


def attach_effects_cte(source: str) -> str:
    """Build `<source>_attached`: all rows left-joined to the `history` effects. Assumes a single fitted `lam`."""
    return f"""
    {source}_attached AS (
        SELECT r.*, (SELECT mu FROM history_mean) AS mu, b_i, b_u FROM {source} r
        LEFT JOIN history_items i ON r.item_id = i.item_id LEFT JOIN history_users u ON r.user_id = u.user_id)"""


def tuning_ctes(
    test: str = "probe",
    lams: str = LAM_GRID,
    cs: str = C_GRID,
    scale: tuple[int, int] = SCALE,
) -> str:
    """Build `lam_curve`, `best_lam`, `at_best_lam`, `c_curve` and `best_c` by grid search on `<test>_scored`."""
    return f"""
    lam_curve AS (
        SELECT lam, count(rating) AS n_scored, {rmse("mu + b_i + b_u")} AS rmse
        FROM ({lams}) LEFT JOIN {test}_scored USING (lam) GROUP BY lam),
    best_lam AS (SELECT lam, rmse FROM lam_curve ORDER BY rmse, lam LIMIT 1),
    at_best_lam AS (SELECT * FROM {test}_scored WHERE lam = (SELECT lam FROM best_lam)),
    c_curve AS (
        SELECT c, {rmse(prediction_expr("c", scale))} AS rmse FROM ({cs})
        LEFT JOIN (SELECT *, unnest((SELECT list(c) FROM ({cs}))) AS c FROM at_best_lam) USING (c) GROUP BY c),
    best_c AS (SELECT c, rmse FROM c_curve ORDER BY rmse, c LIMIT 1)"""


def cross_validation_ctes() -> str:
    """Build `lam_curve`: the pooled five-fold cross-validation RMSE on `history` for each `lam`."""
    fold_ctes = (
        f"""
        rest{fold} AS (SELECT * FROM folded WHERE fold <> {fold}),
        fold{fold} AS (SELECT * FROM folded WHERE fold = {fold}),
        {fit_ctes(f"rest{fold}", LAM_GRID)}, {scored(f"fold{fold}", f"rest{fold}")}"""
        for fold in range(5)
    )
    return f"""
    folded AS (SELECT *, ((CAST(user_id AS HUGEINT) + item_id) % 5 + 5) % 5 AS fold FROM history),
    {", ".join(fold_ctes)},
    pooled AS ({" UNION ALL ".join(f"SELECT * FROM fold{fold}_scored" for fold in range(5))}),
    lam_curve AS (
        SELECT lam, count(rating) AS n_scored, {rmse("mu + b_i + b_u")} AS rmse
        FROM ({LAM_GRID}) LEFT JOIN pooled USING (lam) GROUP BY lam)"""


def stratified_sample_ctes(name: str, source: str, one_in: int, seed: int) -> str:
    """Build `<name>`: source rows with `band` (stratum), `is_drawn` (sampled) and `is_known`.

    `is_known` is true when the user ID and the item ID each appear in the unsampled rows.
    """
    return f"""
    {name}_cuts AS (
        SELECT DISTINCT cut FROM (
            SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cut, min(rating) AS low, max(rating) AS high
            FROM {source})
        WHERE cut > low AND cut < high),
    {name}_flagged AS MATERIALIZED (
        SELECT *, {one_in} * (row_number() OVER (PARTITION BY band ORDER BY digest, rating) - 1)
            < count(*) OVER (PARTITION BY band) AS is_drawn
        FROM (
            SELECT user_id, item_id, rating, ts,
                CAST((SELECT count(*) FROM {name}_cuts WHERE cut < rating) AS INT) AS band,
                md5(concat_ws(':', {seed}, user_id, item_id, ts, CAST(floor(2 * rating) AS BIGINT))) AS digest
            FROM {source})),
    {name} AS MATERIALIZED (
        SELECT user_id, item_id, rating, ts, band, is_drawn,
            user_id IN (SELECT user_id FROM {name}_flagged WHERE NOT is_drawn)
            AND item_id IN (SELECT item_id FROM {name}_flagged WHERE NOT is_drawn) AS is_known
        FROM {name}_flagged)"""


def validation_split_ctes(validation_spec: tuple[int, int]) -> str:
    """Build CTEs that split `history` into `dev` and `validation`, given a `(one_in, seed)` sampling spec."""
    return f"""{stratified_sample_ctes("first_draw", "history", *validation_spec)},
    validation AS (SELECT user_id, item_id, rating, ts FROM first_draw WHERE is_drawn AND is_known),
    dev AS (SELECT user_id, item_id, rating, ts FROM first_draw WHERE NOT (is_drawn AND is_known))"""


def nested_split_ctes(
    validation_spec: tuple[int, int], test_spec: tuple[int, int]
) -> str:
    """Extend `validation_split_ctes` by splitting `dev` into `train`, `test` and `dropped`."""
    return f"""{validation_split_ctes(validation_spec)}, {stratified_sample_ctes("second_draw", "dev", *test_spec)},
    train AS (SELECT user_id, item_id, rating, ts FROM second_draw WHERE NOT is_drawn),
    test AS (SELECT user_id, item_id, rating, ts FROM second_draw WHERE is_drawn AND is_known),
    dropped AS (SELECT user_id, item_id, rating, ts FROM second_draw WHERE is_drawn AND NOT is_known)"""


DEV_AND_VALIDATION_CTES = f"{HISTORY_CTE}, {validation_split_ctes((10, 1))}"
DATASETS_CTES = f"{HISTORY_CTE}, {nested_split_ctes((10, 1), (5, 2020))}"


def _parse_bigint(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *[0-9]{{1,18}} *') THEN TRY_CAST({field} AS BIGINT) END"


CHECKED_LINES_CTES = f"""
    typed_lines AS (
        SELECT line_id, file_name, line, len(fields) AS n_fields,
            {_parse_bigint("fields[1]")} AS user_id, {_parse_bigint("fields[2]")} AS item_id,
            CASE WHEN regexp_full_match(fields[3], ' *-?[0-9]+([.][0-9]+)? *')
                THEN TRY_CAST(fields[3] AS DOUBLE) END AS rating,
            {_parse_bigint("fields[4]")} AS ts
        FROM (SELECT *, string_split(line, '::') AS fields FROM rating_lines)),
    checked_lines AS (
        SELECT *, CASE
            WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN n_fields <> 4 THEN 'bad_shape'
            WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT BETWEEN 0 AND 5 THEN 'off_scale'
            ELSE 'accepted' END AS verdict
        FROM typed_lines)"""

CATALOGUE_ENTRIES_CTE = f"""
    entries AS (
        SELECT line_id, {_parse_bigint("fields[1]")} AS item_id, coalesce(fields[2], '') AS title,
            coalesce(array_to_string(fields[3:], '::'), '') AS genres
        FROM (SELECT *, string_split(line, '::') AS fields FROM movie_lines))"""
