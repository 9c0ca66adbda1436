"""Error analysis on holdout data. `test` must contain only valid ratings."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    rpad,
    sqrt,
)

from halfstar.functions.formula import (
    RANKING_TOLERANCE,
    SIGNIFICANT_DECIMALS,
    coverage,
    double,
    rmse,
)
from halfstar.functions.text import genre_list
from halfstar.functions.vectors import array_from_sql
from halfstar.models.bias import BiasModel, fit_bias_grid
from halfstar.settings import NO_SHRINKAGE, DEFAULT_SHRINKAGE

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def _n_scored() -> Column:
    return count("*").alias("n_scored")


def _floor_power_of_ten(count_column: str) -> Column:
    return rpad(lit("1"), length(col(count_column).cast("string")), "0").cast("bigint")


def evaluate_by_support(
    train: DataFrame, test: DataFrame, lam: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Compute RMSE with and without shrinkage, grouped by order of magnitude of the item and user rating counts."""
    grid = fit_bias_grid(train, [NO_SHRINKAGE, lam])
    support_buckets = _floor_power_of_ten("n_i").alias(
        "item_support"
    ), _floor_power_of_ten("n_u").alias("user_support")
    return (
        grid.attach(test, grid.lams)
        .groupBy(*support_buckets)
        .agg(
            _n_scored(),
            rmse(grid.score(NO_SHRINKAGE)).alias("rmse_raw"),
            rmse(grid.score(lam)).alias("rmse_regularized"),
        )
    )


def evaluate_by_genre(
    model: BiasModel, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute mean residual and RMSE per genre. Errors are pre-aggregated so genres are exploded once per item."""
    residual = col("rating") - col("prediction")
    per_item = (
        model.predict(test, how="inner")
        .groupBy("item_id")
        .agg(
            count("*").alias("n"),
            F.sum(residual).alias("total"),
            F.sum(residual * residual).alias("squares"),
        )
    )
    per_genre = per_item.join(movies, "item_id", "left").withColumn(
        "genre", explode(genre_list(col("genres")))
    )
    return per_genre.groupBy("genre").agg(
        F.sum("n").alias("n_scored"),
        (F.sum("total") / F.sum("n")).alias("mean_residual"),
        sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
    )


def evaluate_calibration(model: BiasModel, test: DataFrame) -> DataFrame:
    """Compute mean prediction, mean rating and RMSE for each half-star prediction bucket."""
    half_star_bucket = floor(F.round(2 * col("prediction"), SIGNIFICANT_DECIMALS)).cast(
        "int"
    )
    return (
        model.predict(test, how="inner")
        .groupBy(half_star_bucket.alias("half_stars"))
        .agg(
            _n_scored(),
            avg("prediction").alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
            rmse(col("prediction")).alias("rmse"),
        )
    )


def evaluate_by_cold_start(model: BiasModel, test: DataFrame) -> DataFrame:
    """Compute RMSE by whether the user and item are known, treating missing effects as zero."""
    segment = coverage(
        col("b_u").isNotNull(), col("b_i").isNotNull(), both_known="known"
    )
    segment_rmse = rmse(model.prediction(missing_as_zero=True))
    return (
        model.attach(test)
        .groupBy(segment.alias("segment"))
        .agg(_n_scored(), segment_rmse.alias("rmse"))
    )


def _solve_least_squares(moments: np.ndarray) -> list[float] | None:
    """Solve the normal equations [X'X | X'y] / n, or return None if the solution is not unique."""
    xtx, xty = moments[:, :-1], moments[:, -1]
    scale = np.sqrt(np.diag(xtx))
    if not (scale > RANKING_TOLERANCE).all():
        return None
    correlations = xtx / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return (np.linalg.solve(correlations, xty / scale) / scale).tolist()


def fit_effect_weights(model: BiasModel, test: DataFrame) -> DataFrame:
    """Fit least-squares weights for b_i, b_u and their product on `test`, and return them with the RMSE.

    The weights and RMSE are null if the solution is not unique.
    """
    features = {"w_item": "b_i", "w_user": "b_u", "w_interaction": "(b_i * b_u)"}
    joined_df = model.attach(test, how="inner")
    moments_expr = array_from_sql(
        f"avg({x} * {y})"
        for x in features.values()
        for y in (*features.values(), "(rating - mu)")
    )
    moments = np.array(joined_df.agg(moments_expr).first()[0], dtype=float).reshape(
        len(features), -1
    )
    weights = dict(
        zip(
            features,
            _solve_least_squares(moments) or [None] * len(features),
            strict=True,
        )
    )

    prediction = sum(
        (double(weights[name]) * expr(x) for name, x in features.items()), col("mu")
    )
    weight_columns = (double(weight).alias(name) for name, weight in weights.items())
    return joined_df.agg(*weight_columns, _n_scored(), rmse(prediction).alias("rmse"))
