"""Joint fitting of item and user effects by ridge regression.

The one-pass model only approximates the minimum of

    sum((rating - mu - b_i - b_u)^2) + lam * (sum(b_i^2) + sum(b_u^2))

because it never refits the items. `fit_jointly` finds that minimum, and `compute_als_curve` reports
the improvement from each alternating least squares (ALS) pass. Input ratings must be valid.
"""

import logging
from dataclasses import dataclass
from math import nan, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, zeroifnull

from halfstar.functions.formula import double, square
from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.models.bias import BiasModel, ItemTotals
from halfstar.models.convergence import NotConverged
from halfstar.models.sides import effect_sides
from halfstar.operators.blocks import ROWS_PER_BLOCK, BlockMatrix
from halfstar.operators.frames import union_all
from halfstar.operators.matrix import RatingMatrix
from halfstar.session import create_local_dataframe
from halfstar.settings import RATING_SCALE, DEFAULT_SHRINKAGE, RatingScale
from halfstar.sources.scratch import checkpoint, successive_stages

_log = logging.getLogger(__name__)

TOLERANCE = 5e-4
MAX_ITERATIONS = 200

# Effects are scalars, so a task can hold more rows and each item is replicated to fewer blocks.
_ROWS_PER_BLOCK = 2 * ROWS_PER_BLOCK


@dataclass(frozen=True)
class JointFit:
    """A jointly fitted model. Every effect is within `error_bound` of its optimal value."""

    model: BiasModel
    iterations: int
    error_bound: float


def _center_ratings(ratings: DataFrame, mu: float | None) -> DataFrame:
    return ratings.select(
        *USER_ITEM_KEY, (col("rating") - double(mu)).alias("centered")
    )


def _solve_user_effects(
    matrix: RatingMatrix, items: DataFrame, lam: float
) -> DataFrame:
    b_u = F.sum(col("centered") - col("b_i")) / (count("*") + lam)
    return matrix.per_user(
        items.select("item_id", "b_i"), count("*").alias("n_u"), b_u.alias("b_u")
    )


def _build_initial_state(
    matrix: RatingMatrix, totals: ItemTotals, lam: float
) -> DataFrame:
    """Return the one-pass item effects with the `residual` and row sum (`margin`) of their equations."""
    items = totals.effects(lam)
    equations = matrix.per_item(
        _solve_user_effects(matrix, items, lam),
        (-F.sum("b_u")).alias("residual"),
        (lam + F.sum(lam / (col("n_u") + lam))).alias("margin"),
    )
    return checkpoint(items.join(equations, "item_id")).withColumn(
        "direction", lit(0.0)
    )


def _with_matvec_product(
    matrix: RatingMatrix, state: DataFrame, lam: float
) -> DataFrame:
    """Add a `response` column holding the product of the system matrix and `direction`."""
    user_shift = (F.sum("direction") / (count("*") + lam)).alias("shift")
    users = matrix.per_user(state.select("item_id", "direction"), user_shift)
    item_shift_sums = matrix.per_item(users, F.sum("shift").alias("feedback"))
    matvec_product = (col("n_i") + lam) * col("direction") - col("feedback")
    return checkpoint(
        state.join(item_shift_sums, "item_id")
        .withColumn("response", matvec_product)
        .drop("feedback")
    )


def fit_jointly(
    ratings: DataFrame,
    lam: float = DEFAULT_SHRINKAGE,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    scale: RatingScale = RATING_SCALE,
) -> JointFit:
    """Solve for all effects with the preconditioned conjugate gradient method.

    The optimal user effects are determined by the item effects, which leaves a linear system in the
    items alone. Its inverse is entrywise non-negative, so the largest ratio of residual to row sum is
    a guaranteed bound on the error of every effect. Iteration stops once that bound is within
    `tolerance`. Raises `NotConverged` if that takes more than `max_iterations`.
    """
    if lam <= 0:
        raise ValueError(
            f"the joint minimum is unique only for a positive lam, got {lam}"
        )
    totals = ItemTotals.of(ratings, scale=scale)
    residual = col("residual")
    direction = col("direction")
    preconditioned_residual = residual / (col("n_i") + lam)
    convergence_metrics = F.sum(residual * preconditioned_residual), zeroifnull(
        F.max(F.abs(residual) / col("margin"))
    )

    with RatingMatrix(
        _center_ratings(ratings, totals.mu),
        totals.n_rows,
        totals.n_items,
        item_values=1,
    ) as matrix:
        state = _build_initial_state(matrix, totals, lam)
        residual_norm_sq, error_bound = state.agg(*convergence_metrics).first()
        iterations, prev_residual_norm_sq = 0, residual_norm_sq
        while error_bound > tolerance:
            if iterations == max_iterations:
                raise NotConverged(
                    f"after {iterations} iterations, effects are only within {error_bound:.2g} of the minimum"
                )
            state = state.withColumn(
                "direction",
                preconditioned_residual
                + residual_norm_sq / prev_residual_norm_sq * direction,
            )
            state = _with_matvec_product(matrix, state, lam)
            step_size = (
                residual_norm_sq
                / state.agg(F.sum(direction * col("response"))).first()[0]
            )
            state = state.withColumns(
                {
                    "b_i": col("b_i") + step_size * direction,
                    "residual": residual - step_size * col("response"),
                }
            )
            iterations, prev_residual_norm_sq = iterations + 1, residual_norm_sq
            residual_norm_sq, error_bound = state.agg(*convergence_metrics).first()
            _log.info(
                "joint fit, iteration %d: effects are within %.2g of the minimum",
                iterations,
                error_bound,
            )
        users = checkpoint(_solve_user_effects(matrix, state, lam))

    items = state.select("item_id", "n_i", "total", "b_i")
    model = BiasModel(
        items,
        users,
        totals.n_rows,
        totals.n_items,
        users.count(),
        totals.mu,
        lam,
        c=0.0,
        limits=scale,
    )
    return JointFit(model, iterations, error_bound)


def _rmse_from_sse(sse: float, n: float) -> float | None:
    return sqrt(sse / n) if n else None


def compute_als_curve(
    train: DataFrame, test: DataFrame, passes: int = 10, lam: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return `(round_no, loss, train_rmse, test_rmse)` after each ALS pass, which fits items, then users.

    The errors come from the same sums used to refit the users, so evaluation needs no extra scan.
    """
    spark = train.sparkSession
    schema = "round_no int, loss double, train_rmse double, test_rmse double"
    totals = ItemTotals.of(train)
    round_numbers = range(1, passes + 1)
    if not totals.n_rows:
        return create_local_dataframe(
            spark, [(round_no, 0.0, None, None) for round_no in round_numbers], schema
        )
    ratings = union_all(
        _center_ratings(split_df, totals.mu).withColumn("is_train", lit(is_train))
        for split_df, is_train in ((train, True), (test, False))
    )
    item_effects = totals.effects(lam).select("item_id", "b_i")
    item_norm_sq = item_effects.agg(F.sum(square(col("b_i")))).first()[0]
    curve = []
    with BlockMatrix(
        ratings, ratings, ratings.count(), _ROWS_PER_BLOCK
    ) as matrix, successive_stages(spark) as replace_state:
        all_items = item_effects.join(
            test.select("item_id").distinct(), "item_id", "full"
        )
        items = replace_state(
            all_items.select("item_id", array(coalesce("b_i", lit(nan))))
        )
        for round_no in round_numbers:
            items, metrics = matrix.sweep(items, *effect_sides(lam), replace_state)
            n_train, train_sse, n_test, test_sse, user_norm_sq, next_item_norm_sq = (
                metrics
            )
            # Clamp at zero, since floating-point cancellation can make a squared error negative.
            train_sse, test_sse = max(0.0, train_sse), max(0.0, test_sse)
            loss = train_sse + lam * (item_norm_sq + user_norm_sq)
            curve.append(
                (
                    round_no,
                    loss,
                    _rmse_from_sse(train_sse, n_train),
                    _rmse_from_sse(test_sse, n_test),
                )
            )
            item_norm_sq = next_item_norm_sq
    return create_local_dataframe(spark, curve, schema)
