"""Grid searches over the shrinkage `lam` and the interaction weight `c`.

A whole grid is scored in one scan of the test rows. They are exploded over the grid only inside
the stage that aggregates their errors, so the exploded rows are never shuffled.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    posexplode,
    sqrt,
    when,
)

from halfstar.functions.formula import bias_score, clamp, rmse, squared_error
from halfstar.functions.vectors import array_from_sql
from halfstar.models.bias import BiasGrid, item_effect, user_effect_column
from halfstar.session import create_local_dataframe
from halfstar.settings import INTERACTION_GRID, SHRINKAGE_GRID

Point = TypeVar("Point")


def _grid_array(grid: Sequence[float]) -> Column:
    return array_from_sql(f"{value}D" for value in grid)


def find_best_point(scores: Mapping[Point, float | None]) -> Point:
    """Return the grid point with the lowest score, choosing the smallest point on ties or if none has a score."""
    return min(
        scores,
        key=lambda point: (math.inf if scores[point] is None else scores[point], point),
    )


@dataclass(frozen=True)
class Curve:
    """The RMSE at each value of one parameter. The scores are None if no row could be scored."""

    parameter: str
    scores: dict[float, float | None]
    n_scored: int

    @classmethod
    def measure(
        cls,
        expanded: DataFrame,
        parameter: str,
        grid: Sequence[float],
        prediction: Column,
    ) -> "Curve":
        """Compute the curve from test rows already exploded over the values of the `parameter` column."""
        points = expanded.groupBy(parameter).agg(rmse(prediction), count("*")).collect()
        scores = dict.fromkeys(grid) | {value: score for value, score, _ in points}
        return cls(parameter, scores, max((n for _, _, n in points), default=0))

    @property
    def best(self) -> float:
        """The value with the lowest RMSE, as chosen by `find_best_point`."""
        return find_best_point(self.scores)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return `(grid_no, <parameter>, n_scored, rmse, is_best)`. Unscored rows are never marked best."""
        rows = [
            (
                grid_no,
                value,
                self.n_scored,
                score,
                score is not None and value == self.best,
            )
            for grid_no, (value, score) in enumerate(self.scores.items(), start=1)
        ]
        schema = f"grid_no int, {self.parameter} double, n_scored bigint, rmse double, is_best boolean"
        return create_local_dataframe(spark, rows, schema)


def expand_over_shrinkage(
    test_with_effects: DataFrame, fitted_lams: Sequence[float], lams: Sequence[float]
) -> DataFrame:
    """Explode test rows over `lams`, adding `b_i` and `b_u`. `fitted_lams` is the grid passed to `fit_users`."""
    lams = list(dict.fromkeys(lams))
    user_effects = array_from_sql(
        user_effect_column(fitted_lams.index(lam)) for lam in lams
    )
    expanded = test_with_effects.select(
        "rating",
        "mu",
        "n_i",
        "s_i",
        "n_u",
        posexplode(user_effects).alias("index", "b_u"),
    )
    return expanded.withColumn("lam", _grid_array(lams)[col("index")]).withColumn(
        "b_i", item_effect(col("lam"))
    )


def _additive_score() -> Column:
    return bias_score(col("mu"), col("b_i"), col("b_u"))


def compute_shrinkage_curve(
    test_with_effects: DataFrame, fitted_lams: Sequence[float], lams: Sequence[float]
) -> Curve:
    """Compute the RMSE of the unclamped mu + b_i + b_u at each shrinkage."""
    return Curve.measure(
        expand_over_shrinkage(test_with_effects, fitted_lams, lams),
        "lam",
        lams,
        _additive_score(),
    )


def sweep_shrinkage(
    grid: BiasGrid, test: DataFrame, lams: Sequence[float] = SHRINKAGE_GRID
) -> Curve:
    """Run `compute_shrinkage_curve` on the test rows that the grid can score."""
    return compute_shrinkage_curve(grid.attach(test, lams), grid.lams, lams)


def compute_interaction_curve(
    grid: BiasGrid, test_with_effects: DataFrame, lam: float, cs: Sequence[float]
) -> Curve:
    """Compute the RMSE of the full, clamped formula at each interaction weight, holding the effects fixed."""
    expanded = test_with_effects.withColumn(
        "c", explode(_grid_array(list(dict.fromkeys(cs))))
    )
    return Curve.measure(expanded, "c", cs, grid.prediction(lam, col("c")))


def sweep_interaction(
    grid: BiasGrid, test: DataFrame, lam: float, cs: Sequence[float] = INTERACTION_GRID
) -> Curve:
    """Run `compute_interaction_curve` on the test rows that the grid can score."""
    return compute_interaction_curve(grid, grid.attach(test, [lam]), lam, cs)


@dataclass(frozen=True)
class Surface:
    """The RMSEs of the formula and its components at several shrinkages. Empty if no row could be scored.

    `full` maps `(lam, c)` to the RMSE of the clamped formula. `parts` is keyed by `(lam, component)`, where the
    component is 'mean' (mu), 'item' (mu + b_i), 'additive' (mu + b_i + b_u) or 'clamped' (the clamped additive score).
    """

    parts: dict[tuple[float, str], float | None]
    full: dict[tuple[float, float], float | None]
    n_scored: int

    @classmethod
    def measure(
        cls, grid: BiasGrid, test: DataFrame, lams: Sequence[float], cs: Sequence[float]
    ) -> "Surface":
        """Compute all RMSEs in one pass, so the test rows are joined to their effects only once."""
        expanded = expand_over_shrinkage(grid.attach(test, lams), grid.lams, lams)
        terms = expanded.withColumns(
            {"additive": _additive_score(), "product": col("b_i") * col("b_u")}
        )
        mu = col("mu")
        additive = col("additive")
        scale = grid.totals.scale
        n = count("*")
        components = {
            "mean": mu,
            "item": mu + col("b_i"),
            "additive": additive,
            "clamped": clamp(additive, scale),
        }
        full_predictions = [
            clamp(expr(f"additive + {c}D * product"), scale) for c in cs
        ]

        def build_rmse_array(predictions: Iterable[Column]) -> Column:
            # Joined rows always have a prediction, so the scores can share the counts `rmse` would compute for each.
            rmse_exprs = (
                sqrt(F.sum(squared_error(prediction)) / n) for prediction in predictions
            )
            return array(
                *(when(count("rating") == n, rmse_expr) for rmse_expr in rmse_exprs)
            )

        aggregates = (
            n.alias("n"),
            build_rmse_array(components.values()).alias("parts"),
            build_rmse_array(full_predictions).alias("full"),
        )
        rows = terms.groupBy("lam").agg(*aggregates).collect()
        return cls(
            {
                (row.lam, component): score
                for row in rows
                for component, score in zip(components, row.parts, strict=True)
            },
            {
                (row.lam, c): score
                for row in rows
                for c, score in zip(cs, row.full, strict=True)
            },
            max((row.n for row in rows), default=0),
        )


def sweep_joint_grid(
    grid: BiasGrid, test: DataFrame, cs: Sequence[float]
) -> dict[tuple[float, float], float | None]:
    """Return the RMSE of the full, clamped formula at each `(lam, c)`; empty if no row could be scored."""
    return Surface.measure(grid, test, grid.lams, cs).full


def sweep_separate_shrinkages(
    grid: BiasGrid, test: DataFrame, user_lams: Sequence[float]
) -> dict[tuple[float, float], float]:
    """Return the RMSE of mu + b_i + b_u for each combination of the grid's item shrinkages and `user_lams`.

    A user's sum of residuals depends only on the item shrinkage, so no refitting is needed.
    """
    expanded = expand_over_shrinkage(grid.attach(test, grid.lams), grid.lams, grid.lams)
    rescaled = expanded.withColumn(
        "user_lam", explode(_grid_array(user_lams))
    ).withColumn("b_u", expr("b_u * (n_u + lam) / (n_u + user_lam)"))
    points = rescaled.groupBy("lam", "user_lam").agg(rmse(_additive_score())).collect()
    return {(lam, user_lam): score for lam, user_lam, score in points}


def build_score_table(
    spark: SparkSession,
    scores: Mapping[tuple[float, ...], float | None],
    *parameters: str,
) -> DataFrame:
    """Return `(*parameters, rmse, is_best)` for each grid point. Unscored rows are never marked best."""
    best_point = find_best_point(scores)
    rows = [
        (*point, score, score is not None and point == best_point)
        for point, score in scores.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "".join(f"{name} double, " for name in parameters)
        + "rmse double, is_best boolean",
    )


@dataclass(frozen=True)
class Tuning:
    """The result of tuning the shrinkage first, then the interaction weight with the shrinkage fixed."""

    lam_curve: Curve
    c_curve: Curve

    @classmethod
    def along(
        cls, surface: Surface, lams: Sequence[float], cs: Sequence[float]
    ) -> "Tuning":
        """Extract both curves from a surface that covers at least `lams` and `cs`."""
        lam_curve = Curve(
            "lam",
            {lam: surface.parts.get((lam, "additive")) for lam in lams},
            surface.n_scored,
        )
        return cls(
            lam_curve,
            Curve(
                "c",
                {c: surface.full.get((lam_curve.best, c)) for c in cs},
                surface.n_scored,
            ),
        )

    @property
    def lam(self) -> float:
        """The best shrinkage."""
        return self.lam_curve.best

    @property
    def c(self) -> float:
        """The best interaction weight at the best shrinkage."""
        return self.c_curve.best


def tune(
    grid: BiasGrid,
    test: DataFrame,
    lams: Sequence[float] = SHRINKAGE_GRID,
    cs: Sequence[float] = INTERACTION_GRID,
) -> Tuning:
    """Tune both parameters on `test`. The grid must have been fitted at every value in `lams`."""
    if grid.users is None:
        # Without materialized user effects, a second sweep would shuffle all training rows by user again.
        return Tuning.along(Surface.measure(grid, test, lams, cs), lams, cs)
    lam_curve = sweep_shrinkage(grid, test, lams)
    return Tuning(lam_curve, sweep_interaction(grid, test, lam_curve.best, cs))
