"""Predict ratings for unrated (cold-start) movies from their genres.

    estimate = intercept + sum(genre weights)

The weights are fitted by ridge regression on the rated movies' mean ratings, with L2 strength `penalty`. A movie
with n ratings has sample weight n / (n + lam), summed in the `trust` column. Movies with the same genres are
aggregated first. The intercept is the unpenalized weight of a label that every movie has.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    lit,
    size,
    sort_array,
    split,
    when,
)

from halfstar.functions.formula import clamp
from halfstar.functions.text import parse_genres
from halfstar.models.bias import ItemTotals
from halfstar.models.convergence import NotConverged
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.session import create_local_dataframe
from halfstar.settings import RATING_SCALE, DEFAULT_SHRINKAGE, RatingScale
from halfstar.sources.scratch import checkpoint, stage

INTERCEPT = ""
# Genres are free text, so cardinality is unbounded. Solve directly up to this many, and by conjugate gradient above.
MAX_DIRECT_GENRES = 500
MAX_ITERATIONS = 1000

_TOLERANCE = 1e-12


def _genre_set_key() -> Column:
    """Build a canonical string key for a genre set: `INTERCEPT` followed by the sorted genres."""
    genres = sort_array(parse_genres(coalesce("genres", lit(""))))
    return array_join(array_prepend(genres, INTERCEPT), "|").alias("labels")


def _explode_labels() -> Column:
    return explode(split("labels", r"\|"))


def _sum_per_genre_set(sets: DataFrame, genre_values: DataFrame) -> DataFrame:
    """Add a `total` to each distinct set of `labels` by summing its values from a `(genre, value)` table."""
    joined_df = join_lookups(
        sets.withColumn("genre", _explode_labels()),
        Keyed(genre_values.toDF("genre", "value"), "genre"),
    )
    return joined_df.groupBy(*sets.columns).agg(F.sum("value").alias("total"))


@dataclass(frozen=True)
class GenreModel:
    """Fitted `(genre, weight)` rows for `INTERCEPT` and every genre of a rated movie; empty if no movie was rated."""

    weights: DataFrame
    limits: RatingScale

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add `n_genres` and the clamped `expected_rating`, which is null for an empty model. Unseen genres contribute 0."""
        labelled_df = movies.select("*", _genre_set_key())
        estimates = stage(
            _sum_per_genre_set(labelled_df.select("labels").distinct(), self.weights)
        )
        n_genres = (size(split("labels", r"\|")) - 1).alias("n_genres")
        expected_rating = clamp(col("total"), self.limits).alias("expected_rating")
        return join_lookups(labelled_df, Keyed(estimates, "labels")).select(
            *movies.columns, n_genres, expected_rating
        )


def _solve_directly(sets: DataFrame, genres: DataFrame) -> DataFrame:
    rows = genres.collect()
    genre_to_index = {row.genre: index for index, row in enumerate(rows)}
    matrix = np.diag([row.penalty for row in rows])
    genre_pairs = sets.withColumn("genre", _explode_labels()).withColumn(
        "other", _explode_labels()
    )
    for genre, other_genre, sample_weight in (
        genre_pairs.groupBy("genre", "other").sum("trust").collect()
    ):
        matrix[genre_to_index[genre], genre_to_index[other_genre]] += sample_weight
    weights = np.linalg.solve(matrix, np.array([row.moment for row in rows]))
    return create_local_dataframe(
        sets.sparkSession,
        zip(genre_to_index, weights.tolist(), strict=True),
        "genre string, weight double",
    )


def _solve_conjugate_gradient(sets: DataFrame, genres: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, collecting only two scalars per iteration."""
    residual = col("residual")
    direction = col("direction")
    preconditioned_residual = residual / (col("trust") + col("penalty"))
    state = genres.withColumns(
        {"weight": lit(0.0), "residual": col("moment"), "direction": lit(0.0)}
    )
    squared_norms = [state.agg(F.sum(residual * preconditioned_residual)).first()[0]]
    while squared_norms[-1] > _TOLERANCE**2 * squared_norms[0]:
        if len(squared_norms) > MAX_ITERATIONS:
            raise NotConverged(
                f"the genre weights still move after {MAX_ITERATIONS} steps"
            )
        state = state.withColumn(
            "direction",
            preconditioned_residual
            + squared_norms[-1] / squared_norms[-2:][0] * direction,
        )
        exploded_totals = _sum_per_genre_set(
            sets, state.select("genre", direction)
        ).withColumn("genre", _explode_labels())
        gram_product = exploded_totals.groupBy("genre").agg(
            F.sum(col("trust") * col("total")).alias("pull")
        )
        state = checkpoint(state.join(gram_product, "genre"))
        matvec = col("pull") + col("penalty") * direction
        step_size = squared_norms[-1] / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "weight": col("weight") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("pull")
        squared_norms.append(
            state.agg(F.sum(residual * preconditioned_residual)).first()[0]
        )
    return state.select("genre", "weight")


def fit_genre_model(
    totals: ItemTotals,
    movies: DataFrame,
    lam: float = DEFAULT_SHRINKAGE,
    penalty: float = DEFAULT_SHRINKAGE,
) -> GenreModel:
    """Fit genre weights on the catalogue movies that have ratings in `totals`."""
    if lam < 0 or penalty <= 0:
        raise ValueError(f"need lam >= 0 and penalty > 0, got {lam} and {penalty}")
    weighted_sums = (
        F.sum(col(column) / (col("n_i") + lam)) for column in ("n_i", "total")
    )
    sets = stage(
        movies.join(totals.frame, "item_id")
        .groupBy(_genre_set_key())
        .agg(*weighted_sums)
        .toDF("labels", "trust", "moment")
    )
    genres = (
        sets.withColumn("genre", _explode_labels())
        .groupBy("genre")
        .agg(F.sum("trust").alias("trust"), F.sum("moment").alias("moment"))
        .withColumn(
            "penalty", when(col("genre") == INTERCEPT, 0.0).otherwise(float(penalty))
        )
    )
    solver = (
        _solve_directly
        if genres.count() <= MAX_DIRECT_GENRES
        else _solve_conjugate_gradient
    )
    return GenreModel(solver(sets, genres), totals.scale)


def predict_unrated(
    train: DataFrame, movies: DataFrame, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Return `(item_id, title, n_genres, expected_rating)` for movies absent from `train`, which must hold valid ratings."""
    totals = ItemTotals.of(train, scale=scale)
    unrated_movies = movies.select("item_id", "title", "genres").join(
        totals.frame, "item_id", "left_anti"
    )
    return fit_genre_model(totals, movies).predict(unrated_movies).drop("genres")
