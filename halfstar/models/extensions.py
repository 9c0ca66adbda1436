"""Evaluate additional effects by fitting them sequentially on top of a bias model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when, year, zeroifnull

from halfstar.functions.formula import bias_score, double
from halfstar.functions.ratings import USER_ITEM_KEY, rating_date
from halfstar.functions.text import release_year
from halfstar.models.bias import BiasModel
from halfstar.models.leaderboard import Step, score_steps
from halfstar.operators.frames import union_all, union_labelled
from halfstar.operators.joins import (
    Keyed,
    KeyGroup,
    join_lookups,
    sharing_hot_keys,
    estimate_num_tasks,
)
from halfstar.sources.scratch import stage

# Grouping keys for each additional effect, in fitting order.
ADDITIONAL_EFFECTS = {
    "genres": ["genres"],
    "release_year": ["release_year"],
    "rating_year": ["rating_year"],
    "user_genres": ["user_id", "genres"],
    "user_day": ["user_id", "rating_date"],
}


@dataclass(frozen=True)
class _Effect:
    """An effect that is added to the prediction `step_<number>` to produce `step_<number + 1>`."""

    number: int
    keys: Sequence[str]
    lam: float

    def _residual(self) -> Column:
        return when(col("part") == "train", col("rating") - col(f"step_{self.number}"))

    def _added(self, df: DataFrame, effect: Column) -> DataFrame:
        return df.withColumn(
            f"step_{self.number + 1}", col(f"step_{self.number}") + zeroifnull(effect)
        )

    def fit(self, df: DataFrame) -> Keyed:
        """Fit the `effect` for each key on the training rows and return it as a lookup table."""
        effect = (F.sum(self._residual()) / (count("*") + self.lam)).alias("effect")
        return Keyed(
            stage(df.where(col("part") == "train").groupBy(*self.keys).agg(effect)),
            *self.keys,
        )

    def add(self, df: DataFrame, effect_lookup: Keyed) -> DataFrame:
        """Add the next prediction column using the lookup table returned by `fit`."""
        return self._added(join_lookups(df, effect_lookup), col("effect")).drop(
            "effect"
        )

    def fit_and_add(self, partitioned_df: DataFrame) -> DataFrame:
        """Fit and add the effect without a shuffle, for rows already partitioned by one of the keys."""
        window = Window.partitionBy(*self.keys)
        effect = try_divide(
            F.sum(self._residual()).over(window),
            count(self._residual()).over(window) + self.lam,
        )
        return self._added(
            partitioned_df,
            when(expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys)), effect),
        )


def _narrowed(df: DataFrame, remaining_effects: Sequence[_Effect]) -> DataFrame:
    """Select the columns that the remaining effects need. Only test rows keep their earlier predictions."""
    current_step = remaining_effects[0].number
    keys = dict.fromkeys(key for effect in remaining_effects for key in effect.keys)
    test_predictions = (
        when(col("part") == "test", col(f"step_{i}")).alias(f"step_{i}")
        for i in range(current_step)
    )
    return df.select("part", "rating", *keys, *test_predictions, f"step_{current_step}")


def _add_user_effects(
    df: DataFrame, group: KeyGroup, effects: Sequence[_Effect]
) -> DataFrame:
    df = group.rows_of(df)
    for effect in effects:
        df = (
            effect.fit_and_add(df)
            if group.is_gathered
            else effect.add(df, effect.fit(df))
        )
    return df


def _build_baseline(
    model: BiasModel, df: DataFrame, movies: DataFrame, groups: Sequence[KeyGroup]
) -> DataFrame:
    """Return the scorable rows with all candidate grouping columns and the baseline prediction `step_0`."""
    movie_metadata = movies.select(
        "item_id", "genres", release_year(col("title")).alias("release_year")
    )
    enriched_items = stage(
        join_lookups(
            model.item_table().frame,
            Keyed(movie_metadata, "item_id", n_matches=model.n_items),
        )
    )
    item_lookup = Keyed(
        enriched_items, "item_id", n_matches=model.n_rows, popularity="n_i"
    )
    with sharing_hot_keys(df):
        group_dfs = [
            group.join(
                group.rows_of(df, item_lookup), group.rows_of(model.users), "user_id"
            )
            for group in groups
        ]
    derived_columns = {
        "rating_year": year("rating_date"),
        "step_0": bias_score(double(model.mu), col("b_i"), col("b_u")),
    }
    return union_all(group_dfs).where("b_i IS NOT NULL").withColumns(derived_columns)


def evaluate_additional_effects(
    model: BiasModel,
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    effects: Mapping[str, Sequence[str]] = ADDITIONAL_EFFECTS,
) -> DataFrame:
    """Return `(step, method, n_scored, rmse)` for mu + b_i + b_u and after adding each effect in turn.

    Each effect is the regularized mean of the training residuals from the previous step. It is
    zero for rows whose key is null or was not seen in training.
    """
    columns = *USER_ITEM_KEY, "rating", rating_date().alias("rating_date")
    combined_df = union_labelled(
        "part", {"train": train.select(*columns), "test": test.select(*columns)}
    )
    groups = KeyGroup.all_of(
        combined_df, "user_id", estimate_num_tasks(train.sparkSession, model.n_rows)
    )
    ordered_effects = [
        _Effect(index, keys, model.lam) for index, keys in enumerate(effects.values())
    ]

    # Train and test predictions are updated together. Materialize only where that avoids repeating a shuffle.
    df, is_shuffled = _build_baseline(model, combined_df, movies, groups), True
    for is_per_user, consecutive_effects in groupby(
        ordered_effects, lambda effect: "user_id" in effect.keys
    ):
        for effect_batch in (
            [list(consecutive_effects)] if is_per_user else zip(consecutive_effects)
        ):
            df = _narrowed(df, ordered_effects[effect_batch[0].number :])
            df = stage(df) if is_shuffled else df
            if is_per_user:
                df, is_shuffled = (
                    union_all(
                        _add_user_effects(df, group, effect_batch) for group in groups
                    ),
                    True,
                )
            else:
                effect_lookup = effect_batch[0].fit(df)
                df, is_shuffled = (
                    effect_batch[0].add(df, effect_lookup),
                    not effect_lookup.fits_broadcast,
                )
    steps = [
        Step(name, col(f"step_{index}"))
        for index, name in enumerate(["item_user", *effects])
    ]
    return score_steps(df.where(col("part") == "test"), steps).drop("lam", "c")
