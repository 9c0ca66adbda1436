"""Holdout scores for a sequence of models, from the global-mean baseline to the full formula."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, starmap
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, lit, sqrt, struct

from halfstar.functions.formula import double, rmse, squared_error
from halfstar.models.bias import BiasGrid, BiasModel, fit_bias_grid, item_effect
from halfstar.models.tuning import Surface
from halfstar.session import create_local_dataframe
from halfstar.settings import (
    DEFAULT_INTERACTION_WEIGHT,
    NO_SHRINKAGE,
    DEFAULT_SHRINKAGE,
)


@dataclass(frozen=True)
class Step:
    """One model in the sequence: its name, prediction expression and hyperparameters."""

    method: str
    prediction: Column
    lam: float | None = None
    c: float | None = None

    def reading(self, column: str) -> "Step":
        """Return a copy of this step that reads its prediction from `column`."""
        return replace(self, prediction=col(column))


def build_untuned_steps(grid: BiasGrid, lam: float) -> list[Step]:
    """Build four steps: global mean, item effects, item and user effects, and both regularized by `lam`."""
    return [
        Step("global_mean", col("mu")),
        Step("item_effect", col("mu") + item_effect(NO_SHRINKAGE), NO_SHRINKAGE),
        Step("item_user_effect", grid.score(NO_SHRINKAGE), NO_SHRINKAGE),
        Step("regularized", grid.score(lam), lam),
    ]


def _build_final_steps(grid: BiasGrid, lam: float, c: float) -> list[Step]:
    return [
        Step("clamped", grid.prediction(lam), lam),
        Step("interaction", grid.prediction(lam, c), lam, c),
    ]


def score_steps(df: DataFrame, steps: Sequence[Step], first_step: int = 1) -> DataFrame:
    """Return `(step, method, lam, c, n_scored, rmse)` for every step, computed in a single scan of `df`."""
    step_structs = [
        struct(
            lit(step_number).alias("step"),
            lit(step.method).alias("method"),
            double(step.lam).alias("lam"),
            double(step.c).alias("c"),
            count("*").alias("n_scored"),
            rmse(step.prediction).alias("rmse"),
        )
        for step_number, step in enumerate(steps, start=first_step)
    ]
    return df.agg(array(*step_structs).alias("steps")).select(inline("steps"))


def _fit_fixed_steps(
    train: DataFrame, test: DataFrame, lam: float, c: float
) -> tuple[DataFrame, list[Step]]:
    grid = fit_bias_grid(train, [NO_SHRINKAGE, lam])
    return grid.attach(test, grid.lams), build_untuned_steps(
        grid, lam
    ) + _build_final_steps(grid, lam, c)


def evaluate_fixed_steps(
    train: DataFrame,
    test: DataFrame,
    lam: float = DEFAULT_SHRINKAGE,
    c: float = DEFAULT_INTERACTION_WEIGHT,
) -> DataFrame:
    """Score the six models that need no hyperparameter search."""
    return score_steps(*_fit_fixed_steps(train, test, lam, c))


def evaluate_step_gains(
    train: DataFrame,
    test: DataFrame,
    lam: float = DEFAULT_SHRINKAGE,
    c: float = DEFAULT_INTERACTION_WEIGHT,
) -> DataFrame:
    """Compute the MSE reduction from each step of `evaluate_fixed_steps` and test its statistical significance.

    Consecutive steps are compared on the same rows. This paired test detects far smaller gains than
    two separate confidence intervals would. A user's errors are correlated, so the standard error
    is clustered by user. `is_significant` is a two-sided test at the 5% level.
    """
    joined_df, steps = _fit_fixed_steps(train, test, lam, c)
    gains = [
        squared_error(previous.prediction) - squared_error(current.prediction)
        for previous, current in pairwise(steps)
    ]
    per_user = joined_df.groupBy("user_id").agg(
        count("*").cast("double").alias("n"),
        *(
            F.sum(gain).alias(step.method)
            for gain, step in zip(gains, steps[1:], strict=True)
        ),
    )

    def summarize_gain(step_number: int, step: Step) -> Column:
        gain, n = col(step.method), col("n")
        mean_gain = F.sum(gain) / F.sum(n)
        sum_of_squares = (
            F.sum(gain * gain)
            - 2 * mean_gain * F.sum(gain * n)
            + mean_gain * mean_gain * F.sum(n * n)
        )
        standard_error = sqrt(greatest(sum_of_squares, lit(0.0))) / F.sum(n)
        fields = {
            "step": lit(step_number),
            "method": lit(step.method),
            "mse_gain": mean_gain,
            "standard_error": standard_error,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    summary_df = per_user.agg(
        array(*starmap(summarize_gain, enumerate(steps[1:], start=2))).alias("steps")
    )
    is_significant = F.abs("mse_gain") > NormalDist().inv_cdf(0.975) * col(
        "standard_error"
    )
    return summary_df.select(inline("steps")).withColumn(
        "is_significant", is_significant
    )


def validation_score(
    final_model: BiasModel, predictions: DataFrame, step: int = 1
) -> DataFrame:
    """Build the final model's leaderboard row from its predictions on the validation set."""
    return score_steps(
        predictions,
        [Step("final_validation", col("prediction"), final_model.lam, final_model.c)],
        step,
    )


def leaderboard(
    test_scores: Surface,
    final_model: BiasModel,
    validation: DataFrame,
    untuned_lam: float = DEFAULT_SHRINKAGE,
) -> DataFrame:
    """Return the test scores of seven models fitted on the training set, then the final model's `validation` score.

    `test_scores` must include results without shrinkage, at `untuned_lam` and at the final model's hyperparameters.
    """
    model_scores = [
        ("global_mean", None, None, test_scores.parts.get((NO_SHRINKAGE, "mean"))),
        (
            "item_effect",
            NO_SHRINKAGE,
            None,
            test_scores.parts.get((NO_SHRINKAGE, "item")),
        ),
        (
            "item_user_effect",
            NO_SHRINKAGE,
            None,
            test_scores.parts.get((NO_SHRINKAGE, "additive")),
        ),
        (
            "regularized",
            untuned_lam,
            None,
            test_scores.parts.get((untuned_lam, "additive")),
        ),
        (
            "tuned_lambda",
            final_model.lam,
            None,
            test_scores.parts.get((final_model.lam, "additive")),
        ),
        (
            "clamped",
            final_model.lam,
            None,
            test_scores.parts.get((final_model.lam, "clamped")),
        ),
        (
            "interaction",
            final_model.lam,
            final_model.c,
            test_scores.full.get((final_model.lam, final_model.c)),
        ),
    ]
    rows = [
        (step, *model_spec, test_scores.n_scored, score)
        for step, (*model_spec, score) in enumerate(model_scores, start=1)
    ]
    schema = (
        "step int, method string, lam double, c double, n_scored bigint, rmse double"
    )
    validation_score_df = validation_score(
        final_model, final_model.predict(validation), step=len(rows) + 1
    )
    return create_local_dataframe(validation.sparkSession, rows, schema).unionByName(
        validation_score_df
    )
