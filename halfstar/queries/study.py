"""Queries that run the study on nested splits of the history: dev/validation, then train/test within dev."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profile
from halfstar.operators.splits import split_holdout, split_datasets
from halfstar.plans import study
from halfstar.queries.inputs import history, movies, create_scratch_output
from halfstar.settings import VALIDATION_HOLDOUT


def dev_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dev set (history minus validation): size, most rated movies and most frequent ratings."""
    dev_df = split_holdout(history(spark, data_dir), VALIDATION_HOLDOUT).training()
    return study.write_profile(
        dev_df, movies(spark, data_dir), create_scratch_output(spark)
    )


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dataset's column names and the `dev_profile_report` metrics as human-readable, labelled lines."""
    columns = profile.get_enriched_columns(
        history(spark, data_dir), movies(spark, data_dir)
    )
    return profile.format_report_lines(dev_profile_report(spark, data_dir), columns)


def fit_predict_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row with predictions from the four untuned models."""
    return study.evaluate_untuned(
        split_datasets(history(spark, data_dir)), create_scratch_output(spark)
    )


def append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results table that `fit_predict_evaluate` appends to, with one labelled RMSE per model."""
    output = create_scratch_output(spark)
    study.evaluate_untuned(split_datasets(history(spark, data_dir)), output)
    return output.read("results")


def tune_refit_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the test set, refit on the full dev set and return each validation row with its prediction."""
    return study.tune_and_validate(
        split_datasets(history(spark, data_dir)), create_scratch_output(spark)
    )


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's final result: the selected hyperparameters and the RMSE of `tune_refit_validate`."""
    output = create_scratch_output(spark)
    study.tune_and_validate(split_datasets(history(spark, data_dir)), output)
    return output.read("validation_score").drop("step", "method")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of the eight model stages, from the global mean baseline to the final refit."""
    return study.compare_models(history(spark, data_dir), create_scratch_output(spark))
