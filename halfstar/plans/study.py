"""Rating study pipeline: profiling, diagnostics, tuning, final fit and leaderboard, run individually or end to end."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.functions.formula import snap_to_zero
from halfstar.functions.ratings import USER_ITEM_KEY, RATING_COLUMNS
from halfstar.models import diagnostics
from halfstar.models.bias import BiasGrid, BiasModel, ItemTotals, fit_bias_grid
from halfstar.models.leaderboard import (
    leaderboard,
    score_steps,
    build_untuned_steps,
    validation_score,
)
from halfstar.models.store import ModelStore
from halfstar.models.tuning import Surface, Tuning, find_best_point, tune
from halfstar.operators import profile
from halfstar.operators.frames import (
    to_ratings_schema,
    union_all,
    filter_invalid_ratings,
    filter_valid_ratings,
)
from halfstar.operators.joins import sharing_hot_keys
from halfstar.operators.splits import Datasets, split_datasets
from halfstar.plans.ingest import ingest_archives
from halfstar.plans.prepare import prepare_datasets, read_datasets
from halfstar.plans.progress import ProgressTracker
from halfstar.session import run_concurrently
from halfstar.settings import (
    DEFAULT_STUDY,
    NO_SHRINKAGE,
    DEFAULT_SHRINKAGE,
    RatingColumns,
    StudySettings,
)
from halfstar.sources.archives import fingerprint_folder
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import scratch_scope


def write_profile(dev: DataFrame, movies: DataFrame, out: Output) -> DataFrame:
    """Profile the ratings and return the report. Writes the `profile` table and the text output `profile_text`."""
    out.write(profile=profile.report(dev, movies))
    report = out.read("profile")
    out.text("profile_text").replace(
        profile.format_report_lines(report, profile.get_enriched_columns(dev, movies))
    )
    return report


def write_diagnostics(
    train: DataFrame,
    movies: DataFrame,
    out: Output,
    settings: StudySettings = DEFAULT_STUDY,
) -> None:
    """Write `top_items_raw`, `top_items_regularized`, `shrinkage`, `quantile_points` and `quantile_line`."""
    totals = ItemTotals.of(train, scale=settings.scale)
    lam = settings.untuned_lam
    table_builders = {
        "top_items_raw": partial(diagnostics.best_items, totals, movies, NO_SHRINKAGE),
        "top_items_regularized": partial(diagnostics.best_items, totals, movies, lam),
        "shrinkage": partial(diagnostics.shrinkage_table, totals, lam),
        "quantile_points": partial(diagnostics.normal_quantile_points, train),
        "quantile_line": partial(diagnostics.normal_quantile_line, train),
    }
    out.write(
        **dict(
            zip(
                table_builders,
                run_concurrently(out.spark, *table_builders.values()),
                strict=True,
            )
        )
    )


def evaluate_untuned(
    sets: Datasets, out: Output, lam: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Return every test row with the predictions of the four untuned models.

    Writes `item_effects` and `user_effects` with and without shrinkage, distinguished by the `lam`
    column, and appends each model's RMSE to `results`.
    """
    grid = fit_bias_grid(sets.train, [NO_SHRINKAGE, lam])
    models = [grid.model(grid_lam) for grid_lam in grid.lams]
    test_with_effects = grid.attach(sets.test, grid.lams)
    steps = build_untuned_steps(grid, lam)
    column_names = ("pred_mean", "pred_item", "pred_item_user", "pred_regularized")
    prediction_columns = [
        snap_to_zero(step.prediction).alias(name)
        for step, name in zip(steps, column_names, strict=True)
    ]
    out.write(
        item_effects=union_all(
            model.items.drop("total").withColumn("lam", lit(model.lam))
            for model in models
        ),
        user_effects=union_all(
            model.users.withColumn("lam", lit(model.lam)) for model in models
        ),
        predictions=test_with_effects.select(*RATING_COLUMNS, *prediction_columns),
    )
    stored_steps = [
        step.reading(name) for step, name in zip(steps, column_names, strict=True)
    ]
    out.table("results").append(score_steps(out.read("predictions"), stored_steps))
    return out.read("predictions")


def _write_curves(tuning: Tuning, out: Output) -> None:
    out.write(
        lam_curve=tuning.lam_curve.frame(out.spark),
        c_curve=tuning.c_curve.frame(out.spark),
    )


def _fit_grid(
    train: DataFrame, lams: Sequence[float], settings: StudySettings
) -> BiasGrid:
    return fit_bias_grid(train, lams, ItemTotals.of(train, scale=settings.scale))


def _fit_leaderboard_grid(train: DataFrame, settings: StudySettings) -> BiasGrid:
    return _fit_grid(
        train, [*settings.lam_grid, NO_SHRINKAGE, settings.untuned_lam], settings
    )


def _refit_on_dev(grid: BiasGrid, sets: Datasets, lam: float, c: float) -> BiasModel:
    """Refit on the full dev set, reusing the train item totals and adding the test and dropped rows."""
    return fit_bias_grid(
        sets.dev, [lam], grid.totals.plus(sets.test.unionByName(sets.dropped))
    ).model(lam, c)


def _model_store(out: Output) -> ModelStore:
    return ModelStore(out.spark, out.path("model"))


def tune_and_validate(
    sets: Datasets, out: Output, settings: StudySettings = DEFAULT_STUDY
) -> DataFrame:
    """Tune on the test set, refit on the full dev set, and return every validation row with its prediction.

    Writes `lam_curve`, `c_curve`, `model`, `predictions` and `validation_score`.
    """
    with sharing_hot_keys(sets.dev):
        grid = _fit_grid(sets.train, settings.lam_grid, settings)
        tuning = tune(grid, sets.test, settings.lam_grid, settings.c_grid)
        final_model = _refit_on_dev(grid, sets, tuning.lam, tuning.c)
        predictions_df = final_model.predict(sets.validation)
    run_concurrently(
        out.spark,
        partial(_model_store(out).save, final_model),
        partial(_write_curves, tuning, out),
    )
    param_columns = lit(final_model.lam).alias("lam"), lit(final_model.c).alias("c")
    out.write(
        predictions=predictions_df.select(*RATING_COLUMNS, *param_columns, "prediction")
    )
    out.write(validation_score=validation_score(final_model, out.read("predictions")))
    return out.read("predictions")


def _split_and_compare(
    ratings: DataFrame, out: Output, settings: StudySettings
) -> tuple[Tuning, BiasModel]:
    with sharing_hot_keys(ratings):
        sets = split_datasets(ratings, settings.validation_draw, settings.test_draw)
        grid = _fit_leaderboard_grid(sets.train, settings)
        test_df = sets.test.select(*USER_ITEM_KEY, "rating")
        test_surface = Surface.measure(grid, test_df, grid.lams, settings.c_grid)
        tuning = Tuning.along(test_surface, settings.lam_grid, settings.c_grid)
        final_model = _refit_on_dev(grid, sets, tuning.lam, tuning.c)
        out.write(
            leaderboard=leaderboard(
                test_surface, final_model, sets.validation, settings.untuned_lam
            )
        )
    return tuning, final_model


def compare_models(
    ratings: DataFrame, out: Output, settings: StudySettings = DEFAULT_STUDY
) -> DataFrame:
    """Split valid ratings and return the holdout RMSE of all eight modelling steps. Writes `leaderboard`."""
    with scratch_scope(out.spark):
        _split_and_compare(ratings, out, settings)
    return out.read("leaderboard").orderBy("step")


def study_table(
    table: DataFrame,
    out: Output,
    columns: RatingColumns = RatingColumns(),
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Run the study on a ratings table with custom column names and scale, and return the leaderboard.

    Writes `unusable_ratings`, `lam_curve`, `c_curve`, `leaderboard` and `model`, which stores the rating scale.
    """
    ratings = to_ratings_schema(table, columns)
    out.write(unusable_ratings=filter_invalid_ratings(ratings, settings.scale))
    with scratch_scope(out.spark):
        tuning, final_model = _split_and_compare(
            filter_valid_ratings(ratings, settings.scale), out, settings
        )
        run_concurrently(
            out.spark,
            partial(_model_store(out).save, final_model),
            partial(_write_curves, tuning, out),
        )
    return out.read("leaderboard").orderBy("step")


def _run_model_stages(
    sets: Datasets, out: Output, settings: StudySettings, progress: ProgressTracker
) -> None:
    # Fit lazily on first use, so the fit is skipped when every stage has already completed.
    get_grid = cache(partial(_fit_leaderboard_grid, sets.train, settings))

    def tune_hyperparameters() -> None:
        _write_curves(
            tune(get_grid(), sets.test, settings.lam_grid, settings.c_grid), out
        )

    def refit_model() -> None:
        lam, c = (
            find_best_point(
                dict(out.read(f"{name}_curve").select(name, "rmse").collect())
            )
            for name in ("lam", "c")
        )
        _model_store(out).save(_refit_on_dev(get_grid(), sets, lam, c))

    def score_models() -> None:
        final_model = _model_store(out).load()
        test_surface = Surface.measure(
            get_grid(),
            sets.test,
            [NO_SHRINKAGE, settings.untuned_lam, final_model.lam],
            [final_model.c],
        )
        out.write(
            leaderboard=leaderboard(
                test_surface, final_model, sets.validation, settings.untuned_lam
            )
        )

    with sharing_hot_keys(sets.dev):
        progress.run("tune", tune_hyperparameters)
        progress.run("refit", refit_model)
        progress.run("score", score_models)


def run_study(
    archive_folder: str, out: Output, settings: StudySettings = DEFAULT_STUDY
) -> DataFrame:
    """Run the full pipeline from a folder of zipped exports to a saved model, and return the leaderboard.

    Each stage reads the outputs of earlier stages from `out`. To resume an interrupted run, call this
    again with the same arguments; completed stages are skipped.
    """
    with scratch_scope(out.spark):
        progress = ProgressTracker(
            out,
            fingerprint=f"{fingerprint_folder(out.spark, archive_folder)} {settings}",
        )
        progress.run("ingest", ingest_archives, archive_folder, out)
    ratings = out.read("ratings")
    movies = out.read("catalogue")
    with scratch_scope(out.spark):
        progress.run("split", prepare_datasets, ratings, movies, out, settings)
    sets = read_datasets(out)
    with scratch_scope(out.spark):
        run_concurrently(
            out.spark,
            partial(progress.run, "profile", write_profile, sets.dev, movies, out),
            partial(
                progress.run,
                "diagnostics",
                write_diagnostics,
                sets.train,
                movies,
                out,
                settings,
            ),
            partial(_run_model_stages, sets, out, settings, progress),
        )
    return out.read("leaderboard").orderBy("step")
