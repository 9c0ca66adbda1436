"""Command-line interface with one subcommand per job.

Each subcommand is a function below. Required parameters become positional arguments, those with a default become
options, and type annotations determine how values are resolved. A table is a Parquet path or a job's output table.
A parameter whose type is in `OPTION_GROUPS` expands to all the parameters of that group.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import Annotated, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.factors import DEFAULT_FACTORS, FactorModel, FactorSettings
from halfstar.models.genres import predict_unrated
from halfstar.models.recommend import recommend_by_bias, recommend_by_taste
from halfstar.models.store import Kind, ModelStore
from halfstar.operators.frames import filter_valid_ratings
from halfstar.plans import ingest, maintain, prepare, promote, publish, search, study
from halfstar.queries import discover_analyses
from halfstar.session import build_session
from halfstar.settings import (
    DEFAULT_STUDY,
    DEFAULT_INTERACTION_WEIGHT,
    RATING_SCALE,
    DEFAULT_SHRINKAGE,
    SHRINKAGE_GRID,
    TOP_K,
    Draw,
    RatingColumns,
    RatingScale,
    StudySettings,
)
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_file_stream
from halfstar.streaming import feed as feed_streams
from halfstar.streaming import ingest as ingest_streams
from halfstar.streaming import outcomes, serving, training
from halfstar.streaming.files import SWEEP_SECONDS
from halfstar.streaming.runner import RunningJob
from halfstar.streaming.tables import StreamTable

# Streaming file sources: directories of Parquet files with the schema of the named table.
RatingFeedInput = Annotated[DataFrame, "rating_feed"]
ScoreRequestsInput = Annotated[DataFrame, "score_requests"]
RatingLinesInput = Annotated[DataFrame, "rating_lines"]

ParamGrid = tuple[float, ...]

COMMANDS: dict[str, Callable[..., DataFrame | RunningJob]] = {}


def parse_scale(text: str) -> RatingScale:
    """Parse a rating scale in LOW:HIGH format."""
    low, high = map(float, text.split(":"))
    return low, high


def parse_grid(text: str) -> ParamGrid:
    """Parse comma-separated values or FIRST:LAST:STEP. Exact fractions avoid accumulating floating-point error."""
    if ":" not in text:
        return tuple(map(float, text.split(",")))
    first, last, step = map(Fraction, text.split(":"))
    if step <= 0:
        raise ValueError("the step must be positive")
    return tuple(float(first + i * step) for i in range((last - first) // step + 1))


def study_options(
    validation_share: Fraction = DEFAULT_STUDY.validation_draw.share,
    validation_seed: int = DEFAULT_STUDY.validation_draw.seed,
    test_share: Fraction = DEFAULT_STUDY.test_draw.share,
    test_seed: int = DEFAULT_STUDY.test_draw.seed,
    untuned_lam: float = DEFAULT_STUDY.untuned_lam,
    lam_grid: ParamGrid = DEFAULT_STUDY.lam_grid,
    c_grid: ParamGrid = DEFAULT_STUDY.c_grid,
    scale: RatingScale = DEFAULT_STUDY.scale,
) -> StudySettings:
    """Build `StudySettings` from individual command-line options."""
    holdout_specs = Draw(validation_share, validation_seed), Draw(test_share, test_seed)
    return StudySettings(*holdout_specs, untuned_lam, lam_grid, c_grid, scale)


PARSERS = {RatingScale: parse_scale, ParamGrid: parse_grid}
METAVARS = {
    RatingScale: "LOW:HIGH",
    ParamGrid: "A,B,...|FIRST:LAST:STEP",
    Fraction: "1/N",
}
OPTION_GROUPS = {StudySettings: study_options, RatingColumns: RatingColumns}


def command(function: Callable) -> Callable:
    """Register a function as a subcommand, replacing underscores in its name with dashes."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def run_study(
    archive_folder: str, output: Output, settings: StudySettings
) -> DataFrame:
    """Build a saved model and its leaderboard from a folder of zipped exports; rerun to resume."""
    return study.run_study(archive_folder, output, settings)


@command
def study_table(
    table: DataFrame, output: Output, columns: RatingColumns, settings: StudySettings
) -> DataFrame:
    """Split any ratings table, tune and save a model, and return the leaderboard."""
    return study.study_table(table, output, columns, settings)


@command
def ingest_archives(archive_folder: str, output: Output) -> DataFrame:
    """Load a folder of zipped exports into a catalogue and a table of enriched ratings."""
    return ingest.ingest_archives(archive_folder, output)


@command
def extract_archives(archive_folder: str, output: Output) -> DataFrame:
    """Extract the rating and catalogue files from a folder of zip archives as numbered lines."""
    return ingest.extract_members(archive_folder, output)


@command
def load_ratings(text_folder: str, output: Output) -> DataFrame:
    """Load '::'-delimited rating files into a typed table, without validating the values."""
    return ingest.load_rating_files(text_folder, output)


@command
def load_catalogue(text_folder: str, output: Output) -> DataFrame:
    """Load '::'-delimited catalogue files into a table of id, title and genres."""
    return ingest.load_catalogue_files(text_folder, output)


@command
def validate_files(
    text_folder: str, output: Output, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Validate '::'-delimited rating files, splitting them into typed rows and rejected lines."""
    return ingest.validate_rating_lines(
        ingest.load_text_lines(text_folder, output), output, scale
    )


@command
def convert_files(text_folder: str, output: Output) -> DataFrame:
    """Convert '::'-delimited files to tab-separated text."""
    return ingest.convert_to_tabs(ingest.load_text_lines(text_folder, output), output)


@command
def upsert_catalogue(movies: DataFrame, lines: DataFrame, output: Output) -> DataFrame:
    """Upsert catalogue lines into the stored catalogue, which is initialized from MOVIES on the first run."""
    if not output.table("movies").count():
        maintain.init_catalogue_table(movies, output)
    return maintain.upsert_catalogue(lines, output).groupBy("action").count()


@command
def merge_feed(
    history: DataFrame,
    events: DataFrame,
    output: Output,
    scale: RatingScale = RATING_SCALE,
) -> DataFrame:
    """Merge events into the stored ratings, which are initialized from HISTORY on the first run."""
    if not output.table("ratings").count():
        maintain.init_ratings_table(history, output, scale)
    return maintain.merge_feed(events, output, scale).groupBy("action").count()


@command
def prepare_datasets(
    ratings: DataFrame, movies: DataFrame, output: Output, settings: StudySettings
) -> DataFrame:
    """Split ratings into verified dev, validation, train and test tables."""
    return (
        prepare.prepare_datasets(ratings, movies, output, settings)
        .groupBy("role")
        .count()
    )


@command
def search_grid(
    train: DataFrame, test: DataFrame, output: Output, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Run a grid search over shrinkage and interaction weight; rerun to resume."""
    return search.search_joint_grid(train, test, output, scale=scale).orderBy("rmse")


@command
def search_factors(
    train: DataFrame, test: DataFrame, output: Output, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Tune a factor model's rank and penalty, then refit and save the best model."""
    return search.search_factor_models(train, test, output, scale=scale).orderBy("rmse")


@command
def publish_model(
    ratings: DataFrame,
    model: ModelStore,
    lam: float = DEFAULT_SHRINKAGE,
    c: float = DEFAULT_INTERACTION_WEIGHT,
    scale: RatingScale = RATING_SCALE,
) -> DataFrame:
    """Fit a bias model and save it as the next version in the folder MODEL."""
    return publish.publish_model(ratings, model, lam, c, scale).effects()


@command
def publish_joint_model(
    ratings: DataFrame,
    model: ModelStore,
    lam: float = DEFAULT_SHRINKAGE,
    scale: RatingScale = RATING_SCALE,
) -> DataFrame:
    """Like publish-model, but fit movie and user effects jointly until they converge."""
    return publish.publish_joint_model(ratings, model, lam, scale).effects()


@command
def publish_factor_model(
    ratings: DataFrame,
    model: ModelStore,
    rank: int = DEFAULT_FACTORS.rank,
    penalty: float = DEFAULT_FACTORS.penalty,
    scale: RatingScale = RATING_SCALE,
) -> DataFrame:
    """Like publish-model, but also learn latent tastes."""
    return publish.publish_factor_model(
        ratings, model, settings=FactorSettings(rank, penalty), scale=scale
    ).items()


@command
def refresh_model(
    model: ModelStore, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Update a model trained on HISTORY with EVENTS and save it as a new version."""
    return publish.refresh_model(model, history, events)


@command
def refresh_tastes(
    model: ModelStore, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Update a factor model trained on HISTORY by refitting the users in EVENTS, and save it as a new version."""
    return publish.refresh_tastes(model, history, events).users()


@command
def retrain(
    model: ModelStore,
    history: DataFrame,
    events: DataFrame,
    days: int = promote.TRIAL_DAYS,
) -> DataFrame:
    """Retrain on HISTORY and EVENTS, and promote the new model if it performs better on the most recent days."""
    return promote.retrain_and_promote(model, history, events, days)


@command
def score(model: ModelStore, requests: DataFrame, output: Output) -> DataFrame:
    """Predict a rating for every request using a saved model."""
    return publish.score_requests(model, requests, output)


@command
def recommend(
    model: ModelStore, ratings: DataFrame, output: Output, top: int = TOP_K
) -> DataFrame:
    """Recommend the top movies for each user in a saved model, excluding those they have rated in RATINGS."""
    if model.get().notes["kind"] == Kind.FACTORS:
        output.write(
            recommendations=recommend_by_taste(
                FactorModel.load(model), filter_valid_ratings(ratings), top
            )
        )
    else:
        output.write(
            recommendations=recommend_by_bias(
                model.load(), filter_valid_ratings(ratings), top
            )
        )
    return output.read("recommendations")


@command
def score_unrated(
    ratings: DataFrame,
    movies: DataFrame,
    output: Output,
    scale: RatingScale = RATING_SCALE,
) -> DataFrame:
    """Predict a rating for every unrated movie from its genres."""
    output.write(
        expected_ratings=predict_unrated(
            filter_valid_ratings(ratings, scale), movies, scale
        )
    )
    return output.read("expected_ratings")


@command
def analyse(name: str, data_dir: str, output: Output) -> DataFrame:
    """Run one of the built-in analyses in halfstar.queries and write the result under its name."""
    analyses = discover_analyses()
    if name not in analyses:
        raise SystemExit(
            f"unknown analysis {name!r}; choose from: {', '.join(sorted(analyses))}"
        )
    output.write(**{name: analyses[name](output.spark, data_dir)})
    return output.read(name)


@command
def show(table: DataFrame) -> DataFrame:
    """Print the first rows of the current table, text output or model written by a batch or streaming job."""
    return table


@command
def stream_archives(
    archive_folder: str,
    output: Output,
    interval: str = "",
    sweep_seconds: int = SWEEP_SECONDS,
) -> RunningJob:
    """Ingest zipped exports as they land in a folder."""
    return ingest_streams.ingest_archive_stream(
        archive_folder, output, interval, sweep_seconds
    )


@command
def stream_lines(
    lines: RatingLinesInput,
    movies: DataFrame,
    output: Output,
    interval: str = "",
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Parse, validate and enrich rating lines as they arrive."""
    return ingest_streams.ingest_line_stream(lines, movies, output, interval, scale)


@command
def train_on_files(
    text_folder: str,
    output: Output,
    scale: RatingScale = RATING_SCALE,
    lam_grid: ParamGrid = SHRINKAGE_GRID,
) -> DataFrame:
    """Read the '::'-delimited rating files added since the last run, then tune and save a model."""
    return training.train_on_file_stream(text_folder, output, scale, lam_grid)


@command
def train_on_lines(
    lines: RatingLinesInput,
    output: Output,
    scale: RatingScale = RATING_SCALE,
    lam_grid: ParamGrid = SHRINKAGE_GRID,
) -> DataFrame:
    """Like train-on-files, but for Parquet files of numbered lines."""
    return training.train_on_line_stream(lines, output, scale, lam_grid)


@command
def stream_event_log(
    feed: RatingFeedInput, output: Output, interval: str = ""
) -> RunningJob:
    """Log every event in the feed exactly once."""
    return feed_streams.log_events(feed, output, interval)


@command
def stream_latest_ratings(
    feed: RatingFeedInput,
    output: Output,
    interval: str = "",
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Maintain the latest rating for each user and movie."""
    return feed_streams.track_latest_ratings(feed, output, interval, scale)


@command
def stream_daily_profile(
    feed: RatingFeedInput,
    output: Output,
    interval: str = "",
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Maintain a daily data profile of the feed."""
    return feed_streams.track_daily_profile(feed, output, interval, scale)


@command
def stream_item_effects(
    feed: RatingFeedInput,
    output: Output,
    interval: str = "",
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Incrementally update movie effects using only the feed."""
    return feed_streams.track_item_effects(feed, output, interval, scale=scale)


@command
def stream_user_effects(
    model: ModelStore, feed: RatingFeedInput, output: Output, interval: str = ""
) -> RunningJob:
    """Update a saved model's user effects as ratings arrive."""
    return serving.adapt_user_effects(model, feed, output, interval)


@command
def stream_scores(
    model: ModelStore, requests: ScoreRequestsInput, output: Output, interval: str = ""
) -> RunningJob:
    """Score a stream of prediction requests using a saved model."""
    return serving.answer_requests(model, requests, output, interval)


@command
def stream_error(
    model: ModelStore, feed: RatingFeedInput, output: Output, interval: str = ""
) -> RunningJob:
    """Monitor a saved model's error and coverage over sliding one-week windows."""
    return serving.watch_error(model, feed, output, interval)


@command
def stream_outcomes(
    requests: ScoreRequestsInput,
    feed: RatingFeedInput,
    output: Output,
    interval: str = "",
) -> RunningJob:
    """Join requests to the ratings that follow them within a week."""
    return outcomes.track_outcomes(requests, feed, output, interval)


def _iter_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield a function's parameters, recursively expanding option groups."""
    for parameter in inspect.signature(function).parameters.values():
        group = OPTION_GROUPS.get(parameter.annotation)
        yield from _iter_parameters(group) if group else [parameter]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analysis and prediction on Spark."
    )
    parser.add_argument(
        "--master",
        help="where to run, such as local[8]; by default spark-submit decides",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in _iter_parameters(function):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=PARSERS.get(parameter.annotation, parameter.annotation),
                    metavar=METAVARS.get(parameter.annotation),
                    default=parameter.default,
                    help="default: %(default)r",
                )
    return parser


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows at `path`, detecting the output type from its metadata."""
    folder, _, name = path.rstrip("/").rpartition("/")
    out = Output(spark, folder if "/" in path.rstrip("/") else ".")
    match out.table(name).latest_notes():
        case {"kind": _}:
            return ModelStore(spark, path).load().effects()
        case {"format": "text"}:
            return spark.read.text(out.text(name).folder())
        case {"keys": _}:
            return StreamTable.open(out, name).read()
        case {"schema": _}:
            return out.read(name)
        case _:
            return spark.read.parquet(path)


def _resolve_argument(spark: SparkSession, annotation: object, value: str) -> object:
    if annotation in (Output, ModelStore):
        return annotation(spark, value)
    if get_origin(annotation) is Annotated:
        return read_file_stream(spark, value, schema_of=get_args(annotation)[1])
    if annotation is DataFrame:
        return _read_table(spark, value)
    return value


def _call_with_arguments(
    spark: SparkSession, function: Callable, args: argparse.Namespace
) -> object:
    def resolve_parameter(parameter: inspect.Parameter) -> object:
        if parameter.annotation in OPTION_GROUPS:
            return _call_with_arguments(
                spark, OPTION_GROUPS[parameter.annotation], args
            )
        return _resolve_argument(
            spark, parameter.annotation, getattr(args, parameter.name)
        )

    return function(
        *map(resolve_parameter, inspect.signature(function).parameters.values())
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = _call_with_arguments(spark, COMMANDS[args.command], args)
    (result.finish() if isinstance(result, RunningJob) else result).show(truncate=60)
