"""Queries that run a streaming job over all available input and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries.inputs import movies, publish_default_model, create_scratch_output
from halfstar.sources.tables import read_table_stream
from halfstar.streaming import feed, ingest, outcomes, serving, training

TEN_POINT_SCALE = (1.0, 10.0)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "rating_feed")


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming rating lines and enrich the valid ones with movie metadata."""
    lines_df = read_table_stream(spark, data_dir, "rating_lines")
    return ingest.ingest_line_stream(
        lines_df, movies(spark, data_dir), create_scratch_output(spark)
    ).finish()


def stream_files_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cross-validated bias model on the latest streamed rating per user-item pair, on a 1-10 scale."""
    lines_df = read_table_stream(spark, data_dir, "rating_lines")
    return training.train_on_line_stream(
        lines_df, create_scratch_output(spark), TEN_POINT_SCALE
    )


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events and compute each event's arrival delay."""
    return feed.log_events(
        _read_feed_stream(spark, data_dir), create_scratch_output(spark)
    ).finish()


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating in the feed for each user-item pair."""
    return feed.track_latest_ratings(
        _read_feed_stream(spark, data_dir), create_scratch_output(spark)
    ).finish()


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by day: event count, zero and missing ratings, distinct users and movies, mean rating."""
    return feed.track_daily_profile(
        _read_feed_stream(spark, data_dir), create_scratch_output(spark)
    ).finish()


def stream_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regularized item effects from the feed alone, to reflect current viewer preferences."""
    return feed.track_item_effects(
        _read_feed_stream(spark, data_dir), create_scratch_output(spark)
    ).finish()


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a saved model's effects for the users in the feed, keeping its item effects fixed."""
    store = publish_default_model(spark, data_dir)
    return serving.adapt_user_effects(
        store, _read_feed_stream(spark, data_dir), create_scratch_output(spark)
    ).finish()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request with a saved model."""
    requests_df = read_table_stream(spark, data_dir, "score_requests")
    return serving.answer_requests(
        publish_default_model(spark, data_dir),
        requests_df,
        create_scratch_output(spark),
    ).finish()


def stream_rolling_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saved model's RMSE and coverage on the feed over sliding seven-day windows."""
    return serving.watch_error(
        publish_default_model(spark, data_dir),
        _read_feed_stream(spark, data_dir),
        create_scratch_output(spark),
    ).finish()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the ratings for the same user-item pair in the following seven days."""
    requests_df = read_table_stream(spark, data_dir, "score_requests")
    return outcomes.track_outcomes(
        requests_df, _read_feed_stream(spark, data_dir), create_scratch_output(spark)
    ).finish()
