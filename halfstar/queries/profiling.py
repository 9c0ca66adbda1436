"""Data profiling and exploratory queries on the rating history."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import diagnostics
from halfstar.operators import profile, sampling, sketches
from halfstar.operators.catalogue import with_titles
from halfstar.operators.dense_core import filter_k_core
from halfstar.queries.inputs import history, movies
from halfstar.sources.tables import read_table, table_path


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw ratings: shape, zero and missing ratings, and exact distinct movie and user counts."""
    return profile.summarize_ratings(
        spark.read.parquet(table_path(data_dir, "ratings"))
    )


def audit_rating_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality check in the raw ratings."""
    return profile.check_integrity(
        read_table(spark, data_dir, "ratings"), movies(spark, data_dir)
    )


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie with its title and rating count."""
    return with_titles(
        profile.count_per_item(read_table(spark, data_dir, "ratings")),
        movies(spark, data_dir),
    )


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and title of each rated movie."""
    return item_counts(spark, data_dir).drop("n")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rating value and rank the values by descending frequency."""
    return profile.rating_frequencies(read_table(spark, data_dir, "ratings"))


def top_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent rating values."""
    return profile.get_most_common_ratings(read_table(spark, data_dir, "ratings"))


def filter_large_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings of movies with more than 2000 ratings."""
    return profile.filter_popular_items(read_table(spark, data_dir, "ratings"))


def top_items_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated movies among those with more than 2000 ratings."""
    return profile.get_most_rated_items(
        read_table(spark, data_dir, "ratings"), movies(spark, data_dir)
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of exactly 1000 valid ratings."""
    return sampling.sample_rows(history(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot points for a sample of 1000 ratings, to assess normality."""
    return diagnostics.normal_quantile_points(history(spark, data_dir))


def qq_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal reference line for `qq_points` through the first and third rating quartiles."""
    return diagnostics.normal_quantile_line(history(spark, data_dir))


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating variance explained individually by movie, user, genres, release year and rating year."""
    return diagnostics.explained_variance(
        history(spark, data_dir), movies(spark, data_dir)
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to the k-core in which each user has at least 20 movies and each movie at least 20 users."""
    return filter_k_core(history(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-item pairs, per year and overall."""
    return sketches.estimate_distinct_keys(read_table(spark, data_dir, "ratings"))


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with roughly 0.5% or more of all ratings, along with their estimated counts."""
    return sketches.estimate_popular_items(read_table(spark, data_dir, "ratings"))
