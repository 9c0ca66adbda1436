"""Queries that validate, convert and merge incoming data."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.catalogue import enrich_with_catalogue
from halfstar.plans import ingest, maintain
from halfstar.queries.inputs import movies, create_scratch_output
from halfstar.sources import archives
from halfstar.sources.tables import read_table


def audit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloaded archives are corrupt, incomplete or duplicated, along with their line counts."""
    return archives.audit(read_table(spark, data_dir, "rating_archives"))


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace '::' with tabs in the rating lines, for tools that only support single-character delimiters."""
    return ingest.convert_to_tabs(
        read_table(spark, data_dir, "rating_lines"), create_scratch_output(spark)
    )


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted lines and the failures of each validation check per rating file."""
    return ingest.validate_rating_lines(
        read_table(spark, data_dir, "rating_lines"), create_scratch_output(spark)
    )


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new releases and corrections into the catalogue, and return each movie with the `action` taken."""
    out = create_scratch_output(spark)
    maintain.init_catalogue_table(movies(spark, data_dir), out)
    return maintain.upsert_catalogue(read_table(spark, data_dir, "movie_lines"), out)


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the history and return the latest rating per user and movie."""
    out = create_scratch_output(spark)
    maintain.init_ratings_table(read_table(spark, data_dir, "ratings"), out)
    return maintain.merge_feed(read_table(spark, data_dir, "rating_feed"), out).drop(
        "event_id"
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its movie's title and genres, which are null if the movie is not in the catalogue."""
    return enrich_with_catalogue(
        read_table(spark, data_dir, "ratings"), movies(spark, data_dir)
    )
