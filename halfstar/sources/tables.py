"""Schemas and readers for the rating service's tables, each stored as a `NAME.parquet` file or folder in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
LINE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "probe_ratings": RATING_SCHEMA,
    "movies": "item_id bigint, title string, genres string",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, content binary",
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, received_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_file_stream(
    spark: SparkSession, path: str, schema_of: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from `path`, using the schema of the table named by `schema_of`."""
    return (
        spark.readStream.schema(SCHEMAS[schema_of])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream."""
    # The file stream source accepts a single file only through a glob pattern, hence the braces.
    return read_file_stream(spark, table_path(data_dir, f"{{{name}}}"), schema_of=name)
