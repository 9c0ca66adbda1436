"""Input tables and scratch output locations shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.store import ModelStore
from halfstar.operators.frames import filter_valid_ratings
from halfstar.plans.publish import publish_model
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import scratch_path
from halfstar.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the rating history."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the probe set, which was collected separately for model evaluation."""
    return filter_valid_ratings(read_table(spark, data_dir, "probe_ratings"))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue."""
    return read_table(spark, data_dir, "movies")


def create_scratch_output(spark: SparkSession) -> Output:
    """Create an empty output folder in scratch space."""
    return Output(spark, scratch_path(spark, "output"))


def create_scratch_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store in scratch space."""
    return ModelStore(spark, scratch_path(spark, "model"))


def publish_default_model(spark: SparkSession, data_dir: str) -> ModelStore:
    """Fit the default bias model on the full history, publish it to a scratch store and return the store."""
    store = create_scratch_store(spark)
    publish_model(read_table(spark, data_dir, "ratings"), store)
    return store
