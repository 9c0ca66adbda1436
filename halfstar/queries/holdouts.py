"""Queries that create holdout splits and check them for cold-start IDs and data leakage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.operators import overlap, splits
from halfstar.operators.frames import union_all, union_labelled
from halfstar.plans import prepare
from halfstar.queries.inputs import history, movies, probe, create_scratch_output
from halfstar.settings import TEST_HOLDOUT, VALIDATION_HOLDOUT
from halfstar.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating with its stratum (`band`) and a flag for the exact 10% stratified holdout."""
    return splits.flag_holdouts(history(spark, data_dir), is_holdout=VALIDATION_HOLDOUT)


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about 10% of each stratum as holdout. Cheaper than `stratified_split`."""
    return splits.flag_approximate_holdout(history(spark, data_dir))


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid rating as dev or validation. Holdout rows with an unseen ID are moved back to dev."""
    holdout = splits.split_holdout(history(spark, data_dir), VALIDATION_HOLDOUT)
    subsets = [
        (holdout.undrawn, "dev", False),
        (holdout.cold, "dev", True),
        (holdout.known, "validation", False),
    ]
    return union_all(
        df.withColumns({"role": lit(role), "was_returned": lit(was_returned)})
        for df, role, was_returned in subsets
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label valid ratings as train or test. Holdout rows with an unseen ID are dropped."""
    holdout = splits.split_holdout(history(spark, data_dir), TEST_HOLDOUT)
    return union_labelled("role", {"train": holdout.undrawn, "test": holdout.known})


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid rating with movie metadata and label it as validation, train, test or dropped."""
    ratings_df = read_table(spark, data_dir, "ratings")
    return prepare.prepare_datasets(
        ratings_df, movies(spark, data_dir), create_scratch_output(spark)
    )


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user and movie both appear in the rating history."""
    return overlap.filter_known_ids(probe(spark, data_dir), history(spark, data_dir))


def anti_join_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings moved to the training set for an unseen user or movie, with the reason."""
    train_df = history(spark, data_dir)
    holdout_df = probe(spark, data_dir)
    return prepare.move_unseen_to_train(
        train_df, holdout_df, movies(spark, data_dir), create_scratch_output(spark)
    )


def union_returned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: the valid history plus the probe ratings from `anti_join_removed`."""
    output = create_scratch_output(spark)
    prepare.move_unseen_to_train(
        history(spark, data_dir),
        probe(spark, data_dir),
        movies(spark, data_dir),
        output,
    )
    return output.read("training")


def audit_holdout_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-item pairs in both the history and the probe set, which make the holdout RMSE optimistic."""
    return overlap.find_overlapping_pairs(
        history(spark, data_dir), probe(spark, data_dir)
    )
