"""Jobs that split a rating history into datasets and store them."""

from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from halfstar.functions.ratings import USER_ITEM_KEY, RATING_COLUMNS
from halfstar.operators.catalogue import build_catalogue_lookup, enrich_with_catalogue
from halfstar.operators.frames import (
    checksums,
    union_labelled,
    filter_invalid_ratings,
    filter_valid_ratings,
)
from halfstar.operators.joins import join_lookups, sharing_hot_keys
from halfstar.operators.overlap import flag_unseen_ids
from halfstar.operators.splits import Datasets, split_datasets
from halfstar.session import run_concurrently
from halfstar.settings import DEFAULT_STUDY, StudySettings
from halfstar.sources.outputs import Output

ROLES = ("validation", "train", "test", "dropped")

_SPLIT_COMPONENTS = {
    "source": ("dev", "validation"),
    "dev": ("train", "test", "dropped"),
}
_TRAIN_SET_BY_HOLDOUT = {"validation": "dev", "test": "train"}


class SplitValidationError(RuntimeError):
    """Raised when the splits do not reconcile with their source, or a holdout contains cold-start ids."""


def _count_unseen(sets: Datasets, key: str) -> int:
    split_names = [*_TRAIN_SET_BY_HOLDOUT, *_TRAIN_SET_BY_HOLDOUT.values()]
    ids_df = union_labelled(
        "part", {name: getattr(sets, name).select(key) for name in split_names}
    )
    unseen_expr = " OR ".join(
        f"bool_or(part = '{holdout}') AND NOT bool_or(part = '{train}')"
        for holdout, train in _TRAIN_SET_BY_HOLDOUT.items()
    )
    return (
        ids_df.groupBy(key)
        .agg(expr(unseen_expr).alias("unseen"))
        .where("unseen")
        .count()
    )


def verify_datasets(source: DataFrame, sets: Datasets) -> None:
    """Raise `SplitValidationError` if a row was lost, duplicated or modified, or a holdout has an unseen id."""
    tables = {
        name: df.select(*RATING_COLUMNS)
        for name, df in {"source": source, **vars(sets)}.items()
    }
    table_checksums, *unseen_counts = run_concurrently(
        source.sparkSession,
        partial(checksums, tables),
        *(partial(_count_unseen, sets, key) for key in USER_ITEM_KEY),
    )
    for parent, splits in _SPLIT_COMPONENTS.items():
        if table_checksums[parent] != [
            sum(values)
            for values in zip(
                *(table_checksums[split] for split in splits), strict=True
            )
        ]:
            raise SplitValidationError(
                f"{' + '.join(splits)} are not the rows of {parent}"
            )
    for key, count in zip(USER_ITEM_KEY, unseen_counts, strict=True):
        if count:
            raise SplitValidationError(
                f"{count} values of {key} are in a holdout but not in its training set"
            )


def read_datasets(out: Output) -> Datasets:
    """Read the splits written by `prepare_datasets`."""
    return Datasets(**{field.name: out.read(field.name) for field in fields(Datasets)})


def prepare_datasets(
    ratings: DataFrame,
    movies: DataFrame,
    out: Output,
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Split a rating history and return every valid row with its title, genres and `role`.

    Writes `dev`, `validation`, `train`, `test`, `dropped` and `unusable_ratings`, then verifies
    the stored splits.
    """
    valid_df = filter_valid_ratings(ratings, settings.scale).select(*RATING_COLUMNS)
    catalogue_lookup = build_catalogue_lookup(movies)
    with sharing_hot_keys(valid_df):
        sets = split_datasets(valid_df, settings.validation_draw, settings.test_draw)
        enriched_sets = {
            name: join_lookups(df, catalogue_lookup) for name, df in vars(sets).items()
        }
    out.write(
        unusable_ratings=filter_invalid_ratings(ratings, settings.scale),
        **enriched_sets,
    )
    stored_sets = read_datasets(out)
    verify_datasets(valid_df, stored_sets)
    return union_labelled("role", {role: getattr(stored_sets, role) for role in ROLES})


def move_unseen_to_train(
    train: DataFrame, holdout: DataFrame, movies: DataFrame, out: Output
) -> DataFrame:
    """Move valid holdout rows with an unseen user or item to the training set, and return the moved rows.

    Writes them as `returned`, with title, genres and `reason`, and the extended training set as `training`.
    """
    train, holdout = (
        filter_valid_ratings(df).select(*RATING_COLUMNS) for df in (train, holdout)
    )
    unseen_df = enrich_with_catalogue(
        flag_unseen_ids(holdout, train).where(col("reason").isNotNull()), movies
    )
    out.write(returned=unseen_df.select(*RATING_COLUMNS, "title", "genres", "reason"))
    out.write(training=train.unionByName(out.read("returned").select(*RATING_COLUMNS)))
    return out.read("returned")
