"""Small DataFrame transformations shared by reports and jobs."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import IntegralType

from halfstar.functions.ratings import is_valid_rating, invalid_rating_reason
from halfstar.settings import RATING_SCALE, RatingColumns, RatingScale


def to_ratings_schema(
    df: DataFrame, columns: RatingColumns, *extra_columns: str
) -> DataFrame:
    """Rename and cast input columns to the schema all jobs expect. `extra_columns` pass through unchanged."""
    for name in (columns.user_id, columns.item_id):
        if not isinstance(df.select(name).schema[0].dataType, IntegralType):
            raise TypeError(f"the ids in {name} must be whole numbers")
    return df.select(
        col(columns.user_id).cast("bigint").alias("user_id"),
        col(columns.item_id).cast("bigint").alias("item_id"),
        col(columns.rating).try_cast("double").alias("rating"),
        (col(columns.ts) if columns.ts else lit(None)).try_cast("bigint").alias("ts"),
        *extra_columns,
    )


def filter_valid_ratings(
    ratings: DataFrame, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Return the rows that have a user, an item and a rating on the scale. Duplicates are kept."""
    return ratings.where(is_valid_rating(scale))


def filter_invalid_ratings(
    ratings: DataFrame, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Return the rows that `filter_valid_ratings` rejects, with a `reason` column."""
    return ratings.where(~is_valid_rating(scale)).withColumn(
        "reason", invalid_rating_reason(scale)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name. Duplicates are kept."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, appending `label_column` with the name of each row's source."""
    return union_all(df.withColumn(label_column, lit(name)) for name, df in dfs.items())


def checksums(tables: Mapping[str, DataFrame]) -> dict[str, list[int]]:
    """Return each table's row count and row hash sums, which are order-independent and additive across partitions."""
    hashes = {
        name: df.select(F.hash(*df.columns).alias("hash"))
        for name, df in tables.items()
    }
    # Sum the high and low 16 bits separately: summing full hashes over a few billion copies of a row would overflow.
    aggregates = (
        count("*"),
        expr("sum(shiftright(hash, 16))"),
        expr("sum(hash & 65535)"),
    )
    checksum_rows = (
        union_labelled("name", hashes).groupBy("name").agg(*aggregates).collect()
    )
    return {name: [0] * len(aggregates) for name in tables} | {
        name: values for name, *values in checksum_rows
    }
