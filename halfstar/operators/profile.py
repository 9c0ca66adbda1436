"""Exact data profiling for a ratings table. Invalid rows are counted, not removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    translate,
    when,
    zeroifnull,
)

from halfstar.functions.ratings import (
    USER_ITEM_KEY,
    RATING_COLUMNS,
    has_ids,
    is_rating_missing,
    is_on_scale,
)
from halfstar.functions.text import format_report_line
from halfstar.operators.catalogue import top_items_with_titles
from halfstar.operators.frames import union_all
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.operators.ordering import take_top_k, with_global_rank
from halfstar.session import create_local_dataframe
from halfstar.settings import MIN_RATINGS, POPULARITY_THRESHOLD, TOP_K
from halfstar.sources.scratch import stage

REPORT_SCHEMA = (
    "section string, place int, label string, item_id bigint, rating double, n bigint"
)


def _count_distinct_with_null(column: str) -> Column:
    """Count distinct values, treating null as a value."""
    return count_distinct(column) + (count(column) < count("*")).cast("bigint")


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with the table's shape and its counts of zero ratings, missing ratings, items and users."""
    return ratings.agg(
        count("*").alias("n_rows"),
        lit(len(ratings.columns)).alias("n_columns"),
        lit(",".join(ratings.columns)).alias("column_names"),
        count_if(col("rating") == 0).alias("n_zero"),
        count_if(is_rating_missing()).alias("n_missing"),
        _count_distinct_with_null("item_id").alias("n_items"),
        _count_distinct_with_null("user_id").alias("n_users"),
    )


def count_per_item(ratings: DataFrame) -> DataFrame:
    """Return the row count for each non-null item id as `(item_id, n)`."""
    return (
        ratings.where(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(count("*").alias("n"))
    )


def _popular_items(ratings: DataFrame, above: int) -> DataFrame:
    return count_per_item(ratings).where(col("n") > above)


def filter_popular_items(
    ratings: DataFrame, above: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Keep the ratings of items with strictly more than `above` rows.

    Uses an aggregation because a window count would buffer all of an item's rows in one task.
    """
    popular_ids = stage(_popular_items(ratings, above).select("item_id"))
    return join_lookups(ratings, Keyed(popular_ids, "item_id"), how="left_semi")


def get_most_rated_items(
    ratings: DataFrame,
    movies: DataFrame,
    above: int = POPULARITY_THRESHOLD,
    k: int = TOP_K,
) -> DataFrame:
    """Return the `k` most rated items among those with strictly more than `above` rows."""
    return top_items_with_titles(_popular_items(ratings, above), movies, k, col("n"))


def _count_per_rating(ratings: DataFrame) -> DataFrame:
    return (
        ratings.where(~is_rating_missing()).groupBy("rating").agg(count("*").alias("n"))
    )


def rating_frequencies(ratings: DataFrame) -> DataFrame:
    """Return `(place, rating, n)` for each rating value, ranked by descending frequency."""
    ranked = with_global_rank(_count_per_rating(ratings), desc("n"), "rating")
    return ranked.withColumn("place", col("place").cast("int"))


def get_most_common_ratings(ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` rows of `rating_frequencies` without ranking the rest."""
    return take_top_k(_count_per_rating(ratings), k, desc("n"), "rating")


def report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Report the size, most rated items and most common ratings of the enriched ratings, in `REPORT_SCHEMA`.

    Only the top items need a title, so the two tables are never joined in full.
    """
    size_metrics = {
        "rows": col("n_rows"),
        "columns": lit(len(get_enriched_columns(ratings, movies))).cast("bigint"),
        "zero_ratings": col("n_zero"),
        "missing_ratings": col("n_missing"),
        "items": col("n_items"),
        "users": col("n_users"),
    }
    metric_structs = [
        struct(lit(position).alias("place"), lit(label).alias("label"), n.alias("n"))
        for position, (label, n) in enumerate(size_metrics.items(), start=1)
    ]
    sections = {
        "size": summarize_ratings(ratings).select(inline(array(*metric_structs))),
        "top_items": get_most_rated_items(ratings, movies).withColumnRenamed(
            "title", "label"
        ),
        "top_ratings": get_most_common_ratings(ratings),
    }
    report_df = create_local_dataframe(ratings.sparkSession, [], REPORT_SCHEMA)
    for name, section in sections.items():
        report_df = report_df.unionByName(
            section.withColumn("section", lit(name)), allowMissingColumns=True
        )
    return report_df


def get_enriched_columns(ratings: DataFrame, movies: DataFrame) -> list[str]:
    """Return the column names of the ratings after joining the catalogue."""
    return list(dict.fromkeys([*ratings.columns, *movies.columns]))


def format_report_lines(report_df: DataFrame, column_names: list[str]) -> DataFrame:
    """Format a `report` (a few dozen rows) as labelled text lines, sorted by section and position."""
    label = concat_ws(
        " ",
        "section",
        col("item_id").cast("string"),
        "label",
        col("rating").cast("string"),
    )
    single_line_label = translate(label, "\r\n", "  ")
    lines = report_df.select(
        "section",
        "place",
        format_report_line(single_line_label, col("n")).alias("line"),
    )
    columns_df = create_local_dataframe(
        report_df.sparkSession, enumerate(column_names), "place int, name string"
    )
    header = columns_df.select(
        lit("column"), "place", format_report_line(lit("column"), col("name"))
    )
    return lines.union(header).orderBy("section", "place").select("line")


def check_integrity(
    ratings: DataFrame, movies: DataFrame, min_items: int = MIN_RATINGS
) -> DataFrame:
    """Run nine data quality checks of the study's assumptions and return violation counts as `(finding, n)`."""
    rating = col("rating")
    row_checks = ratings.agg(
        count_if(~has_ids()).alias("null_id"),
        count_if(is_rating_missing()).alias("missing_rating"),
        count_if(~is_rating_missing() & ~is_on_scale()).alias("off_scale"),
        count_if(is_on_scale() & ((rating == 0) | (rating % 0.5 != 0))).alias(
            "off_step"
        ),
    )

    distinct_rows = ratings.groupBy(*RATING_COLUMNS).count()
    pair_counts = distinct_rows.groupBy(*USER_ITEM_KEY).agg(
        F.sum("count").alias("n"), count("*").alias("n_distinct")
    )
    user_counts = pair_counts.groupBy("user_id").agg(
        F.sum(col("n") - col("n_distinct")).alias("copies"),
        count_if(has_ids() & (col("n") > 1)).alias("repeats"),
        count("item_id").alias("n_items"),
    )
    user_checks = user_counts.agg(
        zeroifnull(F.sum("copies")).alias("extra_copy"),
        zeroifnull(F.sum("repeats")).alias("repeated_pair"),
        count_if(col("user_id").isNotNull() & (col("n_items") < min_items)).alias(
            "light_user"
        ),
    )

    item_counts = count_per_item(ratings).join(
        movies.select("item_id", lit(True).alias("listed")), "item_id", "full"
    )
    item_checks = item_counts.agg(
        zeroifnull(F.sum(when(col("listed").isNull(), col("n")))).alias(
            "unlisted_item"
        ),
        count_if(col("n").isNull()).alias("unrated_movie"),
    )
    return union_all(
        counts.unpivot([], None, "finding", "n")
        for counts in (row_checks, user_checks, item_checks)
    )
