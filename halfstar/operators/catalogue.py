"""Joins against the catalogue, an `(item_id, title, genres)` table with one row per item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from halfstar.operators.joins import Keyed, join_lookups
from halfstar.operators.ordering import take_top_k

CATALOGUE_COLUMNS = ("item_id", "title", "genres")


def build_catalogue_lookup(movies: DataFrame) -> Keyed:
    """Build a catalogue lookup table that callers can reuse across joins."""
    return Keyed(movies.select(*CATALOGUE_COLUMNS), "item_id")


def enrich_with_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title` and `genres` to every row; both are null for items missing from the catalogue."""
    return join_lookups(ratings, build_catalogue_lookup(movies))


def with_titles(items: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title` to a table with one row per item, where the join key cannot be skewed."""
    joined = items.join(movies.select("item_id", "title"), "item_id", "left")
    return joined.select("item_id", "title", *items.drop("item_id").columns)


def top_items_with_titles(
    items: DataFrame, movies: DataFrame, k: int, score: Column
) -> DataFrame:
    """Return the top `k` items by `score`, with `place` and `title`. Ties are broken by lowest id.

    The top items are collected first so that their ids are pushed down to the catalogue scan as a filter.
    """
    top_items = take_top_k(items, k, score.desc(), "item_id")
    matching_movies = movies.where(
        col("item_id").isin([row.item_id for row in top_items.collect()])
    )
    ranked = with_titles(top_items, broadcast(matching_movies))
    return ranked.select("place", *ranked.drop("place").columns)
