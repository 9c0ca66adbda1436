"""Jobs that incrementally update the stored catalogue and rating history.

A merge writes only changed rows. A no-op merge creates no new version, and an interrupted merge leaves
the previous version in place. Quarantined rows accumulate across deliveries without duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.operators.catalogue import CATALOGUE_COLUMNS
from halfstar.operators.frames import filter_invalid_ratings, filter_valid_ratings
from halfstar.operators.merge import (
    MergeResult,
    get_current_ratings,
    deduplicate_catalogue,
    merge_catalogues,
    merge_events,
)
from halfstar.settings import RATING_SCALE, RatingScale
from halfstar.sources.lines import parse_items
from halfstar.sources.outputs import Output, VersionedTable


def _write_merge_result(result: MergeResult, table: VersionedTable) -> DataFrame:
    table.upsert(result.changes, result.keys)
    return result.rows


def init_catalogue_table(movies: DataFrame, out: Output) -> DataFrame:
    """Initialize the `movies` table from an existing catalogue and return it."""
    out.write(movies=movies.select(*CATALOGUE_COLUMNS))
    return out.read("movies")


def upsert_catalogue(lines: DataFrame, out: Output) -> DataFrame:
    """Upsert catalogue lines into `movies` and return all its rows with the `action` taken.

    Lines are deduplicated by item, keeping the highest `line_id`. Lines without a valid id are
    quarantined in `rejected_lines`.
    """
    entries = parse_items(lines)
    rejected_df = entries.where(col("item_id").isNull()).select(
        *lines.columns, lit("bad_id").alias("reason")
    )
    out.table("rejected_lines").append_new(rejected_df)
    return _write_merge_result(
        merge_catalogues(out.read("movies"), deduplicate_catalogue(entries, "line_id")),
        out.table("movies"),
    )


def init_ratings_table(
    history: DataFrame, out: Output, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Initialize the `ratings` table with the latest rating per user-item pair and return it.

    Invalid rows are quarantined in `unusable_ratings`.
    """
    out.write(
        ratings=get_current_ratings(filter_valid_ratings(history, scale)),
        unusable_ratings=filter_invalid_ratings(history, scale),
    )
    return out.read("ratings")


def merge_feed(
    feed: DataFrame, out: Output, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Upsert feed events into `ratings` and return all its rows with the `action` taken.

    An event never overwrites a newer rating. Invalid events are quarantined in `unusable_events`.
    """
    out.table("unusable_events").append_new(filter_invalid_ratings(feed, scale))
    return _write_merge_result(
        merge_events(out.read("ratings"), filter_valid_ratings(feed, scale)),
        out.table("ratings"),
    )
