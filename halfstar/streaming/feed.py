"""Streaming jobs that consume only the live rating feed. Delivery is at-least-once, so events are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, unix_seconds, when

from halfstar.functions.formula import double
from halfstar.functions.ratings import (
    USER_ITEM_KEY,
    RATING_COLUMNS,
    is_rating_missing,
    is_on_scale,
    valid_ts_or_null,
    rating_date,
)
from halfstar.models.bias import ItemTotals
from halfstar.operators.frames import filter_valid_ratings
from halfstar.operators.merge import get_latest_per_pair
from halfstar.settings import RATING_SCALE, DEFAULT_SHRINKAGE, RatingScale
from halfstar.sources.outputs import Output
from halfstar.streaming.runner import (
    RunningJob,
    append_to_files,
    deduplicate_stream,
    for_each_batch,
)
from halfstar.streaming.tables import StreamTable


def get_unique_valid_events(
    feed: DataFrame, *columns: str, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Return `event_id` and the given columns for valid events, deduplicated by `event_id`."""
    return deduplicate_stream(
        filter_valid_ratings(feed, scale).select("event_id", *columns), "event_id"
    )


def _upsert(
    updates: DataFrame,
    keys: Sequence[str],
    out: Output,
    name: str,
    interval: str | None,
) -> RunningJob:
    table = StreamTable(out, name, keys)
    return RunningJob(
        for_each_batch(updates, table.write, out, name, interval),
        table.reader(updates.schema),
    )


def log_events(feed: DataFrame, out: Output, interval: str | None = None) -> RunningJob:
    """Append deduplicated events to `events`, with the delay between `ts` and `received_at`."""
    delay = unix_seconds("received_at") - valid_ts_or_null()
    events = feed.select("event_id", *RATING_COLUMNS, delay.alias("delay_seconds"))
    return append_to_files(
        deduplicate_stream(events, "event_id"), out, "events", interval
    )


def track_latest_ratings(
    feed: DataFrame,
    out: Output,
    interval: str | None = None,
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Upsert each user-item pair's latest rating into `latest_ratings`. A late event never overwrites a newer one."""
    events = get_unique_valid_events(feed, *RATING_COLUMNS, scale=scale)
    return _upsert(
        get_latest_per_pair(events), USER_ITEM_KEY, out, "latest_ratings", interval
    )


def track_daily_profile(
    feed: DataFrame,
    out: Output,
    interval: str | None = None,
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Upsert one row per `ts` date into `daily_profile`, with exact distinct counts of users and items.

    Each event is unpivoted into one row each for its event, user and item ID, and these are deduplicated
    per day before counting. The state store thus holds small keys rather than a day's entire set of users.
    """
    dated_events = feed.withColumn("rating_date", rating_date()).where(
        col("rating_date").isNotNull()
    )
    kind, rating = col("kind"), col("rating")
    unpivoted_ids = (
        dated_events.unpivot(
            ["rating_date", "rating"], ["event_id", *USER_ITEM_KEY], "kind", "id"
        )
        .where(col("id").isNotNull())
        .withColumn("rating", when(kind == "event_id", rating))
    )
    daily_stats = (
        deduplicate_stream(unpivoted_ids, "rating_date", "kind", "id")
        .groupBy("rating_date")
        .agg(
            count_if(kind == "event_id").alias("n_events"),
            count_if(rating == 0).alias("n_zero"),
            count_if((kind == "event_id") & is_rating_missing()).alias("n_missing"),
            count_if(kind == "user_id").alias("n_users"),
            count_if(kind == "item_id").alias("n_items"),
            avg(when(is_on_scale(scale), rating)).alias("mean_rating"),
        )
    )
    return _upsert(daily_stats, ["rating_date"], out, "daily_profile", interval)


def track_item_effects(
    feed: DataFrame,
    out: Output,
    interval: str | None = None,
    lam: float = DEFAULT_SHRINKAGE,
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Upsert each item's rating count and sum into `item_totals`. The result is `(item_id, n_i, mu, b_i)`.

    Every event changes mu and therefore all item effects, so they are computed on read rather than stored.
    """
    events = get_unique_valid_events(feed, "item_id", "rating", scale=scale)
    updates = events.groupBy("item_id").agg(
        count("*").alias("n_i"), F.sum("rating").alias("total")
    )
    job = _upsert(updates, ["item_id"], out, "item_totals", interval)

    def compute_current_effects() -> DataFrame:
        totals = ItemTotals.stored(job.result(), scale)
        return totals.effects(lam).select(
            "item_id", "n_i", double(totals.mu).alias("mu"), "b_i"
        )

    return RunningJob(job.stream, compute_current_effects)
