"""Upserts of incoming batches into existing ratings and catalogues.

Each batch is deduplicated with aggregates, which reduce heavily repeated keys before the
shuffle. As long as the batch is small, the existing table is only scanned, not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.sources.scratch import stage

# Columns compared, in order, to choose between two ratings of the same user-item pair. Nulls sort
# lowest, so on equal `ts` an event takes precedence over a history row, which has no `event_id`.
_PRECEDENCE_COLUMNS = ("ts", "event_id", "rating")


@dataclass(frozen=True)
class MergeResult:
    """All rows after a merge, each tagged with its `action`, and the subset that changed."""

    rows: DataFrame
    changes: DataFrame
    keys: Sequence[str]


def _upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    replaces: str,
    untouched: str,
) -> MergeResult:
    """Upsert `incoming` into `existing`.

    `replaces` is the SQL update condition on `old` and `new`, the structs of a key's existing and
    incoming `value_columns`. `untouched` is the action assigned to unchanged rows.
    """
    incoming = stage(incoming.select(*existing.columns))
    matched = join_lookups(
        existing, Keyed(incoming.select(*keys), *keys), how="left_semi"
    )
    compared = incoming.withColumn("new", struct(*value_columns)).join(
        matched.select(*keys, struct(*value_columns).alias("old")), list(keys), "left"
    )
    action = when(col("old").isNull(), "inserted").when(expr(replaces), "updated")
    changes = stage(
        compared.select(*existing.columns, action.alias("action")).where(
            "action IS NOT NULL"
        )
    )
    unchanged = join_lookups(
        existing, Keyed(changes.select(*keys), *keys), how="left_anti"
    )
    return MergeResult(
        changes.unionByName(unchanged.withColumn("action", lit(untouched))),
        changes,
        keys,
    )


def deduplicate_catalogue(entries: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the last entry per item according to `order_by`, dropping entries with a null id."""
    last_entry = max_by(struct("title", "genres"), struct(*order_by))
    per_item = (
        entries.where(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(last_entry.alias("entry"))
    )
    return per_item.select("item_id", "entry.*")


def merge_catalogues(existing: DataFrame, changes: DataFrame) -> MergeResult:
    """Upsert one entry per item into a catalogue; `action` is inserted, updated or unchanged."""
    return _upsert(
        existing,
        changes,
        ["item_id"],
        ["title", "genres"],
        replaces="new != old",
        untouched="unchanged",
    )


def get_latest_per_pair(events: DataFrame) -> DataFrame:
    """Return the latest `rating`, `ts` and `event_id` per user-item pair, plus `n_events`. Supports streaming."""
    pairs = events.groupBy(*USER_ITEM_KEY).agg(
        F.max(struct(*_PRECEDENCE_COLUMNS)).alias("won"), count("*").alias("n_events")
    )
    return pairs.select(
        *USER_ITEM_KEY, "won.rating", "won.ts", "won.event_id", "n_events"
    )


def get_current_ratings(history: DataFrame) -> DataFrame:
    """Deduplicate a rating history to one row per user-item pair, in the schema `merge_events` expects."""
    return get_latest_per_pair(
        history.withColumn("event_id", lit(None).cast("bigint"))
    ).drop("n_events")


def merge_events(existing: DataFrame, events: DataFrame) -> MergeResult:
    """Upsert events into a table with one row per user-item pair; `action` is inserted, updated or kept."""
    return _upsert(
        existing,
        get_latest_per_pair(events),
        USER_ITEM_KEY,
        _PRECEDENCE_COLUMNS,
        replaces="new > old",
        untouched="kept",
    )
