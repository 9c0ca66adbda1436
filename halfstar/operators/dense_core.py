"""K-core filtering: the subset of ratings in which every user and item has enough distinct interactions."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.operators.joins import Keyed, join_lookups, sharing_hot_keys
from halfstar.settings import MIN_RATINGS
from halfstar.sources.scratch import checkpoint, stage

_RESTAGE_THRESHOLD = 3 / 4


def _ids(counts: DataFrame, key: str) -> Keyed:
    return Keyed(counts.select(key), key)


def _prune_to_k_core(pairs: DataFrame, minimum: int) -> list[Keyed]:
    """Return lookups of the user ids and item ids in the k-core."""
    meets_minimum = col("count") >= minimum
    retained_pair_count = zeroifnull(F.sum(when(meets_minimum, col("count"))))
    degrees = {key: checkpoint(pairs.groupBy(key).count()) for key in USER_ITEM_KEY}
    n_staged = pairs.count()
    for iteration, (key, other_key) in enumerate(
        cycle([USER_ITEM_KEY, USER_ITEM_KEY[::-1]])
    ):
        n_removed_keys, n_retained_pairs = (
            degrees[key].agg(count_if(~meets_minimum), retained_pair_count).first()
        )
        if n_removed_keys:
            removed_keys = Keyed.numeric(
                degrees[key].where(~meets_minimum).select(key),
                key,
                max_rows=n_removed_keys,
            )
            degrees[key] = degrees[key].where(meets_minimum)
            if n_retained_pairs <= _RESTAGE_THRESHOLD * n_staged:
                pairs = stage(
                    join_lookups(
                        pairs,
                        *(
                            _ids(degrees[id_column], id_column)
                            for id_column in USER_ITEM_KEY
                        ),
                        how="left_semi"
                    )
                )
                counts = pairs.groupBy(other_key).count()
                n_staged = n_retained_pairs
            else:
                decrements = join_lookups(pairs, removed_keys, how="left_semi").select(
                    other_key, lit(-1)
                )
                counts = (
                    degrees[other_key]
                    .union(decrements)
                    .groupBy(other_key)
                    .agg(F.sum("count").alias("count"))
                )
            degrees[other_key] = checkpoint(counts.where(col("count") > 0))
        elif iteration:
            break
    return [_ids(degrees[key], key) for key in USER_ITEM_KEY]


def filter_k_core(ratings: DataFrame, minimum: int = MIN_RATINGS) -> DataFrame:
    """Return the largest set of rows in which each user has at least `minimum` distinct items, and vice versa.

    Removing a user can push an item below the minimum and so on, so users and items are pruned
    alternately until convergence. Each pass looks up the pairs of the removed keys, which quickly
    become few, and decrements their neighbours' counts. Whenever a quarter of the staged pairs has
    been removed, the rest are restaged, so each pass scans little more than the remaining pairs.
    """
    with sharing_hot_keys(ratings):
        # Most users start below the minimum, so drop them before the deduplication shuffle.
        active_users = checkpoint(
            ratings.groupBy("user_id").count().where(col("count") >= minimum)
        )
        pairs = stage(
            join_lookups(
                ratings.select(*USER_ITEM_KEY),
                _ids(active_users, "user_id"),
                how="left_semi",
            ).distinct()
        )
        return join_lookups(ratings, *_prune_to_k_core(pairs, minimum), how="left_semi")
