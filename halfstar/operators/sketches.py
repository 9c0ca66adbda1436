"""Single-pass approximate profiling. Only fixed-size sketches are shuffled, never the keys themselves."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from halfstar.functions.ratings import USER_ITEM_KEY, has_ids, rating_year

# 2**14 retained hashes give a standard error of 0.8%, and exact counts below that many keys.
_LOG2_SKETCH_SIZE = 14
# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_distinct_keys(ratings: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct users, items and pairs, per year and overall (period 'all').

    Theta sketches keep the smallest hashes, so the estimates are unaffected by row order and duplicates.
    """
    keys = {
        "approx_users": col("user_id"),
        "approx_items": col("item_id"),
        "approx_pairs": xxhash64(*USER_ITEM_KEY),
    }
    yearly_sketches = (
        ratings.where(has_ids())
        .groupBy(rating_year().alias("year"))
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(key, _LOG2_SKETCH_SIZE).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    # A zero-count placeholder row keeps the 'all' period in the result when the input is empty.
    placeholder_df = ratings.sparkSession.range(1, numPartitions=1).toDF("n_rows")
    periods = explode(array_compact(array(lit("all"), col("year").cast("string"))))
    estimates = {
        name: theta_sketch_estimate(theta_union_agg(name, _LOG2_SKETCH_SIZE))
        for name in keys
    }
    return (
        yearly_sketches.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
    )


def estimate_popular_items(
    ratings: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every item with at least `share` of the rows, and none with less than `share - error`."""
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, got {error}")
    max_items = ceil(1 / (share - error))
    max_items_tracked = max(max_items, ceil(_FREQUENT_ITEMS_ERROR / (error / 2)))
    sketch = ratings.where(col("item_id").isNotNull()).agg(
        count("*").alias("n_total"),
        expr(f"approx_top_k(item_id, {max_items}, {max_items_tracked})").alias("top"),
    )
    estimates = sketch.select(inline("top").alias("item_id", "approx_n"), "n_total")
    return estimates.where(col("approx_n") >= (share - error / 2) * col("n_total"))
