"""Train/holdout overlap checks: user and item ids should overlap, but shared user-item pairs are leakage."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from halfstar.functions.formula import coverage
from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.session import run_concurrently
from halfstar.sources.scratch import stage


def _build_seen_lookup(train: DataFrame, key: str) -> Keyed:
    distinct_ids = stage(train.select(key).distinct())
    return Keyed.numeric(
        distinct_ids.withColumn(f"_seen_{key}", lit(True)),
        key,
        max_rows=distinct_ids.count(),
    )


def flag_unseen_ids(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Add `reason`, indicating which ids are missing from `train`. Null if both occur, even in different rows."""
    flagged = join_lookups(
        holdout,
        *run_concurrently(
            train.sparkSession,
            *(partial(_build_seen_lookup, train, key) for key in USER_ITEM_KEY),
        ),
    )
    user_seen, item_seen = (col(f"_seen_{key}").isNotNull() for key in USER_ITEM_KEY)
    return flagged.select(
        *holdout.columns,
        coverage(user_seen, item_seen, both_known=None).alias("reason"),
    )


def filter_known_ids(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Drop cold-start rows, keeping the holdout rows that a model fitted on `train` can score."""
    return flag_unseen_ids(holdout, train).where(col("reason").isNull()).drop("reason")


def find_overlapping_pairs(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return user-item pairs in both tables, with row counts and the number of holdout rows matching a train rating."""
    holdout_pairs = Keyed.numeric(
        holdout.select(*USER_ITEM_KEY).distinct(),
        *USER_ITEM_KEY,
        max_rows=holdout.count(),
    )
    leaked = join_lookups(
        train.select(*USER_ITEM_KEY, "rating"), holdout_pairs, how="left_semi"
    )
    combined = leaked.withColumn("in_train", lit(True)).union(
        holdout.select(*USER_ITEM_KEY, "rating", lit(False))
    )
    per_rating = combined.groupBy(*USER_ITEM_KEY, "rating").agg(
        count_if("in_train").alias("train"), count_if(~col("in_train")).alias("holdout")
    )
    per_pair = per_rating.groupBy(*USER_ITEM_KEY).agg(
        F.sum("train").alias("n_train"),
        F.sum("holdout").alias("n_probe"),
        F.sum(when(col("train") > 0, col("holdout")).otherwise(0)).alias(
            "n_same_rating"
        ),
    )
    return per_pair.where(col("n_train") > 0)
