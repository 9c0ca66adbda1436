"""Extract large near-duplicate clusters from recursive bucketing, since their buckets would never shrink.

Each large bucket picks a pseudo-random leader, and texts with a similar sketch are the leader's neighbours.
A near-duplicate cluster fills one bucket in every run. Label propagation merges these buckets into a single
cluster (the `family` column): each text votes for its bucket with the most neighbours (`n_kin`), and each
bucket takes the label with the most votes among its neighbours.

This step never drops or adds a link. A text that is not assigned to its cluster only costs extra comparisons.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    xxhash64,
)

from halfstar.llm.shingles import SKETCH_TOKENS, truncate_sketch_tokens
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import stage


@dataclass(frozen=True)
class ClusterAssignment:
    """The cluster `members` (`text_key`, `family`) and the `remaining` bucket rows, with a nullable `family`."""

    members: DataFrame
    remaining: DataFrame


def _with_leader_agreement(df: DataFrame) -> DataFrame:
    """Add `agreement`, the number of tokens on which each sketch matches its bucket leader's sketch."""

    @arrow_udf("bigint")
    def count_matching_tokens(
        sketches: pa.Array, leader_sketches: pa.Array
    ) -> pa.Array:
        return pa.array(
            (
                truncate_sketch_tokens(sketches)
                == truncate_sketch_tokens(leader_sketches)
            ).sum(axis=1)
        )

    leaders_df = df.groupBy("bucket").agg(
        min_by("sketch", xxhash64("bucket", "text_key")).alias("leading")
    )
    joined_df = join_lookups(df, Keyed(stage(leaders_df), "bucket"))
    return joined_df.select(
        *df.columns, count_matching_tokens("sketch", "leading").alias("agreement")
    )


def _pick_largest_cluster_per_text(neighbours_df: DataFrame, names: Keyed) -> DataFrame:
    """For each text, select the cluster with the highest `n_kin` among the labels of its buckets."""
    labelled_df = join_lookups(neighbours_df, names, how="inner")
    return (
        labelled_df.groupBy("text_key")
        .agg(F.max(struct("n_kin", "family")).alias("best"))
        .select("text_key", "best.*")
    )


def _propagate_cluster_labels(neighbours_df: DataFrame, min_size: int) -> DataFrame:
    initial_labels_df = (
        neighbours_df.groupBy("bucket")
        .agg(count("*").alias("n_kin"))
        .withColumn("family", col("bucket"))
    )
    votes_df = _pick_largest_cluster_per_text(
        neighbours_df,
        Keyed(stage(initial_labels_df.where(col("n_kin") >= min_size)), "bucket"),
    )
    vote_counts_df = (
        neighbours_df.join(votes_df.hint("merge"), "text_key")
        .groupBy("bucket", "n_kin", "family")
        .count()
    )
    top_labels_df = vote_counts_df.groupBy("bucket").agg(
        F.max(struct("count", "n_kin", "family")).alias("winner")
    )
    return top_labels_df.select("bucket", "winner.n_kin", "winner.family")


def extract_dense_clusters(
    buckets_df: DataFrame,
    min_size: int,
    min_leader_similarity: float,
    min_agreement: int,
) -> ClusterAssignment:
    """Cluster the `(bucket, count, text_key, sketch)` rows of buckets whose leader has at least `min_size` neighbours.

    A neighbour matches the leader on at least the fraction `min_leader_similarity` of sketch tokens. A member
    stays in a bucket of its own cluster only if it could match a non-member in that bucket on `min_agreement`
    tokens, based on each one's agreement with the leader.
    """
    is_large = col("count") >= min_size
    if buckets_df.where(is_large).isEmpty():
        empty_df = create_local_dataframe(
            buckets_df.sparkSession, [], "text_key bigint, family bigint"
        )
        return ClusterAssignment(
            empty_df, buckets_df.withColumn("family", lit(None).cast("bigint"))
        )

    large_df = stage(_with_leader_agreement(buckets_df.where(is_large)))
    neighbours_df = large_df.where(
        col("agreement") >= min_leader_similarity * SKETCH_TOKENS
    ).select("bucket", "text_key")
    labels_df = stage(_propagate_cluster_labels(neighbours_df, min_size))
    members = Keyed(
        stage(
            _pick_largest_cluster_per_text(
                neighbours_df, Keyed(labels_df, "bucket")
            ).drop("n_kin")
        ),
        "text_key",
    )

    large_df = join_lookups(
        large_df,
        members,
        Keyed(labels_df.select("bucket", col("family").alias("host")), "bucket"),
    )
    is_non_member = ~coalesce(col("family") == col("host"), lit(False))
    non_member_max_df = (
        large_df.where(is_non_member)
        .groupBy("bucket")
        .agg(F.max("agreement").alias("closest"))
    )
    may_match_non_member = (
        col("agreement") - col("closest") <= SKETCH_TOKENS - min_agreement
    )
    retained_df = join_lookups(
        large_df, Keyed(stage(non_member_max_df), "bucket"), how="inner"
    ).where(may_match_non_member)
    small_df = join_lookups(buckets_df.where(~is_large), members)
    return ClusterAssignment(
        members.frame, small_df.union(retained_df.select(*small_df.columns))
    )
