"""Compute exact similarity links within near-duplicate clusters without comparing texts pairwise.

The centroid of a cluster (the `family` column) is the set of shingles found in most of a small sample of
members. Each member is read once to compute its symmetric difference from the centroid. At a Jaccard
threshold p / q, a text with n shingles and d differences has slack (q - p) n - (q + p) d. Two members
with c differences in common are similar if and only if

    slack + other slack + 2 (q + p) c >= 0.

Pairs with a non-negative slack sum are therefore always linked, and are counted from a slack histogram.
Other pairs need shared differences. They are found with a tiled inverted index of the differences, limited to
members with enough shared differences to reach the threshold. A poor centroid affects only performance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import (
    as_numpy,
    rebatch_by_group,
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
    rebatch_by_text_size,
)
from halfstar.llm.corpus import text_key, sanitized_text
from halfstar.llm.shingles import LINK_RESULT_SCHEMA, shingle_sets, build_link_results
from halfstar.llm.tiles import assign_tiles, partner_ranges
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.session import create_local_dataframe, get_shuffle_partitions
from halfstar.sources.scratch import stage, stage_result

# The expected sample size for computing a centroid is between this value and twice this value.
_VOTERS = 25
_SLICE_BYTES = 2**20
# Approximate maximum number of members and differences in each partition of a tile.
_PART_MEMBERS = 2000
_PART_DIFFERENCES = 500_000
_MEMBERS_WORTH_A_PART = 250
_MATCHES_AT_ONCE = 2**20


@dataclass(frozen=True)
class ClusterLinks:
    """Cluster `members` (`text_key`, `family`, `slack`) and their within-cluster links.

    `verdicts` holds the link results in `LINK_RESULT_SCHEMA`. `contenders` holds the candidate members that
    needed an index lookup; pairs in which both are `in_core` were skipped.
    """

    members: DataFrame
    contenders: DataFrame
    verdicts: DataFrame


def _compute_centroid(sample: pa.Table, width: int) -> pa.Table:
    batches = rebatch_by_text_size(sample.to_batches(), _SLICE_BYTES)
    member_shingles = [
        shingles for batch in batches for shingles in shingle_sets(batch["text"], width)
    ]
    shingles, counts = np.unique(np.concatenate(member_shingles), return_counts=True)
    return pa.table(
        {
            "family": sample["family"][:1],
            "centre": [shingles[2 * counts > len(member_shingles)].tobytes()],
        }
    )


def _diff_against_centroid(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        member_shingles = shingle_sets(batch["text"], width)
        centroids = (
            np.frombuffer(centroid or b"", np.uint64)
            for centroid in batch["centre"].to_pylist()
        )
        row_diffs = [
            np.setxor1d(shingles, centroid, assume_unique=True)
            for shingles, centroid in zip(member_shingles, centroids, strict=True)
        ]
        differences = build_list_array(
            np.concatenate(row_diffs).view(np.int64),
            lengths_to_offsets([*map(len, row_diffs)]),
        )
        rows = batch.select(["text_key", "family", "n_copies"]).append_column(
            "n_shingles", pa.array(map(len, member_shingles))
        )
        yield rows.append_column("differences", differences)


def _build_member_profiles(
    documents: DataFrame, members_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each member with `n_shingles`, `n_differences`, `slack` and the differences `shared` with other members."""
    member_docs_df = join_lookups(
        documents.select(text_key(), sanitized_text()),
        Keyed(members_df, "text_key"),
        how="inner",
    )
    texts_df = stage(member_docs_df.dropDuplicates(["text_key"]))
    with_cluster_size_df = join_lookups(
        texts_df, Keyed(members_df.groupBy("family").count(), "family")
    )
    sample_df = with_cluster_size_df.where(
        pmod("text_key", greatest(floor(col("count") / _VOTERS), lit(1))) == 0
    )
    centroids_df = sample_df.groupBy("family").applyInArrow(
        lambda rows: _compute_centroid(rows, width), "family bigint, centre binary"
    )
    schema = "text_key bigint, family bigint, n_copies bigint, n_shingles bigint, differences array<bigint>"
    diffs_df = stage(
        join_lookups(texts_df, Keyed(stage(centroids_df), "family")).mapInArrow(
            partial(_diff_against_centroid, width=width), schema
        )
    )

    unshared_df = (
        diffs_df.select("family", "text_key", explode("differences").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.min("text_key").alias("text_key"), count("*").alias("n_texts"))
        .where(col("n_texts") == 1)
        .groupBy("text_key")
        .agg(collect_list("shingle").alias("unshared"))
    )
    p, q, n_differences = *threshold.as_integer_ratio(), size("differences").cast(
        "bigint"
    )
    return diffs_df.join(unshared_df.hint("merge"), "text_key", "left").select(
        *diffs_df.drop("differences").columns,
        n_differences.alias("n_differences"),
        ((q - p) * col("n_shingles") - (q + p) * n_differences).alias("slack"),
        coalesce(array_except("differences", "unshared"), "differences").alias(
            "shared"
        ),
    )


def _with_guaranteed_links(profiles_df: DataFrame) -> DataFrame:
    """Add `n_linked`, the number of rows linked by slack alone, and `neighbour`, the member with the highest slack."""
    histogram_df = profiles_df.groupBy("family", "slack").agg(
        F.sum("n_copies").alias("n"), F.min("text_key").alias("key")
    )
    # Emit each slack twice: once with its row count, and once negated to look up how many rows have at least -slack.
    signed_df = histogram_df.withColumn("sign", explode(lit([1, -1])))
    cumulative_window = Window.partitionBy("family").orderBy(
        (col("sign") * col("slack")).desc()
    )
    n_guaranteed = F.sum(when(col("sign") == 1, col("n")).otherwise(0)).over(
        cumulative_window
    )
    neighbour = max_by("key", "slack").over(Window.partitionBy("family"))
    cumulative_df = signed_df.select(
        "family",
        "slack",
        "sign",
        n_guaranteed.alias("n_linked"),
        neighbour.alias("neighbour"),
    )
    link_counts_df = join_lookups(
        profiles_df,
        Keyed(
            stage(cumulative_df.where(col("sign") == -1).drop("sign")),
            "family",
            "slack",
        ),
    )
    n_self_links = when(col("slack") >= 0, col("n_copies")).otherwise(0)
    return link_counts_df.withColumn("n_linked", col("n_linked") - n_self_links)


def _filter_link_candidates(profiles_df: DataFrame, weight: int) -> DataFrame:
    """Keep members that could form a link in the best case, where one's shared differences contain all of the other's."""
    overlapping_df = profiles_df.withColumn(
        "worth", weight * size("shared").cast("bigint")
    ).where(col("worth") > 0)
    max_slack_df = overlapping_df.groupBy("family", "worth").agg(
        F.max("slack").alias("slack")
    )
    asc_window, desc_window = (
        Window.partitionBy("family").orderBy(order("worth")) for order in (asc, desc)
    )
    max_gain_below = F.max(col("slack") + col("worth")).over(asc_window)
    max_slack_above = F.max("slack").over(desc_window)
    gains_df = max_slack_df.select(
        "family",
        "worth",
        greatest(max_gain_below, max_slack_above + col("worth")).alias("gain"),
    )
    return join_lookups(
        overlapping_df, Keyed(stage(gains_df), "family", "worth")
    ).where(col("slack") + col("gain") >= 0)


def _iter_overlapping_pairs(
    rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of `(left, right, n_common)` for the row pairs in a tile whose `shared` differences overlap."""
    sizes = as_numpy(rows["shared"].value_lengths())
    shingles = as_numpy(rows["shared"].flatten())
    row_ids = lengths_to_segment_ids(sizes)
    order = np.argsort(shingles, kind="stable")
    postings = row_ids[order]
    match_starts, n_matches = np.empty((2, len(order)), np.int64)
    match_starts[order], n_matches[order] = partner_ranges(
        shingles[order], as_numpy(rows["side"])[postings]
    )

    row_starts = lengths_to_offsets(sizes)[:-1]
    chunk_starts = row_starts[
        is_run_start(lengths_to_offsets(n_matches)[row_starts] // _MATCHES_AT_ONCE)
    ]
    for start, end in pairwise([*chunk_starts, len(order)]):
        left = np.repeat(row_ids[start:end], n_matches[start:end])
        right = postings[concat_ranges(match_starts[start:end], n_matches[start:end])]
        pairs, n_common = np.unique(left * len(rows) + right, return_counts=True)
        yield *np.divmod(pairs, len(rows)), n_common


def _union_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the groups of each `(left, right)` pair and return each row's group, labelled by its lowest row index."""
    while (is_unmerged := groups[left] != groups[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(
            groups,
            np.maximum(groups[left], groups[right]),
            np.minimum(groups[left], groups[right]),
        )
        while (groups[groups] != groups).any():
            groups = groups[groups]
    return groups


def _link_overlapping(
    batches: Iterator[pa.RecordBatch], weight: int, keep_links: bool
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield `LINK_RESULT_SCHEMA` batches for the links that slack alone does not guarantee."""
    for rows in rebatch_by_group(batches, "tile", 1):
        keys, n_copies, slack = (
            as_numpy(rows[name]) for name in ("text_key", "n_copies", "slack")
        )
        n_shingles = as_numpy(rows["n_shingles"])
        n_differences = as_numpy(rows["n_differences"])
        n_linked = np.zeros(len(rows), np.int64)
        groups = np.arange(len(rows))
        for left, right, n_common in _iter_overlapping_pairs(rows):
            slack_deficit = -(slack[left] + slack[right])
            is_link = (slack_deficit > 0) & (weight * n_common >= slack_deficit)
            left, right = left[is_link], right[is_link]
            np.add.at(n_linked, left, n_copies[right])
            np.add.at(n_linked, right, n_copies[left])
            groups = _union_groups(groups, left, right)
            if keep_links:
                total_shingles = n_shingles[left] + n_shingles[right]
                distance = (
                    n_differences[left] + n_differences[right] - 2 * n_common[is_link]
                )
                source_rows, link_counts = np.unique(left, return_counts=True)
                similarities = (total_shingles - distance) / (total_shingles + distance)
                list_columns = (
                    build_list_array(values, lengths_to_offsets(link_counts))
                    for values in (keys[right], similarities)
                )
                yield pa.record_batch(
                    [
                        keys[source_rows],
                        keys[source_rows],
                        np.zeros_like(link_counts),
                        *list_columns,
                    ],
                    schema=LINK_RESULT_SCHEMA,
                )
        yield build_link_results(keys, groups, n_linked)


def _tile_clusters(candidates_df: DataFrame) -> DataFrame:
    """Split each cluster into partitions that fit in a task, splitting further where that improves parallelism."""
    n_parts_for_parallelism = isqrt(get_shuffle_partitions(candidates_df.sparkSession))

    def count_partitions(condition: Column) -> Column:
        n_members = count_if(condition)
        n_differences = F.sum(when(condition, size("shared")))
        n_parallel_parts = least(
            n_members / _MEMBERS_WORTH_A_PART, lit(n_parts_for_parallelism)
        )
        return ceil(
            greatest(
                n_members / _PART_MEMBERS,
                n_differences / _PART_DIFFERENCES,
                n_parallel_parts,
            )
        )

    in_core = col("in_core")
    partition_counts_df = candidates_df.groupBy("family").agg(
        count_partitions(~in_core).alias("n_outer"),
        count_partitions(in_core).alias("n_core"),
    )
    joined_df = join_lookups(candidates_df, Keyed(stage(partition_counts_df), "family"))
    columns = "n_copies", "n_shingles", "n_differences", "slack", "shared"
    return assign_tiles(joined_df, "family", col("n_outer"), col("n_core"), *columns)


def link_cluster_members(
    documents: DataFrame,
    members_df: DataFrame,
    width: int,
    threshold: float,
    count_links: bool,
    keep_links: bool,
) -> ClusterLinks:
    """Link the cluster members in `members_df` (`text_key`, `family`, `n_copies`), reading their texts from `documents`.

    If `count_links` is false, pairs already connected through slack are skipped, so connected components
    are exact but links are undercounted.
    """
    spark = documents.sparkSession
    if members_df.isEmpty():
        empty_df = create_local_dataframe(
            spark, [], "text_key bigint, family bigint, slack bigint, in_core boolean"
        )
        return ClusterLinks(
            empty_df,
            empty_df,
            create_local_dataframe(spark, [], from_arrow_schema(LINK_RESULT_SCHEMA)),
        )

    rational_threshold = Fraction(threshold).limit_denominator()
    weight = 2 * sum(rational_threshold.as_integer_ratio())
    profiles_df = _with_guaranteed_links(
        stage_result(
            spark,
            lambda: _build_member_profiles(
                documents, members_df, width, rational_threshold
            ),
        )
    )
    in_core = col("slack") >= 0 if count_links else col("n_linked") > 0
    candidates_df = _filter_link_candidates(profiles_df, weight).withColumn(
        "in_core", in_core
    )
    link_tiles = partial(_link_overlapping, weight=weight, keep_links=keep_links)
    overlap_links_df = _tile_clusters(candidates_df).mapInArrow(
        link_tiles, from_arrow_schema(LINK_RESULT_SCHEMA)
    )
    slack_links_df = profiles_df.where(col("n_linked") > 0).select(
        "text_key", "neighbour", "n_linked"
    )
    return ClusterLinks(
        profiles_df,
        candidates_df,
        stage(overlap_links_df.unionByName(slack_links_df, allowMissingColumns=True)),
    )
